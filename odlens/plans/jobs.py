"""Batch jobs over a folder of survey tables.

Each job takes a session and the folder holding ``tickets.parquet`` and
``coupons.parquet`` (and, where named, ``scope_requests.parquet``) and returns
the result as a DataFrame. Scope options are keyword arguments; absent options
keep everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odlens.functions.scope import Scope, apply_scope
from odlens.operators import checks as chk
from odlens.operators import journeys, legs, markets, quality, trends
from odlens.operators import tickets as tk
from odlens.plans import features as feat
from odlens.plans import prepare as prep
from odlens.schemas import TICKET_KEY
from odlens.sources.tables import read_coupons, read_tickets


def _inputs(spark: SparkSession, data_dir: str):
    return read_tickets(spark, data_dir), read_coupons(spark, data_dir)


def prepared_tickets_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared tickets of a table folder, as a lazy plan (nothing written)."""
    t, c = _inputs(spark, data_dir)
    return prep.prepare_tickets(t, c)


def scope_of(states=None, airports=None, carriers=None, distance_min=None, distance_max=None,
             roundtrip=None, match="exact") -> Scope:
    """A scope from the keyword options the jobs accept."""
    return Scope(states=states, airports=airports, carriers=carriers, distance_min=distance_min,
                 distance_max=distance_max, roundtrip=roundtrip, match=match)


# ---- ticket cleaning -------------------------------------------------------

def dedupe_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.dedupe_tickets(read_tickets(spark, data_dir))


def filter_credible(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.filter_credible(read_tickets(spark, data_dir))


def filter_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.filter_fare_bounds(read_tickets(spark, data_dir))


def drop_incomplete_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return tk.drop_incomplete_itineraries(t, c)[0]


def break_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.clean_break(read_coupons(spark, data_dir))


def attach_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return tk.attach_trip_type(c, t)


def resolve_ticket_od(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return tk.resolve_ticket_od(t, c).select(*TICKET_KEY, "RoundTrip", "Origin", "OriginState",
                                             "Dest", "DestState")


def break_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.break_counts(read_coupons(spark, data_dir))


def keep_consistent_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return tk.keep_consistent_breaks(t, c)[0]


# ---- leg derivations -------------------------------------------------------

def coupon_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.coupon_flight_keys(read_coupons(spark, data_dir)).select(
        *TICKET_KEY, "SeqNum", "Origin", "Dest", "flt_dir", "flt_ndir")


def od_pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return legs.od_pair_key(tk.resolve_ticket_od(t, c)).select(
        *TICKET_KEY, "Origin", "Dest", "OD_ndir", "Origin_ndir", "Dest_ndir")


def state_pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return legs.state_pair_key(tk.resolve_ticket_od(t, c)).select(
        *TICKET_KEY, "OriginState", "DestState", "State_ndir", "OriginState_ndir", "DestState_ndir")


def carrier_match_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return legs.carrier_match_share(t, c)


def coupon_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.coupon_cabin(read_coupons(spark, data_dir)).select(
        *TICKET_KEY, "SeqNum", "FareClass", "cabin")


def ticket_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.ticket_cabin(read_coupons(spark, data_dir))


# ---- preparation -----------------------------------------------------------

def _prepare_run(spark: SparkSession, data_dir: str, out_dir: str | None, fail_on_violation: bool):
    from odlens.session import work_path
    t, c = _inputs(spark, data_dir)
    return prep.prepare_and_write(t, c, out_dir or work_path(spark, "prepared"), fail_on_violation)


def prepare_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    fail_on_violation: bool = False) -> DataFrame:
    """Prepare, write both stages, run the checks; return the ticket stage as written."""
    run = _prepare_run(spark, data_dir, out_dir, fail_on_violation)
    return prep.read_prepared(spark, run["tickets_pp"], run["tickets_schema"])


def prepared_coupons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The coupon stage written by the preparation run."""
    run = _prepare_run(spark, data_dir, out_dir, False)
    return prep.read_prepared_coupons(spark, run["coupons_pp"], run["coupons_schema"])


def _checked(result: DataFrame, fail_on_violation: bool, columns=("violations",)) -> DataFrame:
    """Return a check table, failing first when asked and any count is positive."""
    if fail_on_violation:
        chk.raise_on(result, columns)
    return result


def check_break_domain(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    return _checked(chk.check_break_domain(read_coupons(spark, data_dir)), fail_on_violation)


def check_not_null(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return _checked(chk.check_not_null(t, c), fail_on_violation)


def check_cabin_partition(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    return _checked(chk.check_cabin_partition(prepared_tickets_in(spark, data_dir)), fail_on_violation)


def dropped_itinerary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return chk.dropped_itinerary_count(c, prep.prepare_tickets(t, c))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return quality.funnel_counts(t, c)


def conflicting_ticket_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_ticket_duplicates(read_tickets(spark, data_dir))


def orphan_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = _inputs(spark, data_dir)
    return quality.orphan_itineraries(t, c)


def invalid_coupon_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Failing coupon rows with their rules; the full rows are also written to a quarantine."""
    from odlens.session import work_path
    coupons = read_coupons(spark, data_dir)
    quality.quarantine_invalid_coupons(coupons, quarantine_dir or work_path(spark, "coupon-quarantine"))
    return quality.invalid_coupon_rows(coupons)


# ---- scope filters ---------------------------------------------------------

def filter_state(spark: SparkSession, data_dir: str, states=None, match: str = "exact") -> DataFrame:
    return apply_scope(prepared_tickets_in(spark, data_dir), scope_of(states=states, match=match))


def filter_airport(spark: SparkSession, data_dir: str, airports=None, match: str = "exact") -> DataFrame:
    return apply_scope(prepared_tickets_in(spark, data_dir), scope_of(airports=airports, match=match))


def filter_carrier(spark: SparkSession, data_dir: str, carriers=None, match: str = "exact") -> DataFrame:
    return apply_scope(prepared_tickets_in(spark, data_dir), scope_of(carriers=carriers, match=match))


def filter_distance(spark: SparkSession, data_dir: str, distance_min=None, distance_max=None) -> DataFrame:
    return apply_scope(prepared_tickets_in(spark, data_dir),
                       scope_of(distance_min=distance_min, distance_max=distance_max))


def filter_roundtrip(spark: SparkSession, data_dir: str, roundtrip=None) -> DataFrame:
    return apply_scope(prepared_tickets_in(spark, data_dir), scope_of(roundtrip=roundtrip))


# ---- market roll-ups -------------------------------------------------------

def _in_scope(spark, data_dir, **scope):
    return apply_scope(prepared_tickets_in(spark, data_dir), scope_of(**scope))


def distinct_ods(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.distinct_ods(_in_scope(spark, data_dir, **scope))


def od_stop_mix(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_stop_mix(_in_scope(spark, data_dir, **scope))


def od_cabin_mix(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_cabin_mix(_in_scope(spark, data_dir, **scope))


def od_carrier_counts(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_carrier_counts(_in_scope(spark, data_dir, **scope))


def od_median_fare(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_median_fare(_in_scope(spark, data_dir, **scope))


def od_median_fare_approx(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_median_fare_approx(_in_scope(spark, data_dir, **scope))


def od_means(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.od_means(_in_scope(spark, data_dir, **scope))


def od_top_carrier(spark: SparkSession, data_dir: str, pick: str = "most", **scope) -> DataFrame:
    return markets.od_top_carrier(_in_scope(spark, data_dir, **scope), pick=pick)


def one_hot_top_carrier(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    top = markets.od_top_carrier(_in_scope(spark, data_dir, **scope))
    from odlens.session import materialize
    return markets.one_hot_top_carrier(materialize(top))


def market_network_edges(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return markets.market_network_edges(_in_scope(spark, data_dir, **scope))


def check_od_coverage(spark: SparkSession, data_dir: str, fail_on_violation: bool = False,
                      report_dir: str | None = None, **scope) -> DataFrame:
    """Counts of missing and extra markets per table; the missing ones are written to a report."""
    from odlens.session import materialize, work_path
    # Four aggregates read the tickets in scope: prepare them once.
    in_scope = materialize(_in_scope(spark, data_dir, **scope))
    chk.list_missing_markets(in_scope).write.mode("overwrite").parquet(
        report_dir or work_path(spark, "missing-markets"))
    return _checked(chk.check_od_coverage(in_scope), fail_on_violation, ("missing", "extra"))


def check_share_sum(spark: SparkSession, data_dir: str, fail_on_violation: bool = False, **scope) -> DataFrame:
    return _checked(chk.check_share_sum(markets.od_cabin_mix(_in_scope(spark, data_dir, **scope))),
                    fail_on_violation)


def scoped_od_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       fail_on_violation: bool = False, pick: str = "most", **scope) -> DataFrame:
    """Market features in scope, written as the market table after coverage and share checks.

    ``pick`` chooses each market's leading ("most") or smallest ("least") carrier.
    """
    from odlens.session import work_path
    return feat.scoped_features_run(prepared_tickets_in(spark, data_dir), scope_of(**scope),
                                    out_dir or work_path(spark, "od-ndir"), fail_on_violation, pick)


def od_features_by_quarter(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return feat.od_features_by_quarter(prepared_tickets_in(spark, data_dir), scope_of(**scope))


def fare_index(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Quarterly fare index over like products."""
    return trends.fare_index(apply_scope(prepared_tickets_in(spark, data_dir), scope_of(**scope)))


def carrier_entries(spark: SparkSession, data_dir: str, min_tickets: int = 1, **scope) -> DataFrame:
    """Carriers that entered or left a market from one quarter to the next."""
    return trends.carrier_entries(apply_scope(prepared_tickets_in(spark, data_dir), scope_of(**scope)), min_tickets)


# ---- SQL statements of the same results, used to test the plans above ------

_P = prep.PREPARE_TICKETS_SQL
_IN_SCOPE = f"SELECT * FROM ({_P}) WHERE OD_ndir IS NOT NULL"

PREPARE_TICKETS_SQL = _P
PREPARED_COUPONS_SQL = prep.PREPARED_COUPONS_SQL
FILTER_STATE_SQL = FILTER_AIRPORT_SQL = FILTER_CARRIER_SQL = _P
FILTER_DISTANCE_SQL = FILTER_ROUNDTRIP_SQL = _P

CHECK_CABIN_PARTITION_SQL = chk.CHECK_CABIN_PARTITION_TEMPLATE.format(prepared=_P)
DROPPED_ITINERARY_COUNT_SQL = chk.DROPPED_ITINERARY_COUNT_TEMPLATE.format(prepared=_P)

OD_PAIR_KEY_SQL = f"""
SELECT Year, Quarter, ItinID, Origin, Dest,
       CASE WHEN Origin <= Dest THEN Origin || '-' || Dest ELSE Dest || '-' || Origin END AS OD_ndir,
       least(Origin, Dest) AS Origin_ndir, greatest(Origin, Dest) AS Dest_ndir
FROM ({tk.RESOLVE_TICKET_OD_SQL})
"""

STATE_PAIR_KEY_SQL = f"""
SELECT Year, Quarter, ItinID, OriginState, DestState,
       CASE WHEN OriginState IS NULL OR DestState IS NULL THEN NULL
            WHEN OriginState <= DestState THEN OriginState || '-' || DestState
            ELSE DestState || '-' || OriginState END AS State_ndir,
       CASE WHEN OriginState IS NULL OR DestState IS NULL THEN NULL ELSE least(OriginState, DestState) END AS OriginState_ndir,
       CASE WHEN OriginState IS NULL OR DestState IS NULL THEN NULL ELSE greatest(OriginState, DestState) END AS DestState_ndir
FROM ({tk.RESOLVE_TICKET_OD_SQL})
"""

DISTINCT_ODS_SQL = f"SELECT DISTINCT OD_ndir, Origin_ndir, Dest_ndir FROM ({_IN_SCOPE})"

OD_STOP_MIX_SQL = f"""
SELECT OD_ndir, CAST(count(*) AS BIGINT) AS tickets,
  count(*) FILTER (WHERE (RoundTrip = 0 AND Coupons = 1) OR (RoundTrip = 1 AND Coupons = 2)) * 1.0 / count(*) AS prop_nonstop,
  count(*) FILTER (WHERE (RoundTrip = 0 AND Coupons = 2) OR (RoundTrip = 1 AND Coupons IN (3, 4))) * 1.0 / count(*) AS prop_onestop,
  count(*) FILTER (WHERE (RoundTrip = 0 AND Coupons > 2) OR (RoundTrip = 1 AND Coupons > 4)) * 1.0 / count(*) AS prop_multistop
FROM ({_IN_SCOPE}) GROUP BY OD_ndir
"""

OD_CABIN_MIX_SQL = f"""
SELECT OD_ndir,
  count(*) FILTER (WHERE FareClass_Coach_Only) * 1.0 / count(*) AS prop_Coach,
  count(*) FILTER (WHERE FareClass_First_Only) * 1.0 / count(*) AS prop_First,
  count(*) FILTER (WHERE FareClass_Business_Only) * 1.0 / count(*) AS prop_Business,
  count(*) FILTER (WHERE FareClass_Unknown_Only) * 1.0 / count(*) AS prop_Unknown,
  count(*) FILTER (WHERE FareClass_Mixed) * 1.0 / count(*) AS prop_Mixed
FROM ({_IN_SCOPE}) GROUP BY OD_ndir
"""

OD_CARRIER_COUNTS_SQL = f"""
WITH c AS (SELECT OD_ndir, RPCarrier, count(*) AS tickets FROM ({_IN_SCOPE})
           WHERE RPCarrier IS NOT NULL GROUP BY OD_ndir, RPCarrier)
SELECT OD_ndir, RPCarrier, CAST(tickets AS BIGINT) AS tickets,
       CAST(sum(tickets) OVER (PARTITION BY OD_ndir) AS BIGINT) AS market_tickets,
       tickets * 1.0 / sum(tickets) OVER (PARTITION BY OD_ndir) AS share
FROM c
"""

OD_MEDIAN_FARE_SQL = f"""
SELECT OD_ndir, CAST(count(FarePerMile) AS BIGINT) AS priced_tickets, median(FarePerMile) AS FarePerMile
FROM ({_IN_SCOPE}) GROUP BY OD_ndir
"""

OD_MEANS_SQL = f"""
SELECT OD_ndir, avg(Distance) AS Distance, avg(RoundTrip) AS RoundTrip, avg(OnLine) AS OnLine,
       avg(TkOpDistPropMatch) AS TkOpDistPropMatch
FROM ({_IN_SCOPE}) GROUP BY OD_ndir
"""

OD_TOP_CARRIER_SQL = f"""
WITH c AS (SELECT OD_ndir, RPCarrier, count(*) AS n FROM ({_IN_SCOPE})
           WHERE RPCarrier IS NOT NULL GROUP BY OD_ndir, RPCarrier),
r AS (SELECT *, row_number() OVER (PARTITION BY OD_ndir ORDER BY n DESC, RPCarrier) AS rk,
             sum(n) OVER (PARTITION BY OD_ndir) AS total FROM c)
SELECT OD_ndir, RPCarrier AS TopCarrier, n * 1.0 / total AS share_TopRPCarrier FROM r WHERE rk = 1
"""

MARKET_NETWORK_EDGES_SQL = f"""
SELECT OD_ndir, min(Origin_ndir) AS airport_a, min(Dest_ndir) AS airport_b,
       CAST(count(*) AS BIGINT) AS tickets, CAST(count(DISTINCT (Origin, Dest)) AS INTEGER) AS directions
FROM ({_IN_SCOPE}) GROUP BY OD_ndir
"""

CHECK_SHARE_SUM_SQL = f"""
SELECT 'cabin_share_sum' AS "check", CAST(count(*) FILTER (WHERE NOT (s > 0.99 AND s < 1.01)) AS BIGINT) AS violations
FROM (SELECT prop_Coach + prop_First + prop_Business + prop_Unknown + prop_Mixed AS s FROM ({OD_CABIN_MIX_SQL}))
"""

CHECK_OD_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT OD_ndir FROM ({_IN_SCOPE})),
t AS (SELECT DISTINCT OD_ndir FROM ({OD_TOP_CARRIER_SQL}))
SELECT 'stop_mix' AS "check", CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra
UNION ALL SELECT 'cabin_mix', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
UNION ALL SELECT 'top_carrier', CAST((SELECT count(*) FROM d WHERE OD_ndir NOT IN (SELECT OD_ndir FROM t)) AS BIGINT),
                 CAST(0 AS BIGINT)
"""

FARE_INDEX_SQL = trends.FARE_INDEX_TEMPLATE.format(prepared=_P)
CARRIER_ENTRIES_SQL = trends.CARRIER_ENTRIES_TEMPLATE.format(prepared=_P)
OD_FEATURES_BY_QUARTER_SQL = feat.market_features_sql(_P, group=("Year", "Quarter"))

SCOPED_OD_FEATURES_SQL = f"""
SELECT f.*, CAST(COALESCE(COLUMNS(p.* EXCLUDE (OD_ndir)), 0) AS INTEGER)
FROM ({feat.market_features_sql(_P)}) f
LEFT JOIN (PIVOT (SELECT OD_ndir, 'TopCarrier_MktShare_' || TopCarrier AS name
                  FROM ({feat.market_features_sql(_P)}) WHERE TopCarrier IS NOT NULL)
           ON name USING count(*) GROUP BY OD_ndir) p ON p.OD_ndir = f.OD_ndir
"""


# ---- scope requests ----------------------------------------------------------

def parsed_requests_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scope requests of a table folder (nothing written)."""
    from odlens.plans.requests import parse_scope_requests as parse
    from odlens.sources.tables import read_table
    return parse(read_table(spark, data_dir, "scope_requests"))


def parse_scope_requests(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed requests; rejected ones are also written to a quarantine with their reason."""
    from odlens.plans.requests import quarantine_rejected
    from odlens.session import work_path
    parsed = parsed_requests_in(spark, data_dir)
    quarantine_rejected(parsed, quarantine_dir or work_path(spark, "request-quarantine"))
    return parsed


def od_features_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    from odlens.plans.requests import od_features_per_request as per_request
    return per_request(prepared_tickets_in(spark, data_dir), parsed_requests_in(spark, data_dir))


# ---- journeys ----------------------------------------------------------------

def broken_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries whose legs form no unbroken journey or contradict their ticket."""
    t, c = _inputs(spark, data_dir)
    return journeys.broken_itineraries(t, c, prep.prepare_tickets(t, c))


BROKEN_ITINERARIES_SQL = journeys.BROKEN_ITINERARIES_TEMPLATE.format(prepared=PREPARE_TICKETS_SQL)


# ---- staged archives ---------------------------------------------------------

def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from odlens.sources.tables import read_table
    return read_table(spark, data_dir, "archives")


def _ingest(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    from odlens.sources.archives import ingest, read_ingested
    from odlens.session import work_path
    out = out_dir or work_path(spark, "raw")
    ingest(_archives(spark, data_dir), kind, out)
    return read_ingested(spark, out, kind)


def ingest_ticket_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack ticket archives into the raw ticket table (and quarantine); return it as written."""
    return _ingest(spark, data_dir, "Ticket", out_dir)


def ingest_coupon_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack coupon archives into the raw coupon table (and quarantine); return it as written."""
    return _ingest(spark, data_dir, "Coupon", out_dir)


def prepare_from_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Staged archives to checked, prepared tickets per quarter; return what this run's quarters hold."""
    from odlens.plans.archive_run import prepare_archives
    from odlens.session import work_path
    return prepare_archives(_archives(spark, data_dir), out_dir or work_path(spark, "archive-run"), year, quarter)


def check_period(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    from odlens.sources.archives import check_period as check
    return _checked(check(_archives(spark, data_dir)), fail_on_violation)


def late_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from odlens.sources.archives import late_archives as late
    return late(_archives(spark, data_dir))


# ---- quarter maintenance -----------------------------------------------------

def _chosen_quarters(tickets: DataFrame, year: int | None, quarter: int | None) -> list:
    """The quarter given by both numbers, else those of the tickets that fit the one given, if any."""
    from odlens.sources.stages import quarters_of
    if year is not None and quarter is not None:
        return [(year, quarter)]
    return [(y, q) for y, q in quarters_of(tickets) if year in (None, y) and quarter in (None, q)]


def quarter_stage_upsert(spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                         year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Load one quarter (all, when none is given) into a prepared stage and return the stage."""
    from odlens.plans import maintenance as mt
    from odlens.session import work_path
    t, c = _inputs(spark, data_dir)
    stage = stage_dir or work_path(spark, "stage")
    mt.load_quarters(t, c, stage, _chosen_quarters(t, year, quarter))
    return mt.read_prepared_stage(spark, stage)


def od_features_quarter_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              year: int | None = None, quarter: int | None = None, **scope) -> DataFrame:
    """Merge one quarter (all, when none is given) into a market feature table and return the table."""
    from odlens.plans import maintenance as mt
    from odlens.session import work_path
    t, c = _inputs(spark, data_dir)
    table = table_dir or work_path(spark, "od-features")
    mt.merge_quarter_features(t, c, table, _chosen_quarters(t, year, quarter), scope_of(**scope))
    return mt.read_feature_table(spark, table)


CHECK_NOT_NULL_SQL = f"""
WITH r AS ({tk.RESOLVE_TICKET_OD_SQL}),
b AS ({tk.BREAK_COUNTS_SQL}),
j AS (SELECT r.RoundTrip, b.BreakCnt FROM r LEFT JOIN b
      ON b.Year = r.Year AND b.Quarter = r.Quarter AND b.ItinID = r.ItinID)
SELECT 'BreakCnt_not_null' AS "check", CAST(count(*) FILTER (WHERE BreakCnt IS NULL) AS BIGINT) AS violations FROM j
UNION ALL
SELECT 'RoundTrip_not_null', CAST(count(*) FILTER (WHERE RoundTrip IS NULL) AS BIGINT) FROM j
"""

ONE_HOT_TOP_CARRIER_SQL = f"""
SELECT t.OD_ndir, CAST(COALESCE(COLUMNS(p.* EXCLUDE (OD_ndir)), 0) AS INTEGER)
FROM ({OD_TOP_CARRIER_SQL}) t
LEFT JOIN (PIVOT (SELECT OD_ndir, 'TopCarrier_MktShare_' || TopCarrier AS name FROM ({OD_TOP_CARRIER_SQL}))
           ON name USING count(*) GROUP BY OD_ndir) p ON p.OD_ndir = t.OD_ndir
"""

QUARTER_STAGE_UPSERT_SQL = PREPARE_TICKETS_SQL
OD_FEATURES_QUARTER_MERGE_SQL = OD_FEATURES_BY_QUARTER_SQL
