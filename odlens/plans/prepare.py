"""Ticket preparation: raw tickets and coupons to one row per surviving ticket
and resolved destination, plus the coupon side output.

The fused plan groups the coupon table once (one partially aggregated hash
aggregate yields fare-class completeness, break count, matched distance and
cabin counts per itinerary) and joins it, the origin legs and the destination
legs to the cleaned tickets on (Year, Quarter, ItinID). Every join is an
equi-join on that key, so adaptive execution can split a hot itinerary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.functions.codes import break_flag
from odlens.operators.legs import (cabin_flags_from_summary, coupon_flight_keys,
                                   coupon_match_distance, itinerary_leg_summary, od_pair_key,
                                   state_pair_key)
from odlens.operators.tickets import (consistent_breaks, dedupe_tickets, filter_credible,
                                      filter_fare_bounds, resolve_ticket_od)
from odlens.schemas import MATCH_KEY, PREPARED_COUPON_COLUMNS, PREPARED_TICKET_COLUMNS, TICKET_KEY


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate, then keep credible tickets with plausible fares."""
    return filter_fare_bounds(filter_credible(dedupe_tickets(tickets, MATCH_KEY)))


def prepare_tickets(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per surviving ticket row and resolved destination.

    Keeps credible, plausibly priced, deduplicated tickets whose legs all have
    a fare class and whose break count fits the trip type (1 one-way, 2 round
    trip); resolves origin and destination from the legs; adds the market and
    state-pair keys, the carrier-match share and the five cabin flags.
    """
    summary = cabin_flags_from_summary(itinerary_leg_summary(coupons))
    kept = (clean_tickets(tickets)
            .join(summary, MATCH_KEY, "inner")
            .where((F.col("missing_fare_class") == 0) & consistent_breaks())
            .withColumn("TkOpDistPropMatch", F.try_divide("matched_distance", "Distance")))
    resolved = resolve_ticket_od(kept, coupons)
    return state_pair_key(od_pair_key(resolved)).select(*PREPARED_TICKET_COLUMNS)


def prepared_coupons(coupons: DataFrame, prepared: DataFrame) -> DataFrame:
    """Coupons of surviving tickets with a 0/1 break flag, flight keys and matched distance.

    Every coupon row whose key appears among ``prepared`` is kept, repeats
    included (a semi join, so fan-out rows of a ticket do not multiply legs).
    """
    kept = coupons.join(prepared.select(*TICKET_KEY), MATCH_KEY, "left_semi")
    out = coupon_match_distance(coupon_flight_keys(kept.withColumn("Break", break_flag("Break"))))
    return out.select(*PREPARED_COUPON_COLUMNS)


def read_prepared(spark, path: str, schema=None) -> DataFrame:
    """A written ticket stage, columns in their documented order; ``schema`` lets it be empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).select(
        *[F.col(c).cast("int") if c in ("Year", "Quarter") else F.col(c) for c in PREPARED_TICKET_COLUMNS])


def read_prepared_coupons(spark, path: str, schema=None) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).select(
        *[F.col(c).cast("int") if c in ("Year", "Quarter") else F.col(c) for c in PREPARED_COUPON_COLUMNS])


def write_partitioned(df: DataFrame, path: str, partition_by=("Year", "Quarter"),
                      mode: str = "overwrite") -> None:
    """Write a partitioned table; overwriting replaces it whole, also partitions without new rows."""
    (df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))


def prepare_and_write(tickets: DataFrame, coupons: DataFrame, out_dir: str,
                      fail_on_violation: bool = False) -> dict:
    """Run preparation end to end and persist both stages under ``out_dir``.

    Writes ``tickets_pp`` and ``coupons_pp`` partitioned by Year and Quarter,
    reading the ticket stage back to derive the coupon stage (so the ticket
    plan runs once), then writes the data-quality results to ``checks`` and the
    dropped itinerary count to ``dropped``. Returns the stage paths, their
    schemas and the two result tables.
    """
    spark = tickets.sparkSession
    tickets_path, coupons_path = f"{out_dir}/tickets_pp", f"{out_dir}/coupons_pp"
    prepared = prepare_tickets(tickets, coupons)
    write_partitioned(prepared, tickets_path)
    stage = spark.read.schema(prepared.schema).parquet(tickets_path)
    coupon_stage = prepared_coupons(coupons, stage)
    write_partitioned(coupon_stage, coupons_path)
    return write_checks(tickets, coupons, stage, out_dir, fail_on_violation) | {
        "tickets_pp": tickets_path,
        "coupons_pp": coupons_path,
        "tickets_schema": prepared.schema,
        "coupons_schema": coupon_stage.schema,
    }


def write_checks(tickets: DataFrame, coupons: DataFrame, stage: DataFrame, out_dir: str, fail_on_violation: bool = False) -> dict:
    """Write the data-quality results of a preparation and its dropped itinerary count; return both tables."""
    from odlens.operators.checks import (check_break_domain, check_cabin_partition,
                                         check_not_null, dropped_itinerary_count, raise_on)
    spark = tickets.sparkSession
    checks = (check_break_domain(coupons)
              .unionByName(check_not_null(tickets, coupons))
              .unionByName(check_cabin_partition(stage)))
    results = {"checks": checks, "dropped": dropped_itinerary_count(coupons, stage)}
    for name, table in results.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        results[name] = spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")
    if fail_on_violation:
        raise_on(results["checks"])
    return results


_CABIN = """CASE WHEN FareClass IN ('X', 'Y') THEN 'Coach' WHEN FareClass IN ('F', 'G') THEN 'First'
     WHEN FareClass IN ('C', 'D') THEN 'Business' WHEN FareClass = 'U' THEN 'Unknown' END"""

# Prepared tickets, stated step by step.
PREPARE_TICKETS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM tickets),
f AS (SELECT * FROM d WHERE DollarCred = 1 AND ItinGeoType = 2 AND BulkFare = 0
        AND ((RoundTrip = 0 AND ItinFare > 25 AND ItinFare < 2500) OR (RoundTrip = 1 AND ItinFare > 50))),
legs AS (SELECT Year, Quarter, ItinID, count(*) AS n,
                count(*) FILTER (WHERE FareClass IS NULL) AS missing,
                count(*) FILTER (WHERE Break = 'X') AS breaks,
                sum(CASE WHEN TkCarrier = OpCarrier THEN Distance ELSE 0 END) AS matched,
                count(*) FILTER (WHERE {_CABIN} = 'Coach') AS co,
                count(*) FILTER (WHERE {_CABIN} = 'First') AS fi,
                count(*) FILTER (WHERE {_CABIN} = 'Business') AS bu,
                count(*) FILTER (WHERE {_CABIN} = 'Unknown') AS un
         FROM coupons GROUP BY Year, Quarter, ItinID),
k AS (SELECT f.*, legs.* EXCLUDE (Year, Quarter, ItinID) FROM f
      JOIN legs ON legs.Year = f.Year AND legs.Quarter = f.Quarter AND legs.ItinID = f.ItinID
      WHERE legs.missing = 0
        AND ((f.RoundTrip = 0 AND legs.breaks = 1) OR (f.RoundTrip = 1 AND legs.breaks = 2))),
r AS (SELECT k.*, o.Origin AS o_airport, o.OriginState AS o_state, e.Dest, e.DestState FROM k
      JOIN coupons o ON o.Year = k.Year AND o.Quarter = k.Quarter AND o.ItinID = k.ItinID AND o.SeqNum = 1
      JOIN coupons e ON e.Year = k.Year AND e.Quarter = k.Quarter AND e.ItinID = k.ItinID
       AND ((k.RoundTrip = 0 AND e.SeqNum = e.Coupons)
         OR (k.RoundTrip = 1 AND e.SeqNum <> e.Coupons AND e.Break = 'X')))
SELECT Year, Quarter, ItinID, Coupons, RoundTrip, OnLine, FarePerMile, RPCarrier, ItinFare, Distance,
       o_airport AS Origin, o_state AS OriginState, Dest, DestState,
       CASE WHEN o_airport IS NULL OR Dest IS NULL THEN NULL WHEN o_airport <= Dest
            THEN o_airport || '-' || Dest ELSE Dest || '-' || o_airport END AS OD_ndir,
       CASE WHEN o_airport IS NULL OR Dest IS NULL THEN NULL WHEN o_airport <= Dest THEN o_airport ELSE Dest END AS Origin_ndir,
       CASE WHEN o_airport IS NULL OR Dest IS NULL THEN NULL WHEN o_airport <= Dest THEN Dest ELSE o_airport END AS Dest_ndir,
       CASE WHEN o_state IS NULL OR DestState IS NULL THEN NULL WHEN o_state <= DestState
            THEN o_state || '-' || DestState ELSE DestState || '-' || o_state END AS State_ndir,
       CASE WHEN o_state IS NULL OR DestState IS NULL THEN NULL WHEN o_state <= DestState THEN o_state ELSE DestState END AS OriginState_ndir,
       CASE WHEN o_state IS NULL OR DestState IS NULL THEN NULL WHEN o_state <= DestState THEN DestState ELSE o_state END AS DestState_ndir,
       CASE WHEN Distance = 0 OR Distance IS NULL THEN NULL ELSE matched / Distance END AS TkOpDistPropMatch,
       co = n AS FareClass_Coach_Only, fi = n AS FareClass_First_Only, bu = n AS FareClass_Business_Only,
       un = n AS FareClass_Unknown_Only, NOT (co = n OR fi = n OR bu = n OR un = n) AS FareClass_Mixed
FROM r
"""

PREPARED_COUPONS_SQL = f"""
WITH p AS (SELECT DISTINCT Year, Quarter, ItinID FROM ({PREPARE_TICKETS_SQL}))
SELECT c.Year, c.Quarter, c.ItinID, c.MktID, c.SeqNum, c.Coupons, c.Origin, c.Dest,
       CASE WHEN c.Break = 'X' THEN 1 WHEN c.Break IS NULL THEN 0 END AS Break,
       c.TkCarrier, c.OpCarrier, c.RPCarrier, c.FareClass, c.Distance, c.OriginState, c.DestState,
       c.Origin || '-' || c.Dest AS flt_dir,
       CASE WHEN c.Origin <= c.Dest THEN c.Origin || '-' || c.Dest ELSE c.Dest || '-' || c.Origin END AS flt_ndir,
       CASE WHEN c.TkCarrier = c.OpCarrier THEN c.Distance ELSE 0 END AS TkOpDistMatch
FROM coupons c JOIN p ON p.Year = c.Year AND p.Quarter = c.Quarter AND p.ItinID = c.ItinID
"""
