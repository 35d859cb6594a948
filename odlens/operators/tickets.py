"""Ticket cleaning operators.

Every operator is a ``DataFrame -> DataFrame`` function over the raw ticket and
coupon tables. An itinerary is identified by (Year, Quarter, ItinID); coupon
rows attach to it by that key and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.functions.codes import break_flag as break_flag_expr
from odlens.functions.codes import is_break
from odlens.schemas import MATCH_KEY, TICKET_KEY

CREDIBILITY_COLUMNS = ["DollarCred", "ItinGeoType", "BulkFare"]

# Fare bounds (dollars, strict): one-way fares must lie strictly between the
# first two values, round-trip fares must exceed the third.
ONE_WAY_MIN_FARE = 25.0
ONE_WAY_MAX_FARE = 2500.0
ROUND_TRIP_MIN_FARE = 50.0


def dedupe_tickets(tickets: DataFrame, key: list[str] = TICKET_KEY) -> DataFrame:
    """Drop rows that repeat another row exactly (all columns, nulls equal).

    Rows sharing a key but differing anywhere else all stay. Rows are dealt by
    key first: no task holds its whole share of the input in a hash table, and
    joins on the key need no further shuffle. Such joins sort by the columns in
    the order of ``key``.
    """
    return tickets.repartition(*key).distinct()


def filter_credible(tickets: DataFrame) -> DataFrame:
    """Keep credible-fare, contiguous-domestic, non-bulk tickets; drop the test columns."""
    return (tickets
            .where((F.col("DollarCred") == 1) & (F.col("ItinGeoType") == 2)
                   & (F.col("BulkFare") == 0))
            .drop(*CREDIBILITY_COLUMNS))


def fare_in_bounds(one_way_min: float = ONE_WAY_MIN_FARE, one_way_max: float = ONE_WAY_MAX_FARE,
                   round_trip_min: float = ROUND_TRIP_MIN_FARE):
    fare, rt = F.col("ItinFare"), F.col("RoundTrip")
    one_way = (rt == 0) & (fare > one_way_min) & (fare < one_way_max)
    round_trip = (rt == 1) & (fare > round_trip_min)
    return F.coalesce(one_way | round_trip, F.lit(False))


def filter_fare_bounds(tickets: DataFrame, **bounds) -> DataFrame:
    """Keep one-ways with 25 < fare < 2500 and round trips with fare > 50 (strict)."""
    return tickets.where(fare_in_bounds(**bounds))


def incomplete_keys(coupons: DataFrame) -> DataFrame:
    """Keys with at least one coupon lacking a fare class."""
    return coupons.where(F.col("FareClass").isNull()).select(*TICKET_KEY).distinct()


def drop_incomplete_itineraries(tickets: DataFrame, coupons: DataFrame):
    """Remove every itinerary with a coupon lacking a fare class from both tables.

    Returns ``(tickets, coupons)``. Tickets without coupons stay.
    """
    bad = incomplete_keys(coupons)
    return (tickets.join(bad, TICKET_KEY, "left_anti").select(*tickets.columns),
            coupons.join(bad, TICKET_KEY, "left_anti").select(*coupons.columns))


def clean_break(coupons: DataFrame, on_invalid: str = "error") -> DataFrame:
    """Replace the Break marker by a 0/1 integer ('X' is 1, null is 0)."""
    return coupons.withColumn("Break", break_flag_expr("Break", on_invalid))


def attach_trip_type(coupons: DataFrame, tickets: DataFrame) -> DataFrame:
    """Give each coupon its ticket's RoundTrip (inner join on the key)."""
    return (coupons.join(tickets.select(*TICKET_KEY, "RoundTrip"), TICKET_KEY, "inner")
            .select(*coupons.columns, "RoundTrip"))


def origin_legs(coupons: DataFrame) -> DataFrame:
    """First legs: the itinerary origin and its state."""
    return (coupons.where(F.col("SeqNum") == 1)
            .select(*TICKET_KEY, "Origin", "OriginState"))


def destination_legs(coupons: DataFrame) -> DataFrame:
    """Legs that can end an itinerary, flagged by the trip type they serve.

    A one-way ends at the leg whose SeqNum equals its own Coupons; a round trip
    turns around at every break leg that is not the last.
    """
    last = F.col("SeqNum") == F.col("Coupons")
    turnaround = (F.col("SeqNum") != F.col("Coupons")) & is_break("Break")
    return (coupons.where(last | turnaround)
            .select(*TICKET_KEY, "Dest", "DestState",
                    last.alias("_one_way_end"), turnaround.alias("_round_trip_end")))


def resolve_ticket_od(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Replace each ticket's origin and add its destination from its coupons.

    One row per (ticket row, origin leg, destination leg) combination, so
    several turnarounds or repeated legs fan out; tickets lacking either end
    vanish. Connecting airports never become ends.
    """
    t = tickets.where(F.col("RoundTrip").isin(0, 1)).drop("Origin", "OriginState")
    ends = destination_legs(coupons)
    return (t.join(origin_legs(coupons), MATCH_KEY, "inner")
            .join(ends, MATCH_KEY, "inner")
            .where(F.when(F.col("RoundTrip") == 0, F.col("_one_way_end"))
                   .otherwise(F.col("_round_trip_end")))
            .drop("_one_way_end", "_round_trip_end"))


def break_counts(coupons: DataFrame) -> DataFrame:
    """Breaks and coupon rows per itinerary; repeated rows each count."""
    return (coupons.groupBy(*TICKET_KEY)
            .agg(F.count_if(is_break("Break")).alias("BreakCnt"),
                 F.count(F.lit(1)).alias("coupon_rows")))


def consistent_breaks(round_trip="RoundTrip", breaks="BreakCnt"):
    rt, n = F.col(round_trip), F.col(breaks)
    return F.coalesce(((rt == 0) & (n == 1)) | ((rt == 1) & (n == 2)), F.lit(False))


def keep_consistent_breaks(tickets: DataFrame, coupons: DataFrame):
    """Keep one-ways with exactly one break and round trips with exactly two.

    Returns ``(tickets, coupons)`` restricted to the surviving keys; a key
    without coupons counts zero breaks.
    """
    counts = break_counts(coupons).select(*TICKET_KEY, "BreakCnt")
    kept = (tickets.join(counts, TICKET_KEY, "left")
            .withColumn("BreakCnt", F.coalesce("BreakCnt", F.lit(0)))
            .where(consistent_breaks())
            .select(*tickets.columns))
    return kept, coupons.join(kept.select(*TICKET_KEY), TICKET_KEY, "left_semi")


DEDUPE_TICKETS_SQL = "SELECT DISTINCT * FROM tickets"

FILTER_CREDIBLE_SQL = """
SELECT ItinID, Year, Quarter, Origin, OriginState, Coupons, RoundTrip, OnLine, FarePerMile,
       RPCarrier, Passengers, ItinFare, Distance, DistanceGroup, MilesFlown
FROM tickets WHERE DollarCred = 1 AND ItinGeoType = 2 AND BulkFare = 0
"""

FILTER_FARE_BOUNDS_SQL = """
SELECT * FROM tickets
WHERE (RoundTrip = 0 AND ItinFare > 25 AND ItinFare < 2500)
   OR (RoundTrip = 1 AND ItinFare > 50)
"""

DROP_INCOMPLETE_ITINERARIES_SQL = """
SELECT t.* FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM coupons c
                  WHERE c.Year = t.Year AND c.Quarter = t.Quarter AND c.ItinID = t.ItinID
                    AND c.FareClass IS NULL)
"""

BREAK_FLAG_SQL = """
SELECT ItinID, MktID, SeqNum, Coupons, Year, Quarter, Origin, OriginState, Dest, DestState,
       CASE WHEN Break IS NULL THEN 0 WHEN Break = 'X' THEN 1 END AS Break,
       TkCarrier, OpCarrier, RPCarrier, Passengers, FareClass, Distance, DistanceGroup,
       CouponGeoType, ItinGeoType
FROM coupons
"""

ATTACH_TRIP_TYPE_SQL = """
SELECT c.*, t.RoundTrip FROM coupons c
JOIN tickets t ON c.Year = t.Year AND c.Quarter = t.Quarter AND c.ItinID = t.ItinID
"""

RESOLVE_TICKET_OD_SQL = """
SELECT t.Year, t.Quarter, t.ItinID, t.RoundTrip, o.Origin, o.OriginState, d.Dest, d.DestState
FROM tickets t
JOIN coupons o ON o.Year = t.Year AND o.Quarter = t.Quarter AND o.ItinID = t.ItinID
              AND o.SeqNum = 1
JOIN coupons d ON d.Year = t.Year AND d.Quarter = t.Quarter AND d.ItinID = t.ItinID
              AND ((t.RoundTrip = 0 AND d.SeqNum = d.Coupons)
                OR (t.RoundTrip = 1 AND d.SeqNum <> d.Coupons AND d.Break = 'X'))
"""

BREAK_COUNTS_SQL = """
SELECT Year, Quarter, ItinID,
       CAST(count(*) FILTER (WHERE Break = 'X') AS BIGINT) AS BreakCnt,
       CAST(count(*) AS BIGINT) AS coupon_rows
FROM coupons GROUP BY Year, Quarter, ItinID
"""

KEEP_CONSISTENT_BREAKS_SQL = """
SELECT t.* FROM tickets t
LEFT JOIN (SELECT Year, Quarter, ItinID, count(*) FILTER (WHERE Break = 'X') AS n
           FROM coupons GROUP BY Year, Quarter, ItinID) b
  ON b.Year = t.Year AND b.Quarter = t.Quarter AND b.ItinID = t.ItinID
WHERE (t.RoundTrip = 0 AND coalesce(b.n, 0) = 1) OR (t.RoundTrip = 1 AND coalesce(b.n, 0) = 2)
"""
