"""Itineraries whose legs do not form one journey, or disagree with their ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.schemas import TICKET_KEY

FAULTS = ("repeated_leg", "missing_leg", "gap", "coupon_count", "origin")


def broken_itineraries(tickets: DataFrame, coupons: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per itinerary with a fault: its legs, its faults in the order of ``FAULTS``, and whether it is in ``prepared``.

    Legs meet at stops rather than in pairs: leg n leaves from stop n and reaches
    stop n + 1. All airports named at a stop must be one, and a stop that is reached
    but not left ends a run of leg numbers. So each itinerary takes two counts with
    partial sums, however often its legs are repeated, and no list of legs.
    """
    leaves = F.struct(F.col("SeqNum").cast("long").alias("stop"), F.lit(1).alias("left"), F.col("Origin").alias("airport"))
    reaches = F.struct((F.col("SeqNum").cast("long") + 1).alias("stop"), F.lit(0).alias("left"), F.col("Dest").alias("airport"))
    stops = (coupons.select(*TICKET_KEY, F.col("Coupons").alias("_n"), F.inline(F.array(leaves, reaches)))
             .groupBy(*TICKET_KEY, "stop").agg(
                 F.sum("left").alias("legs"), F.count_if(F.col("left") == 0).alias("reached"),
                 F.min("airport").alias("first"), F.max("airport").alias("last"),
                 F.min(F.when(F.col("left") == 1, F.col("airport"))).alias("first_origin"),
                 F.max(F.when(F.col("left") == 1, F.col("airport"))).alias("last_origin"),
                 F.min("_n").alias("least"), F.max("_n").alias("most")))
    left, reached, starts = F.col("legs") > 0, F.col("reached") > 0, F.col("stop") == 1
    trips = stops.groupBy(*TICKET_KEY).agg(
        F.sum("legs").alias("legs"), F.max("legs").alias("repeats"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.max(starts & left).alias("has_first"),
        F.min(F.when(reached & ~left & (F.col("stop") > 1), F.col("stop") - 1)).alias("run_end"),
        F.max(left & reached & (F.col("first") != F.col("last"))).alias("gap"),
        F.min(F.when(starts, F.col("first_origin"))).alias("first_origin"), F.max(F.when(starts, F.col("last_origin"))).alias("last_origin"))
    sold = tickets.groupBy(*TICKET_KEY).agg(F.min("Coupons").alias("t_least"), F.max("Coupons").alias("t_most"),
                                            F.min("Origin").alias("t_first"), F.max("Origin").alias("t_last"))
    kept = prepared.select(*TICKET_KEY).distinct().withColumn("prepared", F.lit(True))
    conditions = {
        "repeated_leg": F.col("repeats") > 1,
        "missing_leg": (F.col("most") >= 1) & (~F.col("has_first") | (F.col("run_end") < F.col("most"))),
        "gap": F.col("gap"),
        "coupon_count": F.least("least", "t_least") != F.greatest("most", "t_most"),
        "origin": F.least("first_origin", "t_first") != F.greatest("last_origin", "t_last"),
    }
    has_ticket, has_start = F.col("t_most").isNotNull(), F.col("first_origin").isNotNull() & F.col("t_first").isNotNull()
    conditions["coupon_count"] &= has_ticket
    conditions["origin"] &= has_start
    faults = F.array_compact(F.array(*[F.when(conditions[name], F.lit(name)) for name in FAULTS]))
    return (trips.join(sold, TICKET_KEY, "left").withColumn("faults", faults).where(F.size("faults") > 0)
            .join(kept, TICKET_KEY, "left")
            .select(*TICKET_KEY, F.col("legs").cast("bigint").alias("legs"), "faults", F.coalesce("prepared", F.lit(False)).alias("prepared")))


# {prepared} stands for a query of the prepared tickets.
BROKEN_ITINERARIES_TEMPLATE = """
WITH k AS (SELECT Year, Quarter, ItinID, count(*) AS legs, count(DISTINCT SeqNum) AS numbers, max(Coupons) AS most,
                  list(DISTINCT SeqNum) AS seen
           FROM coupons GROUP BY Year, Quarter, ItinID),
g AS (SELECT DISTINCT a.Year, a.Quarter, a.ItinID FROM coupons a JOIN coupons b
      ON a.Year = b.Year AND a.Quarter = b.Quarter AND a.ItinID = b.ItinID AND a.SeqNum = b.SeqNum + 1 AND a.Origin <> b.Dest),
n AS (SELECT DISTINCT t.Year, t.Quarter, t.ItinID FROM tickets t JOIN coupons c
      ON t.Year = c.Year AND t.Quarter = c.Quarter AND t.ItinID = c.ItinID AND t.Coupons <> c.Coupons),
o AS (SELECT DISTINCT t.Year, t.Quarter, t.ItinID FROM tickets t JOIN coupons c
      ON t.Year = c.Year AND t.Quarter = c.Quarter AND t.ItinID = c.ItinID AND c.SeqNum = 1 AND t.Origin <> c.Origin),
p AS (SELECT DISTINCT Year, Quarter, ItinID FROM ({prepared})),
f AS (SELECT k.Year, k.Quarter, k.ItinID, CAST(legs AS BIGINT) AS legs,
             [x FOR x IN [CASE WHEN legs > numbers THEN 'repeated_leg' END,
                          CASE WHEN NOT list_has_all(seen, range(1, most + 1)) THEN 'missing_leg' END,
                          CASE WHEN (k.Year, k.Quarter, k.ItinID) IN (SELECT (Year, Quarter, ItinID) FROM g) THEN 'gap' END,
                          CASE WHEN (k.Year, k.Quarter, k.ItinID) IN (SELECT (Year, Quarter, ItinID) FROM n) THEN 'coupon_count' END,
                          CASE WHEN (k.Year, k.Quarter, k.ItinID) IN (SELECT (Year, Quarter, ItinID) FROM o) THEN 'origin' END]
              IF x IS NOT NULL] AS faults
      FROM k)
SELECT f.*, (f.Year, f.Quarter, f.ItinID) IN (SELECT (Year, Quarter, ItinID) FROM p) AS prepared FROM f WHERE len(faults) > 0
"""
