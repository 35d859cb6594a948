"""Leg-level derivations and the per-itinerary summaries built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.functions.codes import (cabin, directional_key, non_directional_key, pair_greater,
                                    pair_lesser)
from odlens.schemas import MATCH_KEY, TICKET_KEY


def coupon_flight_keys(coupons: DataFrame) -> DataFrame:
    """Add ``flt_dir`` (Origin-Dest) and ``flt_ndir`` (the pair in binary order)."""
    return coupons.withColumns({
        "flt_dir": directional_key("Origin", "Dest"),
        "flt_ndir": non_directional_key("Origin", "Dest"),
    })


def od_pair_key(tickets: DataFrame) -> DataFrame:
    """Non-directional market key of a resolved ticket: OD_ndir, Origin_ndir, Dest_ndir."""
    return tickets.withColumns({
        "OD_ndir": non_directional_key("Origin", "Dest"),
        "Origin_ndir": pair_lesser("Origin", "Dest"),
        "Dest_ndir": pair_greater("Origin", "Dest"),
    })


def state_pair_key(tickets: DataFrame) -> DataFrame:
    """Non-directional state pair, ordered by the states themselves."""
    return tickets.withColumns({
        "State_ndir": non_directional_key("OriginState", "DestState"),
        "OriginState_ndir": pair_lesser("OriginState", "DestState"),
        "DestState_ndir": pair_greater("OriginState", "DestState"),
    })


def matched_distance_expr():
    """Leg distance when the ticketing carrier operated it, else 0 (nulls never match)."""
    return F.when(F.col("TkCarrier") == F.col("OpCarrier"), F.col("Distance")).otherwise(F.lit(0.0))


def coupon_match_distance(coupons: DataFrame) -> DataFrame:
    return coupons.withColumn("TkOpDistMatch", matched_distance_expr())


def coupon_cabin(coupons: DataFrame) -> DataFrame:
    return coupons.withColumn("cabin", cabin("FareClass"))


def itinerary_leg_summary(coupons: DataFrame) -> DataFrame:
    """One row per key with everything ticket preparation needs from the legs.

    A single hash aggregation (partial aggregation on the map side) computes
    the missing-fare-class count, the break count, the matched distance and the
    cabin counts, so the coupon table is grouped only once.
    """
    c = cabin("FareClass")
    return (coupons.groupBy(*MATCH_KEY).agg(
        F.count_if(F.col("FareClass").isNull()).alias("missing_fare_class"),
        F.count_if(F.coalesce(F.col("Break") == "X", F.lit(False))).alias("BreakCnt"),
        F.count(F.lit(1)).alias("coupon_rows"),
        F.sum(matched_distance_expr()).alias("matched_distance"),
        F.count_if(c == "Coach").alias("_coach"),
        F.count_if(c == "First").alias("_first"),
        F.count_if(c == "Business").alias("_business"),
        F.count_if(c == "Unknown").alias("_unknown"),
    ))


def cabin_flags_from_summary(summary: DataFrame) -> DataFrame:
    """Five exclusive cabin flags from the cabin counts of a leg summary."""
    n = F.col("coupon_rows")
    only = {
        "FareClass_Coach_Only": F.col("_coach") == n,
        "FareClass_First_Only": F.col("_first") == n,
        "FareClass_Business_Only": F.col("_business") == n,
        "FareClass_Unknown_Only": F.col("_unknown") == n,
    }
    flagged = summary.withColumns(only)
    mixed = ~(F.col("FareClass_Coach_Only") | F.col("FareClass_First_Only")
              | F.col("FareClass_Business_Only") | F.col("FareClass_Unknown_Only"))
    return flagged.withColumn("FareClass_Mixed", mixed).drop("_coach", "_first", "_business",
                                                             "_unknown")


def ticket_cabin(coupons: DataFrame) -> DataFrame:
    """Per itinerary: coach-only, first-only, business-only, unknown-only or mixed."""
    return cabin_flags_from_summary(itinerary_leg_summary(coupons)).select(
        *TICKET_KEY, "FareClass_Coach_Only", "FareClass_First_Only", "FareClass_Business_Only",
        "FareClass_Unknown_Only", "FareClass_Mixed")


def carrier_match_share(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Share of the ticket's distance on legs its ticketing carrier operated.

    ``TkOpDistPropMatch`` divides by the ticket's own Distance, so it may
    exceed 1; it is null when that distance is 0 or null.
    """
    matched = (coupons.groupBy(*TICKET_KEY)
               .agg(F.sum(matched_distance_expr()).alias("matched_distance")))
    return (tickets.select(*TICKET_KEY, "Distance")
            .join(matched, TICKET_KEY, "inner")
            .withColumn("TkOpDistPropMatch", F.try_divide("matched_distance", "Distance")))


_CABIN_CASE = """CASE WHEN FareClass IN ('X', 'Y') THEN 'Coach' WHEN FareClass IN ('F', 'G') THEN 'First'
     WHEN FareClass IN ('C', 'D') THEN 'Business' WHEN FareClass = 'U' THEN 'Unknown' END"""

COUPON_FLIGHT_KEYS_SQL = """
SELECT Year, Quarter, ItinID, SeqNum, Origin, Dest, Origin || '-' || Dest AS flt_dir,
       CASE WHEN Origin IS NULL OR Dest IS NULL THEN NULL
            WHEN Origin <= Dest THEN Origin || '-' || Dest ELSE Dest || '-' || Origin END AS flt_ndir
FROM coupons
"""

COUPON_CABIN_SQL = f"""
SELECT Year, Quarter, ItinID, SeqNum, FareClass, {_CABIN_CASE} AS cabin FROM coupons
"""

TICKET_CABIN_SQL = f"""
WITH c AS (SELECT Year, Quarter, ItinID, {_CABIN_CASE} AS cabin FROM coupons),
s AS (SELECT Year, Quarter, ItinID, count(*) AS n,
             count(*) FILTER (WHERE cabin = 'Coach') AS co, count(*) FILTER (WHERE cabin = 'First') AS fi,
             count(*) FILTER (WHERE cabin = 'Business') AS bu, count(*) FILTER (WHERE cabin = 'Unknown') AS un
      FROM c GROUP BY Year, Quarter, ItinID)
SELECT Year, Quarter, ItinID, co = n AS FareClass_Coach_Only, fi = n AS FareClass_First_Only,
       bu = n AS FareClass_Business_Only, un = n AS FareClass_Unknown_Only,
       NOT (co = n OR fi = n OR bu = n OR un = n) AS FareClass_Mixed
FROM s
"""

CARRIER_MATCH_SHARE_SQL = """
WITH m AS (SELECT Year, Quarter, ItinID,
                  sum(CASE WHEN TkCarrier = OpCarrier THEN Distance ELSE 0 END) AS matched_distance
           FROM coupons GROUP BY Year, Quarter, ItinID)
SELECT t.Year, t.Quarter, t.ItinID, t.Distance, m.matched_distance,
       CASE WHEN t.Distance = 0 OR t.Distance IS NULL THEN NULL
            ELSE m.matched_distance / t.Distance END AS TkOpDistPropMatch
FROM tickets t JOIN m ON m.Year = t.Year AND m.Quarter = t.Quarter AND m.ItinID = t.ItinID
"""
