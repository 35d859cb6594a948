"""Data-quality checks. Each returns a small ``(check, violations)`` table computed
by one distributed aggregation; ``raise_on`` turns violations into a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.operators.tickets import break_counts, incomplete_keys, resolve_ticket_od
from odlens.schemas import CABIN_FLAGS, TICKET_KEY


class CheckFailed(AssertionError):
    pass


def raise_on(checks: DataFrame, count_columns=("violations",)) -> None:
    """Fail when any count column of a check table is positive (the table is tiny)."""
    bad = checks.where(" OR ".join(f"{c} > 0" for c in count_columns)).collect()
    if bad:
        raise CheckFailed("; ".join(str(r.asDict()) for r in bad))


def _one_check(df: DataFrame, name: str, violation) -> DataFrame:
    return df.agg(F.count_if(violation).alias("violations")).select(
        F.lit(name).alias("check"), F.col("violations").cast("bigint"))


def check_break_domain(coupons: DataFrame) -> DataFrame:
    """Cleaned break flags must be 0 or 1; a raw marker other than 'X' or null counts."""
    kept = coupons.join(incomplete_keys(coupons), TICKET_KEY, "left_anti")
    raw = F.col("Break")
    return _one_check(kept, "break_domain", raw.isNotNull() & (raw != "X"))


def check_not_null(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """BreakCnt and RoundTrip must be non-null in the resolved-ticket/break join."""
    joined = (resolve_ticket_od(tickets, coupons)
              .join(break_counts(coupons).select(*TICKET_KEY, "BreakCnt"), TICKET_KEY, "left"))
    agg = joined.agg(F.count_if(F.col("BreakCnt").isNull()).alias("b"),
                     F.count_if(F.col("RoundTrip").isNull()).alias("r"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("BreakCnt_not_null").alias("check"), F.col("b").cast("bigint").alias("violations")),
        F.struct(F.lit("RoundTrip_not_null").alias("check"), F.col("r").cast("bigint").alias("violations")),
    )))


def check_cabin_partition(prepared: DataFrame) -> DataFrame:
    """Exactly one of the five cabin flags must be true on every prepared ticket."""
    true_count = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in CABIN_FLAGS)
    return _one_check(prepared, "cabin_partition", true_count != 1)


def dropped_itinerary_count(coupons: DataFrame, prepared: DataFrame) -> DataFrame:
    """Distinct coupon itineraries, how many survive preparation, and the difference.

    Prepared keys always have coupons, so one left join of the distinct keys
    counts both sides in a single aggregation.
    """
    coupon_keys = coupons.select(*TICKET_KEY).distinct()
    kept = prepared.select(*TICKET_KEY).distinct().withColumn("_kept", F.lit(1))
    agg = coupon_keys.join(kept, TICKET_KEY, "left").agg(
        F.count(F.lit(1)).alias("coupon_itineraries"), F.count("_kept").alias("kept_itineraries"))
    return agg.select(
        F.col("coupon_itineraries").cast("bigint"), F.col("kept_itineraries").cast("bigint"),
        (F.col("coupon_itineraries") - F.col("kept_itineraries")).cast("bigint").alias("dropped"))


CHECK_BREAK_DOMAIN_SQL = """
SELECT 'break_domain' AS "check", CAST(count(*) FILTER (WHERE Break IS NOT NULL AND Break <> 'X') AS BIGINT) AS violations
FROM coupons c WHERE NOT EXISTS (SELECT 1 FROM coupons m WHERE m.Year = c.Year AND m.Quarter = c.Quarter
                                  AND m.ItinID = c.ItinID AND m.FareClass IS NULL)
"""

CHECK_CABIN_PARTITION_TEMPLATE = """
SELECT 'cabin_partition' AS "check", CAST(count(*) FILTER (WHERE
  (CASE WHEN FareClass_Coach_Only THEN 1 ELSE 0 END) + (CASE WHEN FareClass_First_Only THEN 1 ELSE 0 END)
  + (CASE WHEN FareClass_Business_Only THEN 1 ELSE 0 END) + (CASE WHEN FareClass_Unknown_Only THEN 1 ELSE 0 END)
  + (CASE WHEN FareClass_Mixed THEN 1 ELSE 0 END) <> 1) AS BIGINT) AS violations
FROM ({prepared})
"""

DROPPED_ITINERARY_COUNT_TEMPLATE = """
WITH c AS (SELECT DISTINCT Year, Quarter, ItinID FROM coupons),
p AS (SELECT DISTINCT Year, Quarter, ItinID FROM ({prepared}))
SELECT CAST((SELECT count(*) FROM c) AS BIGINT) AS coupon_itineraries,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS kept_itineraries,
       CAST((SELECT count(*) FROM c) - (SELECT count(*) FROM p) AS BIGINT) AS dropped
"""


def check_od_coverage(in_scope: DataFrame) -> DataFrame:
    """Markets missing from, or extra or repeated in, the stop, cabin and carrier tables.

    Each table is compared with the distinct markets by one full outer join on
    the market key; ``list_missing_markets`` returns the gaps themselves.
    """
    from odlens.operators.markets import distinct_ods, od_cabin_mix, od_stop_mix, od_top_carrier
    ods = distinct_ods(in_scope).select("OD_ndir").withColumn("_in", F.lit(1))
    parts = []
    for name, table in (("stop_mix", od_stop_mix(in_scope)), ("cabin_mix", od_cabin_mix(in_scope)),
                        ("top_carrier", od_top_carrier(in_scope))):
        counts = table.groupBy("OD_ndir").agg(F.count(F.lit(1)).alias("_n"))
        j = ods.join(counts, "OD_ndir", "full_outer")
        parts.append(j.agg(
            F.count_if(F.col("_n").isNull()).cast("bigint").alias("missing"),
            F.sum(F.when(F.col("_in").isNull(), F.col("_n"))
                  .otherwise(F.greatest(F.coalesce("_n", F.lit(0)) - 1, F.lit(0)))).cast("bigint")
            .alias("extra"))
            .select(F.lit(name).alias("check"), "missing", F.coalesce("extra", F.lit(0)).cast("bigint")
                    .alias("extra")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_missing_markets(in_scope: DataFrame) -> DataFrame:
    """(OD_ndir, check) of every market in scope without a row in the stop, cabin or carrier table."""
    from odlens.operators.markets import distinct_ods, od_cabin_mix, od_stop_mix, od_top_carrier
    tables = {"stop_mix": od_stop_mix, "cabin_mix": od_cabin_mix, "top_carrier": od_top_carrier}
    missing = [distinct_ods(in_scope).select("OD_ndir").join(table(in_scope).select("OD_ndir"), "OD_ndir", "left_anti")
               .withColumn("check", F.lit(name)) for name, table in tables.items()]
    return missing[0].unionByName(missing[1]).unionByName(missing[2])


def check_share_sum(cabin_mix: DataFrame) -> DataFrame:
    """Markets whose five cabin shares do not sum to strictly between 0.99 and 1.01."""
    s = (F.col("prop_Coach") + F.col("prop_First") + F.col("prop_Business")
         + F.col("prop_Unknown") + F.col("prop_Mixed"))
    return _one_check(cabin_mix, "cabin_share_sum", ~F.coalesce((s > 0.99) & (s < 1.01), F.lit(False)))
