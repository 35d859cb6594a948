"""Data-quality reports over the raw tables: preparation funnel, conflicting
ticket duplicates, orphan itineraries and coupon rows breaking format rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.functions.codes import is_break
from odlens.operators.tickets import consistent_breaks, dedupe_tickets, fare_in_bounds
from odlens.schemas import TICKET_KEY

FUNNEL_STEPS = ["raw", "dedupe", "credible", "fare_bounds", "complete_fare_class", "resolve_od",
                "consistent_breaks"]


def funnel_counts(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Ticket rows (and the coupon rows of their keys) surviving each preparation step.

    Rather than running the pipeline once per step, every deduplicated ticket
    row is annotated with the steps it survives and its fan-out at origin and
    destination resolution; one aggregation by key and one global sum then
    yield all counts. The leg table is grouped once for completeness, break
    count and the number of candidate origin and destination legs. Both tables
    are dealt by key before they are grouped, so that what a task holds is
    bounded by the size of a shuffle partition.
    """
    legs = coupons.repartition(*TICKET_KEY).groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("coupon_rows"),
        F.count_if(F.col("FareClass").isNull()).alias("missing"),
        F.count_if(is_break("Break")).alias("BreakCnt"),
        F.count_if(F.col("SeqNum") == 1).alias("origins"),
        F.count_if(F.col("SeqNum") == F.col("Coupons")).alias("ow_ends"),
        F.count_if((F.col("SeqNum") != F.col("Coupons")) & is_break("Break")).alias("rt_ends"))
    credible = F.coalesce((F.col("DollarCred") == 1) & (F.col("ItinGeoType") == 2)
                          & (F.col("BulkFare") == 0), F.lit(False))
    fare_ok = credible & fare_in_bounds()
    complete = fare_ok & F.coalesce(F.col("missing") == 0, F.lit(True))
    fan = F.when(complete & F.col("RoundTrip").isin(0, 1),
                 F.coalesce(F.col("origins"), F.lit(0)) * F.when(
                     F.col("RoundTrip") == 0, F.coalesce(F.col("ow_ends"), F.lit(0)))
                 .otherwise(F.coalesce(F.col("rt_ends"), F.lit(0)))).otherwise(F.lit(0)).cast("bigint")
    kept = F.when(consistent_breaks(), fan).otherwise(F.lit(0)).cast("bigint")
    rows = (dedupe_tickets(tickets).join(legs, TICKET_KEY, "left")
            .select(*TICKET_KEY, "coupon_rows", F.lit(1).cast("bigint").alias("s2"),
                    credible.cast("bigint").alias("s3"), fare_ok.cast("bigint").alias("s4"),
                    complete.cast("bigint").alias("s5"), fan.alias("s6"), kept.alias("s7")))
    steps = ["s2", "s3", "s4", "s5", "s6", "s7"]
    per_key = rows.groupBy(*TICKET_KEY).agg(
        F.max(F.coalesce("coupon_rows", F.lit(0))).alias("coupon_rows"),
        *[F.sum(s).alias(s) for s in steps])
    totals = per_key.agg(*[F.sum(s).alias(f"t_{s}") for s in steps],
                         *[F.sum(F.when(F.col(s) > 0, F.col("coupon_rows")).otherwise(0)).alias(f"c_{s}")
                           for s in steps])
    raw = tickets.agg(F.count(F.lit(1)).alias("t")).join(
        coupons.agg(F.count(F.lit(1)).alias("c")), how="inner")
    structs = [F.struct(F.lit(1).alias("step_order"), F.lit("raw").alias("step"),
                        F.col("t").alias("tickets"), F.col("c").alias("coupons"))]
    for i, s in enumerate(steps):
        structs.append(F.struct(F.lit(i + 2).alias("step_order"), F.lit(FUNNEL_STEPS[i + 1]).alias("step"),
                                F.col(f"t_{s}").alias("tickets"), F.col(f"c_{s}").alias("coupons")))
    return (totals.join(raw, how="inner").select(F.inline(F.array(*structs)))
            .select(F.col("step_order").cast("int"), "step",
                    F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
                    F.coalesce(F.col("coupons"), F.lit(0)).cast("bigint").alias("coupons")))


def conflicting_ticket_duplicates(tickets: DataFrame) -> DataFrame:
    """Keys with at least two distinct rows, and which columns disagree among them.

    Distinct rows are counted after a map-side-combined grouping on all
    columns; a column differs when its min and max differ or when only some
    rows are null.
    """
    cols = [c for c in tickets.columns]
    distinct = tickets.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    others = sorted((c for c in cols), key=lambda s: s.encode("utf-8"))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per_key = distinct.groupBy(*TICKET_KEY).agg(*aggs).where(F.col("distinct_rows") >= 2)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("distinct_rows"))),
                      F.lit(c)) for c in others]
    return per_key.select(*TICKET_KEY, F.col("rows").cast("bigint"),
                          F.col("distinct_rows").cast("bigint"),
                          F.array_compact(F.array(*differs)).alias("columns_differing"))


def orphan_itineraries(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Keys present in only one of the two tables, with that side's row count."""
    t = tickets.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("_t"))
    c = coupons.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("_c"))
    joined = t.join(c, TICKET_KEY, "full_outer").where(F.col("_t").isNull() | F.col("_c").isNull())
    return joined.select(*TICKET_KEY,
                         F.when(F.col("_c").isNull(), F.lit("ticket_only")).otherwise(F.lit("coupon_only"))
                         .alias("side"),
                         F.coalesce("_t", "_c").cast("bigint").alias("rows"))


# Raw coupon format rules, in reporting order: (name, condition that holds).
def coupon_rules():
    def upper(col, n):
        return F.coalesce(F.col(col).rlike(rf"^[A-Z]{{{n}}}\z"), F.lit(False))

    return [
        ("origin", upper("Origin", 3)),
        ("dest", upper("Dest", 3)),
        ("origin_state", upper("OriginState", 2)),
        ("dest_state", upper("DestState", 2)),
        ("break", F.col("Break").isNull() | F.coalesce(F.col("Break") == "X", F.lit(False))),
        ("fare_class", F.coalesce(F.col("FareClass").isin("X", "Y", "F", "G", "C", "D", "U"), F.lit(False))),
        ("seq_num", F.coalesce((F.col("SeqNum") >= 1) & (F.col("SeqNum") <= F.col("Coupons")), F.lit(False))),
        ("distance", F.coalesce(F.col("Distance") > 0, F.lit(False))),
    ]


def invalid_coupon_rows(coupons: DataFrame) -> DataFrame:
    """Coupon rows failing at least one format rule, with every failed rule's name."""
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in coupon_rules()]))
    return (coupons.select(*TICKET_KEY, "SeqNum", failed.alias("failed"))
            .where(F.size("failed") > 0))


def quarantine_invalid_coupons(coupons: DataFrame, path: str) -> None:
    """Write the failing coupon rows, all their columns plus the reasons."""
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in coupon_rules()]))
    (coupons.withColumn("failed", failed).where(F.size("failed") > 0)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("Year", "Quarter").parquet(path))


ORPHAN_ITINERARIES_SQL = """
WITH t AS (SELECT Year, Quarter, ItinID, count(*) AS n FROM tickets GROUP BY ALL),
c AS (SELECT Year, Quarter, ItinID, count(*) AS n FROM coupons GROUP BY ALL)
SELECT t.Year, t.Quarter, t.ItinID, 'ticket_only' AS side, CAST(t.n AS BIGINT) AS rows FROM t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.Year = t.Year AND c.Quarter = t.Quarter AND c.ItinID = t.ItinID)
UNION ALL
SELECT c.Year, c.Quarter, c.ItinID, 'coupon_only', CAST(c.n AS BIGINT) FROM c
WHERE NOT EXISTS (SELECT 1 FROM t WHERE c.Year = t.Year AND c.Quarter = t.Quarter AND c.ItinID = t.ItinID)
"""

INVALID_COUPON_ROWS_SQL = """
SELECT Year, Quarter, ItinID, SeqNum, failed FROM (
  SELECT Year, Quarter, ItinID, SeqNum, list_filter([
    CASE WHEN coalesce(regexp_full_match(Origin, '[A-Z]{3}'), false) THEN NULL ELSE 'origin' END,
    CASE WHEN coalesce(regexp_full_match(Dest, '[A-Z]{3}'), false) THEN NULL ELSE 'dest' END,
    CASE WHEN coalesce(regexp_full_match(OriginState, '[A-Z]{2}'), false) THEN NULL ELSE 'origin_state' END,
    CASE WHEN coalesce(regexp_full_match(DestState, '[A-Z]{2}'), false) THEN NULL ELSE 'dest_state' END,
    CASE WHEN Break IS NULL OR Break = 'X' THEN NULL ELSE 'break' END,
    CASE WHEN coalesce(FareClass IN ('X', 'Y', 'F', 'G', 'C', 'D', 'U'), false) THEN NULL ELSE 'fare_class' END,
    CASE WHEN coalesce(SeqNum >= 1 AND SeqNum <= Coupons, false) THEN NULL ELSE 'seq_num' END,
    CASE WHEN coalesce(Distance > 0, false) THEN NULL ELSE 'distance' END], lambda x: x IS NOT NULL) AS failed
  FROM coupons) WHERE len(failed) > 0
"""

_KEY_MATCH = "c.Year = t.Year AND c.Quarter = t.Quarter AND c.ItinID = t.ItinID"

FUNNEL_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM tickets),
cr AS (SELECT * FROM d WHERE DollarCred = 1 AND ItinGeoType = 2 AND BulkFare = 0),
fb AS (SELECT * FROM cr WHERE (RoundTrip = 0 AND ItinFare > 25 AND ItinFare < 2500)
                           OR (RoundTrip = 1 AND ItinFare > 50)),
cf AS (SELECT * FROM fb t WHERE NOT EXISTS (SELECT 1 FROM coupons c WHERE {_KEY_MATCH} AND c.FareClass IS NULL)),
ro AS (SELECT t.Year, t.Quarter, t.ItinID, t.RoundTrip FROM cf t
       JOIN coupons o ON o.Year = t.Year AND o.Quarter = t.Quarter AND o.ItinID = t.ItinID AND o.SeqNum = 1
       JOIN coupons e ON e.Year = t.Year AND e.Quarter = t.Quarter AND e.ItinID = t.ItinID
        AND ((t.RoundTrip = 0 AND e.SeqNum = e.Coupons) OR (t.RoundTrip = 1 AND e.SeqNum <> e.Coupons AND e.Break = 'X'))),
b AS (SELECT Year, Quarter, ItinID, count(*) FILTER (WHERE Break = 'X') AS n FROM coupons GROUP BY ALL),
cb AS (SELECT r.* FROM ro r LEFT JOIN b ON b.Year = r.Year AND b.Quarter = r.Quarter AND b.ItinID = r.ItinID
       WHERE (r.RoundTrip = 0 AND coalesce(b.n, 0) = 1) OR (r.RoundTrip = 1 AND coalesce(b.n, 0) = 2)),
steps AS (
  SELECT 2 AS step_order, 'dedupe' AS step, Year, Quarter, ItinID FROM d
  UNION ALL SELECT 3, 'credible', Year, Quarter, ItinID FROM cr
  UNION ALL SELECT 4, 'fare_bounds', Year, Quarter, ItinID FROM fb
  UNION ALL SELECT 5, 'complete_fare_class', Year, Quarter, ItinID FROM cf
  UNION ALL SELECT 6, 'resolve_od', Year, Quarter, ItinID FROM ro
  UNION ALL SELECT 7, 'consistent_breaks', Year, Quarter, ItinID FROM cb),
tcount AS (SELECT step_order, step, count(*) AS tickets FROM steps GROUP BY ALL),
kc AS (SELECT Year, Quarter, ItinID, count(*) AS n FROM coupons GROUP BY ALL),
ccount AS (SELECT s.step_order, sum(kc.n) AS coupons
           FROM (SELECT DISTINCT step_order, Year, Quarter, ItinID FROM steps) s
           JOIN kc ON kc.Year = s.Year AND kc.Quarter = s.Quarter AND kc.ItinID = s.ItinID GROUP BY ALL)
SELECT 1 AS step_order, 'raw' AS step, CAST((SELECT count(*) FROM tickets) AS BIGINT) AS tickets,
       CAST((SELECT count(*) FROM coupons) AS BIGINT) AS coupons
UNION ALL
SELECT t.step_order, t.step, CAST(t.tickets AS BIGINT), CAST(coalesce(c.coupons, 0) AS BIGINT)
FROM tcount t LEFT JOIN ccount c ON c.step_order = t.step_order
"""


def _conflicting_sql(columns) -> str:
    ordered = sorted(columns, key=lambda s: s.encode("utf-8"))
    tests = ",\n    ".join(
        f"CASE WHEN count(DISTINCT d.\"{c}\") > 1 OR (count(d.\"{c}\") > 0 AND count(d.\"{c}\") < count(*)) "
        f"THEN '{c}' END" for c in ordered)
    return f"""
WITH d AS (SELECT DISTINCT * FROM tickets),
r AS (SELECT Year, Quarter, ItinID, count(*) AS n FROM tickets GROUP BY ALL)
SELECT d.Year, d.Quarter, d.ItinID, CAST(any_value(r.n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       list_filter([{tests}], lambda x: x IS NOT NULL) AS columns_differing
FROM d JOIN r ON r.Year = d.Year AND r.Quarter = d.Quarter AND r.ItinID = d.ItinID
GROUP BY d.Year, d.Quarter, d.ItinID HAVING count(*) >= 2
"""


CONFLICTING_TICKET_DUPLICATES_SQL = _conflicting_sql([
    "ItinID", "Year", "Quarter", "Origin", "OriginState", "Coupons", "RoundTrip", "OnLine", "DollarCred",
    "FarePerMile", "RPCarrier", "Passengers", "ItinFare", "BulkFare", "Distance", "DistanceGroup",
    "MilesFlown", "ItinGeoType"])
