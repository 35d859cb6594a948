"""How markets change from quarter to quarter: fares of like products, and carriers that come and go.

Both read prepared tickets, count every row once, and leave out rows without a
market or a reporting carrier. Quarters are numbered by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odlens.schemas import CABIN_FLAGS
from odlens.session import materialize

QUARTER_OF_PERIOD = ["CAST(period DIV 4 AS INT) AS Year", "CAST(period % 4 + 1 AS INT) AS Quarter"]


def _carried(prepared: DataFrame) -> DataFrame:
    return prepared.where("OD_ndir IS NOT NULL AND RPCarrier IS NOT NULL").withColumn("period", F.expr("Year * 4 + Quarter - 1"))


def fare_index(prepared: DataFrame) -> DataFrame:
    """A chained Fisher index of fares, 100 in the first quarter.

    A product is a market, carrier, trip type and cabin class. Each quarter is compared
    with the nearest earlier one over the products sold in both, so a shift of traffic to
    dearer markets is no rise in price. Without common products the index is null from
    there on. A product's quarters meet in one window; what follows has at most one row
    for each pair of quarters.
    """
    product = ["OD_ndir", "RPCarrier", "RoundTrip", "cabin"]
    cabin = F.coalesce(*[F.when(F.col(c), F.lit(c)) for c in CABIN_FLAGS])
    sold = (_carried(prepared).withColumn("cabin", cabin).groupBy("period", *product)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("ItinFare").alias("fares"), F.avg("ItinFare").alias("price")))
    history = Window.partitionBy(*product).orderBy("period")
    earlier = {f"old_{c}": F.lag(c).over(history) for c in ("period", "n", "fares", "price")}
    pairs = (sold.withColumns(earlier).groupBy("period", "old_period")
             .agg(F.sum("n").alias("n"), F.sum("fares").alias("fares"), F.sum("old_fares").alias("old_at_old"),
                  F.sum(F.col("price") * F.col("old_n")).alias("new_at_old"),
                  F.sum(F.col("old_price") * F.col("n")).alias("old_at_new")))
    quarters = pairs.groupBy("period").agg(F.sum("n").alias("tickets"), F.sum("fares").alias("fares"),
                                           F.collect_list(F.struct(*pairs.columns)).alias("pairs"))
    in_order = Window.orderBy("period")
    compared = (quarters.withColumn("before", F.lag("period").over(in_order))
                .withColumn("m", F.get(F.filter("pairs", lambda p: p["old_period"] == F.col("before")), F.lit(0))))
    laspeyres, paasche = F.try_divide("m.new_at_old", "m.old_at_old"), F.try_divide("m.fares", "m.old_at_new")
    changed = compared.withColumn("change", F.sqrt(laspeyres * paasche))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbroken = F.count_if(F.col("before").isNotNull() & F.col("change").isNull()).over(so_far) == 0
    return changed.select(
        *map(F.expr, QUARTER_OF_PERIOD), "tickets", (F.col("fares") / F.col("tickets")).alias("mean_fare"),
        F.when(F.col("before").isNotNull(), F.coalesce("m.n", F.lit(0))).cast("bigint").alias("matched_tickets"), "change",
        F.when(unbroken, 100 * F.product(F.coalesce("change", F.lit(1.0))).over(so_far)).alias("fare_index"))


def carrier_entries(prepared: DataFrame, min_tickets: int = 1) -> DataFrame:
    """Carriers that began or ceased to serve a market, and the fares of those that stayed.

    A carrier serves a market in a quarter with at least ``min_tickets`` rows. Quarters are
    compared with the calendar quarter before, where both have rows at all; Year and Quarter
    name the later one. Fares are counted by value first, so a median reads one row for each
    different fare, however many tickets a market has.
    """
    fares = materialize(_carried(prepared).groupBy("period", "OD_ndir", "RPCarrier", "FarePerMile").agg(F.count(F.lit(1)).alias("n")))
    periods = fares.select("period").distinct()
    both = periods.join(periods.select((F.col("period") + 1).alias("period")), "period")  # one row per quarter
    sides = F.explode(F.array(F.struct(F.col("period"), F.lit(True).alias("later")),
                              F.struct((F.col("period") + 1).alias("period"), F.lit(False).alias("later"))))
    seen = fares.withColumn("side", sides).drop("period").select("*", "side.*").drop("side").join(F.broadcast(both), "period")

    def median(chosen: Column) -> Column:
        return F.percentile(F.when(chosen, F.col("FarePerMile")), F.lit(0.5), F.col("n"))

    later = F.col("later")
    carriers = (seen.groupBy("period", "OD_ndir", "RPCarrier")
                .agg(F.sum(F.when(later, F.col("n")).otherwise(0)).alias("new"), F.sum(F.when(~later, F.col("n")).otherwise(0)).alias("old"),
                     median(later).alias("new_fare"), median(~later).alias("old_fare"))
                .withColumn("serves", F.col("new") >= min_tickets).withColumn("served", F.col("old") >= min_tickets))
    staying = carriers.where("serves AND served").select("period", "OD_ndir", "RPCarrier")
    stayed = (seen.join(staying, staying.columns).groupBy("period", "OD_ndir")
              .agg(F.count_distinct("RPCarrier").alias("stayers"), median(~later).alias("fare_before"), median(later).alias("fare_after")))
    market = Window.partitionBy("period", "OD_ndir")
    entered = F.col("serves")
    return (carriers.withColumn("all_new", F.sum("new").over(market)).withColumn("all_old", F.sum("old").over(market))
            .where("serves <> served").join(stayed, ["period", "OD_ndir"], "left")
            .select(*map(F.expr, QUARTER_OF_PERIOD), "OD_ndir", "RPCarrier", F.when(entered, "entry").otherwise("exit").alias("change"),
                    F.when(entered, F.col("new")).otherwise(F.col("old")).alias("tickets"),
                    F.when(entered, F.col("new") / F.col("all_new")).otherwise(F.col("old") / F.col("all_old")).alias("share"),
                    F.when(entered, F.col("new_fare")).otherwise(F.col("old_fare")).alias("own_fare"),
                    F.coalesce("stayers", F.lit(0)).cast("bigint").alias("stayers"), "fare_before", "fare_after"))


FARE_INDEX_TEMPLATE = """
WITH RECURSIVE r AS (SELECT Year * 4 + Quarter - 1 AS t, ItinFare AS fare, concat_ws('|', OD_ndir, RPCarrier, RoundTrip, FareClass_Coach_Only,
    FareClass_First_Only, FareClass_Business_Only, FareClass_Unknown_Only) AS product
  FROM ({prepared}) WHERE OD_ndir IS NOT NULL AND RPCarrier IS NOT NULL),
s AS (SELECT t, product, count(*) AS q, avg(fare) AS p FROM r GROUP BY ALL),
d AS (SELECT t, count(*) AS tickets, avg(fare) AS mean_fare, lag(t) OVER (ORDER BY t) AS b, row_number() OVER (ORDER BY t) AS k
      FROM r GROUP BY t),
c AS (SELECT d.t, sum(n.q) AS matched, sqrt(sum(n.p * o.q) / sum(o.p * o.q) * sum(n.p * n.q) / sum(o.p * n.q)) AS change
      FROM d JOIN s n ON n.t = d.t JOIN s o ON o.t = d.b AND o.product = n.product GROUP BY d.t),
i AS (SELECT k, CAST(100 AS DOUBLE) AS fare_index FROM d WHERE k = 1
      UNION ALL SELECT d.k, i.fare_index * c.change FROM i JOIN d ON d.k = i.k + 1 LEFT JOIN c ON c.t = d.t)
SELECT CAST(d.t // 4 AS INTEGER) AS Year, CAST(d.t % 4 + 1 AS INTEGER) AS Quarter, tickets, mean_fare,
       CASE WHEN b IS NOT NULL THEN CAST(coalesce(matched, 0) AS BIGINT) END AS matched_tickets, change, fare_index
FROM d LEFT JOIN c ON c.t = d.t LEFT JOIN i ON i.k = d.k
"""

CARRIER_ENTRIES_TEMPLATE = """
WITH r AS (SELECT Year * 4 + Quarter - 1 AS t, OD_ndir, RPCarrier, FarePerMile FROM ({prepared})
           WHERE OD_ndir IS NOT NULL AND RPCarrier IS NOT NULL),
s AS (SELECT t, OD_ndir, RPCarrier, count(*) AS n, median(FarePerMile) AS fare FROM r GROUP BY ALL),
m AS (SELECT t, OD_ndir, count(*) AS n FROM r GROUP BY ALL),
q AS (SELECT DISTINCT t FROM r WHERE t - 1 IN (SELECT t FROM r)),
e AS (SELECT q.t, s.t AS own_t, 'entry' AS change, s.* EXCLUDE (t) FROM q JOIN s ON s.t = q.t
      WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.t = q.t - 1 AND o.OD_ndir = s.OD_ndir AND o.RPCarrier = s.RPCarrier)
      UNION ALL
      SELECT q.t, s.t, 'exit', s.* EXCLUDE (t) FROM q JOIN s ON s.t = q.t - 1
      WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.t = q.t AND o.OD_ndir = s.OD_ndir AND o.RPCarrier = s.RPCarrier)),
k AS (SELECT a.t, a.OD_ndir, a.RPCarrier FROM s a JOIN s b ON b.t = a.t - 1 AND b.OD_ndir = a.OD_ndir AND b.RPCarrier = a.RPCarrier),
f AS (SELECT k.t, k.OD_ndir, count(DISTINCT k.RPCarrier) AS stayers, median(r.FarePerMile) FILTER (WHERE r.t < k.t) AS fare_before,
             median(r.FarePerMile) FILTER (WHERE r.t = k.t) AS fare_after
      FROM k JOIN r ON r.OD_ndir = k.OD_ndir AND r.RPCarrier = k.RPCarrier AND r.t IN (k.t, k.t - 1) GROUP BY ALL)
SELECT CAST(e.t // 4 AS INTEGER) AS Year, CAST(e.t % 4 + 1 AS INTEGER) AS Quarter, e.OD_ndir, e.RPCarrier, change, e.n AS tickets,
       e.n / m.n AS share, e.fare AS own_fare, coalesce(stayers, 0) AS stayers, fare_before, fare_after
FROM e JOIN m ON m.t = e.own_t AND m.OD_ndir = e.OD_ndir LEFT JOIN f ON f.t = e.t AND f.OD_ndir = e.OD_ndir
"""
