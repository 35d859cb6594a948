"""Exact nearest neighbours among standardised market vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odlens.session import materialize, ship_package


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances from plain differences: the same both ways, and 0 for equal vectors."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += np.subtract.outer(x, y) ** 2
    return np.sqrt(total)


def squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances from one matrix product, and how far off they may be by rounding."""
    size = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)
    return size - 2 * (a @ b.T), 1e-12 * size


def pairs_within(a: np.ndarray, b: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` no farther apart than ``bound`` has for the first, with their distance."""
    rough, slack = squares(a, b)
    i, j = np.nonzero(rough - slack <= bound[:, None] ** 2 * (1 + 1e-12))
    away = np.sqrt(((a[i] - b[j]) ** 2).sum(axis=1))
    return i, j, away


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float)


def similar_markets(points: DataFrame, n: int = 10, block_size: int = 1024, id_col: str = "OD_ndir", vec_col: str = "scaled") -> DataFrame:
    """For every market its ``n`` nearest others: (id, rank, similar_<id>, distance).

    Markets join the nearest of a few pivot markets, and each pivot's markets form
    blocks of about ``block_size``. The n-th distance within a market's own block
    bounds what can still be among its n nearest. By the triangle inequality two blocks
    need comparing only if their pivots lie no farther apart than both blocks' radii
    and the first one's largest bound, so most pairs of far blocks are never formed.
    """
    spark = points.sparkSession
    ship_package(spark)
    points = materialize(points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v")))
    n_pivots = -(-points.count() // block_size)
    pivots = _matrix(points.orderBy(F.xxhash64("id"), "id").limit(n_pivots).toPandas()["v"])

    @F.pandas_udf("pivot int, away double")
    def nearest_pivot(vectors: pd.Series) -> pd.DataFrame:
        away = distances(_matrix(vectors), pivots)
        return pd.DataFrame({"pivot": away.argmin(axis=1).astype(np.int32), "away": away.min(axis=1)})

    placed = materialize(points.withColumn("p", nearest_pivot("v")).select("id", "v", "p.*"))
    sizes = placed.groupBy("pivot").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    blocked = (placed.join(F.broadcast(sizes), "pivot")  # one row a pivot
               .withColumn("block", F.concat_ws("/", "pivot", F.pmod(F.xxhash64("id"), "blocks"))).drop("blocks"))

    def bound(block: pd.DataFrame) -> pd.DataFrame:
        v, bounds = _matrix(block["v"]), np.full(len(block), np.inf)
        if len(v) > n:
            rough, slack = squares(v, v)
            bounds = np.sqrt(np.maximum(np.partition(rough + slack, n, axis=1)[:, n], 0))  # the nearest is the market itself
        return block.assign(bound=bounds)

    schema = "pivot int, id string, v array<double>, away double, block string, bound double"
    bounded = materialize(blocked.groupBy("block").applyInPandas(bound, schema))
    blocks = bounded.groupBy("block", "pivot").agg(F.max("away").alias("radius"), F.max("bound").alias("reach")).toPandas()
    places, radius = pivots[blocks["pivot"]] if len(blocks) else pivots, blocks["radius"].to_numpy()
    names = blocks["block"].to_numpy()

    @F.pandas_udf("array<string>")
    def within_reach(pivot: pd.Series, own_radius: pd.Series, reach: pd.Series) -> pd.Series:
        gap = distances(pivots[pivot], places) - own_radius.to_numpy()[:, None] - radius
        return pd.Series([names[g <= r * (1 + 1e-9) + 1e-9].tolist() for g, r in zip(gap, reach)])

    pairs = materialize(bounded.groupBy("block", "pivot").agg(F.max("away").alias("radius"), F.max("bound").alias("reach"))
                        .select(F.col("block").alias("from"), F.explode(within_reach("pivot", "radius", "reach")).alias("to")))
    left = bounded.join(pairs, F.col("block") == F.col("from")).select("from", "to", "id", "v", "bound")
    right = bounded.join(pairs, F.col("block") == F.col("to")).select(
        F.col("from").alias("near"), F.col("to").alias("far"), F.col("id").alias("other"), F.col("v").alias("w"))

    def nearest(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        ids, others = a["id"].to_numpy(), b["other"].to_numpy()
        i, j, away = pairs_within(_matrix(a["v"]), _matrix(b["w"]), a["bound"].to_numpy())
        order = np.lexsort((away, i))
        order = order[ids[i[order]] != others[j[order]]]
        row = i[order]
        best = order[np.arange(len(order)) - np.searchsorted(row, row) < n]
        return pd.DataFrame({"id": ids[i[best]], "other": others[j[best]], "distance": away[best]})

    parts = max(1, min(pairs.count(), 4096))
    found = (left.repartition(parts, "from", "to").groupBy("from", "to").cogroup(right.repartition(parts, "near", "far").groupBy("near", "far"))
             .applyInPandas(nearest, "id string, other string, distance double"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= n)
            .select(F.col("id").alias(id_col), "rank", F.col("other").alias(f"similar_{id_col}"), "distance"))
