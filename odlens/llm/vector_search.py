"""Nearest neighbours from randomly rotated one-bit codes.

Vectors are centred, scaled to length one and rotated at random; the code keeps
only the signs, packed into 64-bit words, beside two correction scalars: the
distance from the centre and the code's inner product with its vector. Inner
products with a query are estimated from bit counts, with an error bound that
holds for nearly all vectors. A query reranks by exact distance those vectors
whose bound still lets them be among its nearest.

Both sides are dealt into blocks of bounded size, and each pair of blocks is one
task's group, which returns only its nearest rows. Every vector is coded and
compared; only the centre comes from a sample of at most about ``CENTRE_ROWS`` rows.

Defined cases: vectors that are null, zero, of another dimension than most, or
with null or non-finite components take no part, nor do rows without an id; of
rows that repeat an id the smallest vector counts; equal distances go to the
smaller id; fewer candidates than ``k`` are all returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odlens.llm.storage import stored

CENTRE_ROWS = 10_000
QUERY_BITS = 6
RESULT = "query_id long, vec_id long, score double"


def rotation(dimension: int, seed: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))[0]


class OneBitCoder:
    """Codes vectors around a centre and bounds their distances to queries."""

    def __init__(self, centre: list[float], seed: int = 11, error_scale: float = 3.0):
        self.centre = np.array(centre)
        self.dimension = len(centre)
        self.turn = rotation(self.dimension, seed)
        self.error_scale = error_scale

    def _turned(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = (x - self.centre) @ self.turn
        length = np.linalg.norm(away, axis=1)
        return away / np.maximum(length, 1e-300)[:, None], length

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-self.dimension // 64) * 64), np.uint8)
        padded[:, :self.dimension] = bits
        return np.packbits(padded, axis=1).view(np.uint64)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, distance from the centre, and the inner product of code and vector."""
        unit, length = self._turned(x)
        fit = np.abs(unit).sum(1) / np.sqrt(self.dimension)
        return self._packed(unit > 0), length, np.where(length > 0, fit, 1.0)

    def bounds(self, codes, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of squared distances, queries x vectors."""
        bits, length, fit = codes
        unit, away = self._turned(queries)
        low, high = unit.min(1, keepdims=True), unit.max(1, keepdims=True)
        step = np.maximum(high - low, 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((unit - low) / step).astype(np.int64)
        sums = np.zeros((len(queries), len(bits)))
        for plane in range(QUERY_BITS):
            mask = self._packed(levels >> plane & 1)
            for word in range(bits.shape[1]):
                sums += np.bitwise_count(mask[:, word, None] & bits[None, :, word]) * float(1 << plane)
        ones = np.bitwise_count(bits).sum(1)
        inner = (2 * (step * sums + low * ones) - unit.sum(1, keepdims=True)) / np.sqrt(self.dimension) / fit
        error = self.error_scale * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(self.dimension - 1, 1)) + step / fit
        base, scale = length ** 2 + away[:, None] ** 2, 2 * length * away[:, None]
        return base - scale * np.minimum(inner + error, 1), base - scale * np.maximum(inner - error, -1)


def nearest_in_block(coder: OneBitCoder, ids: np.ndarray, vectors: np.ndarray, codes, query_ids: np.ndarray,
                     queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's ``k`` nearest rows of a block by exact distance, itself left out."""
    rows = []
    for at in range(0, len(queries), 64):
        lower, upper = coder.bounds(codes, queries[at:at + 64])
        for query_id, query, low, high in zip(query_ids[at:at + 64], queries[at:at + 64], lower, upper):
            own = ids == query_id
            high[own] = np.inf
            limit = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
            chosen = np.flatnonzero((low <= limit * (1 + 1e-9) + 1e-9) & ~own)
            exact = np.sqrt(((vectors[chosen] - query) ** 2).sum(1))
            best = np.lexsort((ids[chosen], exact))[:k]
            rows += ((int(query_id), int(ids[chosen[b]]), float(exact[b])) for b in best)
    return rows


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows that take part, one per id."""
    v = F.col("vector")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & fine).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 16_384, block_queries: int = 2_048) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` (over ``vec_id``) holds.

    Returns query_id, rank (from 1), vec_id, score (Euclidean distance).
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most["n"])
    share = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit("centre")), 11) / float(1 << 53)
    sample = rows.where(share * most["rows"] < CENTRE_ROWS).select("vector").toPandas()["vector"]
    coder = OneBitCoder(np.mean(np.stack(sample), 0).tolist() if len(sample) else [0.0] * most["n"])
    blocks, groups = -(-most["rows"] // block_rows), -(-most["queries"] // block_queries)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame([], columns=["query_id", "vec_id", "score"])
        block = np.stack(left["vector"])
        found = nearest_in_block(coder, left["vec_id"].to_numpy(), block, coder.encode(block),
                                 right["vec_id"].to_numpy(), np.stack(right["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)).cast("array<long>"))

    stock = rows.withColumn("block", dealt(blocks)).withColumn("group", every(groups))
    asked = rows.where(is_query).withColumn("group", dealt(groups)).withColumn("block", every(blocks))
    near = stock.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
