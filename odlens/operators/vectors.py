"""Market feature vectors and their standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.schemas import INDICATOR_PREFIX, MARKET_MEASURES


def feature_columns(features: DataFrame) -> list[str]:
    """Model feature order: the fourteen measures, then indicators in code order."""
    indicators = sorted((c for c in features.columns if c.startswith(INDICATOR_PREFIX)),
                        key=lambda s: s.encode("utf-8"))
    return [c for c in MARKET_MEASURES if c in features.columns] + indicators


def feature_vectors(features: DataFrame, names=None, id_col: str = "OD_ndir",
                    keep=()) -> DataFrame:
    """(id, features array<double>, feature_names array<string>) for markets with no null feature."""
    names = list(names or feature_columns(features))
    values = F.array(*[F.col(c).cast("double") for c in names])
    no_null = F.lit(True)
    for c in names:
        no_null = no_null & F.col(c).isNotNull()
    return (features.where(no_null)
            .select(*keep, id_col, values.alias("features"),
                    F.array(*[F.lit(n) for n in names]).alias("feature_names")))


def null_feature_markets(features: DataFrame, names=None, id_col: str = "OD_ndir") -> DataFrame:
    """Markets left out of the vectors, with the names of their null features."""
    names = list(names or feature_columns(features))
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]))
    return (features.select(id_col, nulls.alias("null_features"))
            .where(F.size("null_features") > 0))


def feature_statistics(vectors: DataFrame, group=(), vec_col: str = "features") -> DataFrame:
    """Per (group, position): mean and population standard deviation.

    Positions are exploded and aggregated with map-side combining, so only one
    partial row per position and task crosses the shuffle.
    """
    group = list(group)
    return (vectors.select(*group, F.posexplode(vec_col).alias("position", "value"))
            .groupBy(*group, "position")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")))


def statistics_arrays(stats: DataFrame, group=()) -> DataFrame:
    """Fold per-position statistics into (group..., means, deviations) arrays."""
    group = list(group)
    folded = stats.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("position", "mean", "deviation"))).alias("_s"))
    return folded.select(*group, F.col("_s.mean").alias("means"), F.col("_s.deviation").alias("deviations"))


def scale_expr(vec_col: str, means, deviations):
    """(x - mean) / deviation per position, 0 where the deviation is 0."""
    return F.transform(F.col(vec_col), lambda x, i: F.when(
        F.get(deviations, i) == 0, F.lit(0.0)).otherwise((x - F.get(means, i)) / F.get(deviations, i)))


def standardize(vectors: DataFrame, group=(), vec_col: str = "features", id_col: str = "OD_ndir",
                stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Z-score every position with the population deviation; returns (scaled, stats).

    Without a group the statistics are one small row per position and are
    inlined as literals; with a group (for example one per request) they are
    joined on the group key.
    """
    group = list(group)
    stats = feature_statistics(vectors, group, vec_col) if stats is None else stats
    if not group:
        rows = sorted(stats.collect(), key=lambda r: r["position"])
        means = F.array(*[F.lit(float(r["mean"])) for r in rows])
        devs = F.array(*[F.lit(float(r["deviation"] or 0.0)) for r in rows])
        scaled = vectors.select(id_col, scale_expr(vec_col, means, devs).alias("scaled"))
        return scaled, stats
    arrays = statistics_arrays(stats, group)
    joined = vectors.join(arrays, group, "inner")
    scaled = joined.select(*group, id_col,
                           scale_expr(vec_col, F.col("means"), F.col("deviations")).alias("scaled"))
    return scaled, stats
