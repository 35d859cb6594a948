"""Market clustering: standardise the market features, choose k, fit k-means,
label markets, and persist or reuse the fitted model."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odlens.operators.diagnostics import knee_of
from odlens.operators.kmeans import (DEFAULT_SEED, MAX_ITERATIONS, GroupedKMeans, distinct_vector_counts,
                                     nearest_center_expr, prepare_points)
from odlens.operators.vectors import feature_columns, feature_vectors, scale_expr, standardize
from odlens.schemas import INDICATOR_PREFIX, MARKET_MEASURES
from odlens.session import materialize

K_RANGE = (2, 17)
DEFAULT_K = 3


@dataclass
class MarketModel:
    """A fitted market model: feature order, scaling statistics and centres."""
    feature_names: list
    means: list
    deviations: list
    centers: np.ndarray
    seed: int = DEFAULT_SEED
    elbow: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return int(len(self.centers))

    @property
    def vocabulary(self) -> list:
        return [n[len(INDICATOR_PREFIX):] for n in self.feature_names if n.startswith(INDICATOR_PREFIX)]


@dataclass
class MarketPoints:
    """Vectors of one feature table: unscaled, standardised, and the statistics used."""
    names: list
    vectors: DataFrame
    scaled: DataFrame
    means: list
    deviations: list
    n_distinct: int


def market_points(features: DataFrame, names=None) -> MarketPoints:
    """Build, standardise and cache the vectors of a market feature table."""
    names = list(names or feature_columns(features))
    vectors = materialize(feature_vectors(features, names))
    scaled, stats = standardize(vectors)
    rows = sorted(stats.collect(), key=lambda r: r["position"])
    scaled = materialize(scaled)
    n_distinct = distinct_vector_counts(scaled, "scaled", []).get((), 0)
    return MarketPoints(names, vectors, scaled, [float(r["mean"]) for r in rows],
                        [float(r["deviation"] or 0.0) for r in rows], n_distinct)


def kmeans_engine(points: MarketPoints, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITERATIONS) -> GroupedKMeans:
    return GroupedKMeans(materialize(prepare_points(points.scaled, "OD_ndir", "scaled", [])),
                         seed=seed, max_iter=max_iter)


def elbow_sweep(engine: GroupedKMeans, n_distinct: int, k_range=K_RANGE) -> dict:
    """Fit every k of the range (capped by the distinct vectors) in lockstep."""
    ks = [k for k in range(k_range[0], k_range[1] + 1) if k <= n_distinct]
    fits = engine.fit([((), k) for k in ks], n_init=1)
    return {k: fits[((), k)] for k in ks if ((), k) in fits}


def choose_k(k, elbow: dict | None, n_distinct: int) -> int:
    """A given k wins, else the knee of the elbow, else 3; capped by distinct vectors."""
    if k is None and elbow:
        k = knee_of({kk: r.cost for kk, r in elbow.items()})
    if k is None:
        k = DEFAULT_K
    return max(1, min(int(k), n_distinct))


def fit_market_model(points: MarketPoints, k=None, seed: int = DEFAULT_SEED, n_init: int = 1,
                     max_iter: int = MAX_ITERATIONS, sweep: bool = True) -> tuple[MarketModel, GroupedKMeans]:
    engine = kmeans_engine(points, seed, max_iter)
    elbow = elbow_sweep(engine, points.n_distinct) if (k is None and sweep) else {}
    k_used = choose_k(k, elbow, points.n_distinct)
    if k_used in elbow and n_init == 1:
        centers = elbow[k_used].centers
    else:
        fits = engine.fit([((), k_used)], n_init=n_init)
        # Without markets there is nothing to fit: the model is one empty cluster at the mean.
        centers = fits[((), k_used)].centers if fits else np.zeros((1, len(points.names)))
    model = MarketModel(points.names, points.means, points.deviations, centers, seed,
                        {kk: (r.cost, r.seconds) for kk, r in elbow.items()})
    return model, engine


def label_points(points: MarketPoints, model: MarketModel) -> DataFrame:
    """(OD_ndir, features, scaled, cluster_kmeans, distance) for every vector."""
    means, devs = (F.array(*[F.lit(v) for v in values]) for values in (points.means, points.deviations))
    cluster, distance = nearest_center_expr("scaled", model.centers)
    return (points.vectors.select("OD_ndir", "features", scale_expr("features", means, devs).alias("scaled"))
            .select("OD_ndir", "features", "scaled", cluster.alias("cluster_kmeans"), distance.alias("distance")))


def cluster_markets(features: DataFrame, k=None, seed: int = DEFAULT_SEED, n_init: int = 1,
                    max_iter: int = MAX_ITERATIONS) -> tuple[DataFrame, MarketModel, MarketPoints]:
    """Label every market of a feature table with its cluster.

    Returns the input rows (markets with no null feature) plus
    ``cluster_kmeans``, the fitted model and the cached points.
    """
    points = market_points(features)
    model, _ = fit_market_model(points, k, seed, n_init, max_iter)
    labels = label_points(points, model).select("OD_ndir", "cluster_kmeans")
    indicators = [c for c in features.columns if c.startswith(INDICATOR_PREFIX)]
    base = [c for c in features.columns if c not in indicators]
    labelled = features.join(labels, "OD_ndir", "inner").select(*base, "cluster_kmeans", *indicators)
    return labelled, model, points


def cluster_summary(labelled_vectors: DataFrame) -> DataFrame:
    """Per cluster: market count and the mean of every unscaled feature."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    return (labelled_vectors.groupBy("cluster_kmeans").agg(
        F.count(F.lit(1)).alias("OD_ndir_count"),
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("feature_means"))
        .select(F.col("cluster_kmeans").cast("int"), F.col("OD_ndir_count").cast("bigint"),
                "feature_means"))


# ---- persistence -------------------------------------------------------------

def model_path(root: str, k: int) -> str:
    return f"{root.rstrip('/')}/k={k}"


def model_rows(spark: SparkSession, model: MarketModel) -> DataFrame:
    """One row per feature position: name, mean, deviation and the k centroid values."""
    rows = [(i, n, float(m), float(s), [float(v) for v in model.centers[:, i]])
            for i, (n, m, s) in enumerate(zip(model.feature_names, model.means, model.deviations))]
    return spark.createDataFrame(
        rows, "position int, feature_name string, mean double, deviation double, "
              "centroid_values array<double>")


def save_model(spark: SparkSession, model: MarketModel, root: str) -> str:
    """Write the model to ``root/k=K`` (replacing an earlier model of the same k)."""
    path = model_path(root, model.k)
    meta = json.dumps({"seed": model.seed, "k": model.k, "vocabulary": model.vocabulary,
                       "elbow": {str(k): v for k, v in model.elbow.items()}})
    (model_rows(spark, model).withColumn("meta", F.lit(meta))
     .coalesce(1).write.mode("overwrite").parquet(path))
    return path


def load_model(spark: SparkSession, path: str) -> MarketModel:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    meta = json.loads(rows[0]["meta"] or "{}") if rows else {}
    centers = np.array([r["centroid_values"] for r in rows], dtype=float).T
    return MarketModel([r["feature_name"] for r in rows], [r["mean"] for r in rows],
                       [r["deviation"] for r in rows], centers, meta.get("seed", DEFAULT_SEED),
                       {int(k): tuple(v) for k, v in meta.get("elbow", {}).items()})


def model_feature_vector(features: DataFrame, model: MarketModel):
    """The model's feature vector over any market table.

    Measures are read by name; an indicator column the table lacks is derived
    from TopCarrier when present, else 0; indicators the model lacks are ignored.
    """
    cols = []
    for name in model.feature_names:
        if name in features.columns:
            cols.append(F.col(name).cast("double"))
        elif name.startswith(INDICATOR_PREFIX) and "TopCarrier" in features.columns:
            code = name[len(INDICATOR_PREFIX):]
            cols.append(F.when(F.col("TopCarrier") == code, F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            cols.append(F.lit(0.0))
    return F.array(*cols)


def label_with_model(features: DataFrame, model: MarketModel, keep=("OD_ndir",)) -> DataFrame:
    """Scale with the model's own statistics and assign the nearest saved centre."""
    vec = model_feature_vector(features, model)
    measures = [n for n in model.feature_names if n in MARKET_MEASURES]
    no_null = F.lit(True)
    for n in measures:
        no_null = no_null & F.col(n).isNotNull()
    means = F.array(*[F.lit(float(v)) for v in model.means])
    devs = F.array(*[F.lit(float(v or 0.0)) for v in model.deviations])
    scaled = features.where(no_null).select(*keep, vec.alias("_v")).select(
        *keep, scale_expr("_v", means, devs).alias("_s"))
    cluster, distance = nearest_center_expr("_s", model.centers)
    return scaled.select(*keep, cluster.alias("cluster_kmeans"), distance.alias("distance"))


def elbow_table(spark: SparkSession, model: MarketModel) -> DataFrame:
    """(k, cost, fit_seconds) of the sweep that chose the model's k."""
    rows = [(int(k), float(c), float(s)) for k, (c, s) in sorted(model.elbow.items())]
    return spark.createDataFrame(rows, "k int, cost double, fit_seconds double")


def run_model(features: DataFrame, out_dir: str, k=None, seed: int = DEFAULT_SEED, n_init: int = 1,
              max_iter: int = MAX_ITERATIONS) -> dict:
    """The model step end to end: fit, label, and write every output of the run.

    Writes under ``out_dir``: the labelled markets and the cluster summary as
    CSV folders for the chosen k, the model (scaling statistics, feature names
    including the carrier vocabulary, centroids) under ``models/k=K``, the
    elbow curve when k was chosen by it, and the markets left out for null
    features. Returns the labelled markets, the model and the written paths.
    """
    from odlens.operators.vectors import null_feature_markets
    from odlens.sources.results import write_results
    spark = features.sparkSession
    labelled, model, points = cluster_markets(features, k, seed, n_init, max_iter)
    summary = cluster_summary(label_points(points, model))
    paths = write_results(labelled, summary, out_dir, model.k, model.feature_names)
    paths["model"] = save_model(spark, model, f"{out_dir}/models")
    if model.elbow:
        paths["elbow"] = f"{out_dir}/elbow_curve"
        elbow_table(spark, model).coalesce(1).write.mode("overwrite").parquet(paths["elbow"])
    paths["left_out"] = f"{out_dir}/left_out_markets"
    null_feature_markets(features, points.names).write.mode("overwrite").parquet(paths["left_out"])
    return {"labelled": labelled, "model": model, "paths": paths}


def model_labelled_points(features: DataFrame, model: MarketModel) -> DataFrame:
    """(OD_ndir, features, scaled, cluster_kmeans, distance) under a saved model.

    Vectors follow the model's feature names and are scaled with its own
    statistics, so diagnostics of a saved model need no refit.
    """
    vec = model_feature_vector(features, model)
    no_null = F.lit(True)
    for n in (n for n in model.feature_names if n in MARKET_MEASURES):
        no_null = no_null & F.col(n).isNotNull()
    means = F.array(*[F.lit(float(v)) for v in model.means])
    devs = F.array(*[F.lit(float(v or 0.0)) for v in model.deviations])
    scaled = (features.where(no_null).select("OD_ndir", vec.alias("features"))
              .withColumn("scaled", scale_expr("features", means, devs)))
    cluster, distance = nearest_center_expr("scaled", model.centers)
    return scaled.select("OD_ndir", "features", "scaled", cluster.alias("cluster_kmeans"),
                         distance.alias("distance"))
