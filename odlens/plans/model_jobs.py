"""Model jobs over a folder of survey tables: market features of the whole
data (or a scope) clustered with k-means, plus the diagnostics of the fit.

Jobs that write (models, result files) use fresh folders under the session's
shared checkpoint location unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odlens.operators import diagnostics as diag
from odlens.operators.kmeans import DEFAULT_SEED
from odlens.plans import features as feat
from odlens.plans import model as mdl
from odlens.plans.jobs import prepared_tickets_in, scope_of
from odlens.session import work_path
from odlens.sources import results as res


def _features(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return feat.scoped_od_features(prepared_tickets_in(spark, data_dir), scope_of(**scope))


def _fitted(spark, data_dir, k=None, seed=DEFAULT_SEED, n_init=1, **scope):
    features = _features(spark, data_dir, **scope)
    points = mdl.market_points(features)
    model, _ = mdl.fit_market_model(points, k, seed, n_init)
    return features, points, model


def _labelled(spark, data_dir, k=None, model_path: str | None = None, **scope):
    """Labelled market points: from a fresh fit, or from a saved model when given."""
    if model_path:
        from odlens.session import materialize
        features = _features(spark, data_dir, **scope)
        model = mdl.load_model(spark, model_path)
        return materialize(mdl.model_labelled_points(features, model)), model, None, features
    features, points, model = _fitted(spark, data_dir, k, **scope)
    return mdl.label_points(points, model), model, points, features


def feature_vectors(spark: SparkSession, data_dir: str, report_dir: str | None = None, **scope) -> DataFrame:
    """Feature vectors of the markets; markets with a null feature are written to a report."""
    from odlens.operators.vectors import feature_vectors as vectors
    from odlens.operators.vectors import null_feature_markets
    from odlens.session import materialize
    features = materialize(_features(spark, data_dir, **scope))
    null_feature_markets(features).write.mode("overwrite").parquet(report_dir or work_path(spark, "left-out"))
    return vectors(features)


def standardize(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return mdl.market_points(_features(spark, data_dir, **scope)).scaled


def similar_markets(spark: SparkSession, data_dir: str, n: int = 10, **scope) -> DataFrame:
    """For every market the ``n`` markets most like it in all standardised features."""
    from odlens.operators.similar import similar_markets as similar
    return similar(standardize(spark, data_dir, **scope), n)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = mdl.DEFAULT_K, seed: int = DEFAULT_SEED,
               n_init: int = 1, model_dir: str | None = None, **scope) -> DataFrame:
    """Centroids and sizes of a k-means fit with a given k (default 3); the model is saved."""
    _, points, model = _fitted(spark, data_dir, k, seed, n_init, **scope)
    mdl.save_model(spark, model, model_dir or work_path(spark, "models"))
    labels = mdl.label_points(points, model)
    sizes = labels.groupBy("cluster_kmeans").agg(F.count(F.lit(1)).alias("size"))
    centers = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(model.centers)],
                                    "cluster_kmeans int, centroid array<double>")
    return centers.join(sizes, "cluster_kmeans", "left").select(
        "cluster_kmeans", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centroid")


def cluster_labels(spark: SparkSession, data_dir: str, k: int = mdl.DEFAULT_K, **scope) -> DataFrame:
    labelled, _, _, _ = _labelled(spark, data_dir, k, **scope)
    return labelled.select("OD_ndir", "features", "cluster_kmeans", "distance")


def cluster_markets(spark: SparkSession, data_dir: str, k=None, seed: int = DEFAULT_SEED,
                    n_init: int = 1, out_dir: str | None = None, **scope) -> DataFrame:
    """Cluster the markets and write the run's outputs (labels, summary, model, elbow curve)."""
    run = mdl.run_model(_features(spark, data_dir, **scope), out_dir or work_path(spark, "model-run"),
                        k, seed, n_init)
    return run["labelled"]


def cluster_summary(spark: SparkSession, data_dir: str, k=None, out_dir: str | None = None,
                    model_path: str | None = None, **scope) -> DataFrame:
    """Per-cluster counts and feature means, also written as this k's summary CSV."""
    from odlens.sources.results import named_means, results_paths, write_csv
    labelled, model, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    summary = mdl.cluster_summary(labelled)
    write_csv(named_means(summary, model.feature_names),
              results_paths(out_dir or work_path(spark, "model-run"), model.k)["summary"])
    return summary


def elbow_curve(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, **scope) -> DataFrame:
    points = mdl.market_points(_features(spark, data_dir, **scope))
    engine = mdl.kmeans_engine(points, seed)
    sweep = mdl.elbow_sweep(engine, points.n_distinct)
    rows = [(k, float(r.cost), float(r.seconds)) for k, r in sorted(sweep.items())]
    return spark.createDataFrame(rows, "k int, cost double, fit_seconds double")


def elbow_k(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    return diag.elbow_knee(elbow_curve(spark, data_dir, **scope))


def silhouette(spark: SparkSession, data_dir: str, k=None, model_path: str | None = None,
               **scope) -> DataFrame:
    labelled, _, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    return diag.silhouette(labelled)


def silhouette_squared(spark: SparkSession, data_dir: str, k=None, model_path: str | None = None,
                       **scope) -> DataFrame:
    labelled, _, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    return diag.silhouette_squared(labelled)


def intercluster_distances(spark: SparkSession, data_dir: str, k=None, model_path: str | None = None,
                           **scope) -> DataFrame:
    labelled, _, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    return diag.intercluster_distances(labelled)


def feature_separation(spark: SparkSession, data_dir: str, k=None, model_path: str | None = None,
                       **scope) -> DataFrame:
    """How strongly each market feature separates the clusters."""
    labelled, model, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    return diag.feature_separation(labelled, model.feature_names)


def cluster_map_2d(spark: SparkSession, data_dir: str, k=None, model_path: str | None = None,
                   **scope) -> DataFrame:
    labelled, _, _, _ = _labelled(spark, data_dir, k, model_path, **scope)
    return diag.cluster_map_2d(labelled)


def save_model(spark: SparkSession, data_dir: str, k=None, model_dir: str | None = None,
               **scope) -> DataFrame:
    """Fit, save, and return the saved model read back from its folder."""
    _, _, model = _fitted(spark, data_dir, k, **scope)
    path = mdl.save_model(spark, model, model_dir or work_path(spark, "models"))
    return mdl.model_rows(spark, mdl.load_model(spark, path))


def label_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           year: int | None = None, quarter: int | None = None, **scope) -> DataFrame:
    """Label per-quarter markets with the model saved at ``model_path``, which is not fitted again.

    Without a path, a model of the whole input is fitted and saved first.
    ``year``/``quarter`` choose one period; without them every quarter is labelled.
    """
    from odlens.session import materialize
    prepared = prepared_tickets_in(spark, data_dir)
    if model_path is None:
        # The fit and the per-quarter features both read the prepared tickets: prepare once.
        prepared = materialize(prepared)
        model, _ = mdl.fit_market_model(mdl.market_points(feat.scoped_od_features(prepared)))
        model_path = mdl.save_model(spark, model, work_path(spark, "models"))
    saved = mdl.load_model(spark, model_path)
    by_quarter = feat.od_features_by_quarter(prepared, scope_of(**scope))
    if year is not None:
        by_quarter = by_quarter.where(F.col("Year") == year)
    if quarter is not None:
        by_quarter = by_quarter.where(F.col("Quarter") == quarter)
    return mdl.label_with_model(by_quarter, saved, keep=("Year", "Quarter", "OD_ndir"))


def write_results(spark: SparkSession, data_dir: str, k=None, out_dir: str | None = None,
                  **scope) -> DataFrame:
    """Write labelled markets and the cluster summary as CSV; return the labels read back."""
    labelled, model, points = mdl.cluster_markets(_features(spark, data_dir, **scope), k)
    summary = mdl.cluster_summary(mdl.label_points(points, model))
    out = out_dir or work_path(spark, "results")
    paths = res.write_results(labelled, summary, out, model.k, model.feature_names)
    return res.read_labelled(spark, paths["labelled"], labelled.schema)


def cluster_markets_per_request(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                                out_dir: str | None = None) -> DataFrame:
    """k, cluster labels and (written) summaries and models of every accepted request."""
    from odlens.plans import requests as rq
    from odlens.plans.jobs import parsed_requests_in
    from odlens.session import materialize
    parsed = materialize(parsed_requests_in(spark, data_dir))
    features = materialize(rq.od_features_per_request(prepared_tickets_in(spark, data_dir), parsed))
    labels, models = rq.cluster_markets_per_request(features, parsed, seed)
    labels = materialize(labels)
    out = out_dir or work_path(spark, "requests")
    labels.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("request_id").parquet(f"{out}/labels")
    rq.request_summaries(features, labels).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("request_id").parquet(
        f"{out}/summaries")
    models.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("request_id").parquet(
        f"{out}/models")
    return labels
