"""Clustering on small hand-built inputs with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from odlens.operators.kmeans import PARTIAL_SCHEMA, GroupedKMeans, merged_partials, nearest_centers, prepare_points
from odlens.operators.vectors import standardize
from odlens.plans import model as mdl
from odlens.plans.requests import cluster_markets_per_request
from odlens.schemas import MARKET_MEASURES
from odlens.sources.results import write_results


@pytest.fixture()
def four_points(spark):
    rows = [("A-B", [0.0]), ("A-C", [2.0]), ("A-D", [10.0]), ("A-E", [12.0])]
    return spark.createDataFrame(rows, "OD_ndir string, features array<double>")


def _scaled(four_points):
    scaled, _ = standardize(four_points)
    return scaled


def test_standardize_uses_population_deviation(four_points):
    got = {r["OD_ndir"]: r["scaled"][0] for r in _scaled(four_points).collect()}
    assert [round(got[k], 6) for k in ("A-B", "A-C", "A-D", "A-E")] == \
        [-1.176697, -0.784465, 0.784465, 1.176697]


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([("x", [1.0, 5.0]), ("y", [2.0, 5.0])], "OD_ndir string, features array<double>")
    scaled, _ = standardize(df)
    assert all(r["scaled"][1] == 0.0 for r in scaled.collect())


def _fit(scaled, k):
    engine = GroupedKMeans(prepare_points(scaled, "OD_ndir", "scaled", []))
    return engine.fit([((), k)])[((), k)]


def test_kmeans_separates_the_two_pairs(four_points):
    res = _fit(_scaled(four_points), 2)
    assert res.k == 2 and sorted(res.sizes) == [2, 2]
    assert round(res.cost, 6) == 0.153846
    assert res.min_ids == ["A-B", "A-D"]


def test_k_is_capped_by_distinct_vectors(spark):
    df = spark.createDataFrame([("a", [1.0]), ("b", [1.0]), ("c", [3.0])], "OD_ndir string, scaled array<double>")
    res = _fit(df, 3)
    assert res.k == 2


def _labelled(four_points):
    scaled = _scaled(four_points)
    label = F.when(F.col("OD_ndir").isin("A-B", "A-C"), F.lit(0)).otherwise(F.lit(1))
    return scaled.withColumn("cluster_kmeans", label)


def test_choose_k_prefers_given_then_knee_then_three():
    assert mdl.choose_k(5, None, 100) == 5
    assert mdl.choose_k(5, None, 4) == 4
    assert mdl.choose_k(None, {}, 100) == 3


def test_large_k_uses_parallel_seeding_and_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(300, 3))
    df = spark.createDataFrame([(f"m{i:03d}", [float(v) for v in p]) for i, p in enumerate(pts)],
                               "OD_ndir string, scaled array<double>")
    res = _fit(df, 25)
    assert res.k == 25 and sum(res.sizes) == 300 and min(res.sizes) > 0
    d2 = ((pts[:, None, :] - res.centers[None, :, :]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    means = np.vstack([pts[lab == c].mean(axis=0) for c in range(res.k)])
    assert np.allclose(means, res.centers, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("k", [20, 21])
def test_many_clusters_settle_on_their_means(spark, k):
    rng = np.random.default_rng(5)
    rows = [(f"m{i:03d}", [float(v) for v in rng.normal(size=2)]) for i in range(200)]
    res = _fit(spark.createDataFrame(rows, "OD_ndir string, scaled array<double>"), k)
    points = np.array([v for _, v in rows])
    nearest = np.argmin(((points[:, None] - res.centers[None]) ** 2).sum(2), axis=1)
    assert res.k == k and np.bincount(nearest).tolist() == res.sizes
    assert np.allclose(res.centers, [points[nearest == c].mean(0) for c in range(k)])


def test_a_fit_that_has_not_settled_fails(spark):
    rows = [(f"m{i}", [float(i * i)]) for i in range(50)]
    points = prepare_points(spark.createDataFrame(rows, "OD_ndir string, scaled array<double>"), "OD_ndir", "scaled", [])
    with pytest.raises(RuntimeError, match="not settled"):
        GroupedKMeans(points, max_iter=1).fit([((), 5)])


def test_tasks_sums_are_merged_to_one_row_per_cluster(spark):
    far = [(1.0, "b", [1.0]), (2.0, "a", [2.0]), (2.0, "c", [3.0])]
    rows = [(0, 1, task, 2, [float(task), 0.5], f"id{task}", far[task]) for task in range(3)]
    got = merged_partials(spark.createDataFrame(rows, PARTIAL_SCHEMA).repartition(3)).collect()
    assert [(r["cnt"], r["totals"], r["min_id"], r["far"]["id"]) for r in got] == [(6, [3.0, 1.5], "id0", "c")]


def test_summary_file_has_one_column_per_feature(spark, scratch_dir):
    summary = spark.createDataFrame([(0, 3, [0.25, 100.0]), (1, 1, [0.5, None])],
                                    "cluster_kmeans int, OD_ndir_count long, feature_means array<double>")
    labelled = spark.createDataFrame([("A-B", 0)], "OD_ndir string, cluster_kmeans int")
    path = write_results(labelled, summary, f"{scratch_dir}/named-summary", 2, ["prop_Coach", "Distance"])["summary"]
    got = spark.read.option("header", True).option("inferSchema", True).csv(path).orderBy("cluster_kmeans")
    assert got.columns == ["cluster_kmeans", "OD_ndir_count", "prop_Coach", "Distance"]
    assert [tuple(r) for r in got.collect()] == [(0, 3, 0.25, 100.0), (1, 1, 0.5, None)]


def test_a_requests_saved_model_labels_its_markets_alike(spark, scratch_dir):
    # Made-up features of one request: two groups of markets.
    rows = [(7, f"A-{c}", *[0.1 * i + (5.0 if i > 3 else 0.0)] * len(MARKET_MEASURES), "AA" if i > 3 else "BB")
            for i, c in enumerate("BCDEFGHI")]
    features = spark.createDataFrame(
        rows, ", ".join(["request_id long", "OD_ndir string", *[f"{m} double" for m in MARKET_MEASURES], "TopCarrier string"]))
    parsed = spark.createDataFrame([(7, "ok", None, 2)], "request_id long, status string, reason string, n_clusters int")
    labels, models = cluster_markets_per_request(features, parsed)
    models.write.partitionBy("request_id").parquet(f"{scratch_dir}/request-models")
    saved = mdl.load_model(spark, f"{scratch_dir}/request-models/request_id=7")
    assert saved.k == 2 and saved.vocabulary == ["AA", "BB"]
    again = mdl.label_with_model(features, saved).select("OD_ndir", "cluster_kmeans")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, labels.select("OD_ndir", "cluster_kmeans").collect()))


def test_nearest_centres_are_exact_and_bounded_in_memory():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(500, 4)) + 1e6, np.full((1, 4), 1e6)])
    # The second centre repeats the first; the third differs from it by less than a matrix product can tell.
    centers = np.vstack([points[:1], points[:1], points[:1] + 1e-7, points[1:9]])
    distances = ((points[:, None] - centers[None]) ** 2).sum(2)
    for budget in (1 << 22, 40):
        labels, squared = nearest_centers(points, centers, budget)
        assert labels.tolist() == distances.argmin(1).tolist()
        assert np.allclose(squared, distances.min(1), rtol=1e-12, atol=0)


def test_points_are_kept_packed_by_request(spark):
    rows = [(i % 2, f"m{i:03d}", [float(i), 1.0]) for i in range(100)]
    points = spark.createDataFrame(rows, "request_id long, OD_ndir string, scaled array<double>")
    engine = GroupedKMeans(prepare_points(points, "OD_ndir", "scaled", ["request_id"]), ["request_id"])
    assert engine.points.count() == 2
    fits = engine.fit([((0,), 1), ((1,), 2)])
    assert fits[(0,), 1].centers.tolist() == [[49.0, 1.0]] and sorted(fits[(1,), 2].sizes) == [25, 25]
    labels = engine.assign({(rid,): [(k, fits[(rid,), k].centers)] for rid, k in ((0, 1), (1, 2))})
    assert labels.groupBy("request_id").count().orderBy("request_id").collect() == [(0, 50), (1, 50)]
