"""Parsing of code lists, summaries of per-request clusters, and maps of no markets."""

from __future__ import annotations
from odlens.plans.requests import parse_scope_requests, request_summaries
from odlens.schemas import MARKET_MEASURES


def test_any_text_may_be_a_code(spark):
    # A made-up request with white space around its codes.
    columns = "request_id bigint, submitted_at timestamp, state string, airport string, rpcarrier string, roundtrip string, " \
              "distance_min string, distance_max string, n_clusters string"
    rows = [(1, None, "k-c, ca ,,CA", "\tabc\n", "AA\n,b b", None, None, None, None), (2, None, " , ", None, "None", "", None, None, None)]
    got = {r["request_id"]: (r["status"], r["states"], r["airports"], r["carriers"])
           for r in parse_scope_requests(spark.createDataFrame(rows, columns)).collect()}
    assert got == {1: ("ok", ["CA", "K-C"], ["ABC"], ["AA", "B B"]), 2: ("ok", None, None, None)}


def test_summaries_have_the_mean_of_every_feature(spark):
    measures = ", ".join(f"{m} double" for m in MARKET_MEASURES)
    markets = [(1, "A-B", *[1.0] * 14, "AA"), (1, "A-C", *[3.0] * 14, "BB"), (1, "A-D", *[5.0] * 14, "BB"), (2, "A-B", *[7.0] * 14, "CC")]
    features = spark.createDataFrame(markets, f"request_id bigint, OD_ndir string, {measures}, TopCarrier string")
    labels = spark.createDataFrame([(1, "A-B", 2, 0), (1, "A-C", 2, 0), (1, "A-D", 2, 1), (2, "A-B", 1, 0)],
                                   "request_id bigint, OD_ndir string, k_used int, cluster_kmeans int")
    got = {(r["request_id"], r["cluster_kmeans"]): (r["OD_ndir_count"], r["Distance"], r["TopCarrier_MktShare"])
           for r in request_summaries(features, labels).collect()}
    assert got == {(1, 0): (2, 2.0, {"AA": 0.5, "BB": 0.5}), (1, 1): (1, 5.0, {"AA": 0.0, "BB": 1.0}), (2, 0): (1, 7.0, {"CC": 1.0})}
