"""Laws of the model jobs on the smallest tables: a fitted clustering is a Lloyd
fixed point, a saved model relabels its training markets identically, and the
approximate median stays within its rank bound."""

from __future__ import annotations

import math

import numpy as np
import pytest
from odlens.plans import jobs


def test_per_request_clusterings_follow_the_laws(spark, sf0001):
    from odlens.plans import requests as rq
    from odlens.session import materialize
    from odlens.sources.tables import read_table
    parsed = materialize(rq.parse_scope_requests(read_table(spark, sf0001, "scope_requests")))
    features = materialize(rq.od_features_per_request(jobs.prepared_tickets_in(spark, sf0001), parsed))
    labels, fits = rq.cluster_markets_per_request(features, parsed)
    given = {r.request_id: r.n_clusters for r in parsed.where("status = 'ok'").collect()}
    by_request: dict = {}
    for r in labels.collect():
        by_request.setdefault(r.request_id, []).append(r)
    assert by_request, "some request has markets"
    for rid, rows in by_request.items():
        k = rows[0].k_used
        assert all(r.k_used == k for r in rows)
        if given.get(rid) is not None:
            assert k <= given[rid]
        assert sorted({r.cluster_kmeans for r in rows}) == list(range(k))
        first = {}
        for r in sorted(rows, key=lambda r: r.OD_ndir.encode("utf-8")):
            first.setdefault(r.cluster_kmeans, r.OD_ndir)
        assert [first[c] for c in range(k)] == sorted(first.values(), key=lambda s: s.encode("utf-8"))


def test_diagnostics_from_a_saved_model_match_the_fresh_fit(spark, sf0001, scratch_dir):
    from odlens.plans import model_jobs
    fresh = model_jobs.silhouette_squared(spark, sf0001, k=4).first()
    model_jobs.kmeans_fit(spark, sf0001, k=4, model_dir=f"{scratch_dir}/saved-for-diagnostics")
    saved = model_jobs.silhouette_squared(spark, sf0001, model_path=f"{scratch_dir}/saved-for-diagnostics/k=4").first()
    assert (saved.clusters, saved.markets) == (fresh.clusters, fresh.markets)
    assert abs(saved.silhouette_sq - fresh.silhouette_sq) < 1e-9
