"""Scope filters with real options, their laws, and request parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from odlens.functions.scope import Scope, apply_scope, request_scope_condition
from odlens.plans import jobs
from odlens.plans.prepare import prepare_tickets
from odlens.plans.requests import accepted_requests, od_features_per_request, parse_scope_requests, tickets_per_request
from odlens.sources.tables import read_coupons, read_tickets


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    from odlens.session import materialize
    return materialize(prepare_tickets(read_tickets(spark, sf0001), read_coupons(spark, sf0001)))


def _top_codes(prepared, column, n):
    return [r[0] for r in prepared.groupBy(column).count().orderBy(F.desc("count"), column).limit(n).collect()
            if r[0] is not None]


def test_scope_matches_sql(spark, sf0001, prepared):
    states = _top_codes(prepared, "OriginState", 3)
    carriers = _top_codes(prepared, "RPCarrier", 3)
    scope = Scope(states=states, carriers=carriers, distance_min=500, distance_max=5000, roundtrip=False)
    got = apply_scope(prepared, scope)
    sl, cl = ", ".join(f"'{s}'" for s in states), ", ".join(f"'{c}'" for c in carriers)
    sql = (f"SELECT * FROM ({jobs.PREPARE_TICKETS_SQL}) WHERE (OriginState IN ({sl}) OR DestState IN ({sl})) "
           f"AND RPCarrier IN ({cl}) AND Distance > 500 AND Distance < 5000 AND RoundTrip = 0")
    assert_same(got, duck(sf0001), sql)


def test_market_keys_are_symmetric(prepared):
    rows = prepared.select("Origin", "Dest", "OD_ndir").distinct().collect()
    keys = {(r.Origin, r.Dest): r.OD_ndir for r in rows}
    for (o, d), k in keys.items():
        if (d, o) in keys:
            assert keys[(d, o)] == k


def test_regex_mode_searches_pair_keys(prepared):
    code = _top_codes(prepared, "Origin", 1)[0]
    got = apply_scope(prepared, Scope(airports=[f"^{code}-|-{code}$"], match="regex")).count()
    exact = apply_scope(prepared, Scope(airports=[code])).count()
    assert got == exact


def test_request_parsing(spark):
    # Made-up requests exercising each option rule.
    ts = dt.datetime(2020, 1, 1)
    rows = [
        (1, ts, " kc, fh ,KC", None, "None", "TRUE", "100", "", None),
        (2, ts, None, None, None, "maybe", None, None, None),
        (3, ts, None, None, None, None, "750.5", None, None),
        (4, ts, None, None, None, None, None, None, "1"),
        (5, ts, None, None, None, None, None, None, "forty"),
        (6, ts, "None", "", " ", None, "3000", "2000", "400"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, submitted_at timestamp, state string, airport string, "
                                     "rpcarrier string, roundtrip string, distance_min string, "
                                     "distance_max string, n_clusters string")
    out = {r.request_id: r for r in parse_scope_requests(df).collect()}
    assert out[1].status == "ok" and out[1].states == ["FH", "KC"] and out[1].carriers is None
    assert out[1].roundtrip is True and out[1].distance_min == 100 and out[1].distance_max is None
    for rid in (2, 3, 4, 5):
        assert out[rid].status == "rejected" and out[rid].reason and out[rid].states is None
    assert out[6].status == "ok" and out[6].n_clusters == 400 and out[6].distance_min == 3000


def test_tickets_meet_the_requests_that_a_full_comparison_finds(spark, sf0001, prepared):
    accepted = accepted_requests(jobs.parsed_requests_in(spark, sf0001))
    airports = _top_codes(prepared, "Origin", 30)
    both_ends = spark.createDataFrame([(-1, None, airports, None, None, None, None), (-2, ["XX"], airports, ["AA"], True, None, None)],
                                      "request_id bigint, states array<string>, airports array<string>, carriers array<string>, "
                                      "roundtrip boolean, distance_min bigint, distance_max bigint")
    accepted = accepted.select(*both_ends.columns).unionByName(both_ends)
    met = tickets_per_request(prepared, accepted)
    assert "NestedLoop" not in met._jdf.queryExecution().executedPlan().toString()
    options = {c: f"_r_{c}" for c in accepted.columns if c != "request_id"}
    want = prepared.join(accepted.withColumnsRenamed(options), request_scope_condition("_r_"))
    count = ["request_id", "Year", "Quarter", "ItinID", "Dest"]
    assert met.columns == [*prepared.columns, "request_id"]
    assert sorted(map(tuple, met.groupBy(*count).count().collect())) == sorted(map(tuple, want.groupBy(*count).count().collect()))


def test_checks_can_fail_the_run(spark, sf0001):
    from odlens.operators.checks import CheckFailed
    assert jobs.check_cabin_partition(spark, sf0001, fail_on_violation=True).first().violations == 0
    with pytest.raises(CheckFailed):
        jobs.check_period(spark, sf0001, fail_on_violation=True)
