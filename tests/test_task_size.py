"""What a task holds and how often rows move: read from query plans over small made-up rows."""

from __future__ import annotations
from odlens.operators.quality import funnel_counts
from odlens.operators.tickets import dedupe_tickets
from odlens.plans import model as mdl
from odlens.plans.prepare import prepare_tickets
from odlens.schemas import COUPON_SCHEMA, TICKET_SCHEMA


def _plan(df) -> list[str]:
    """Physical operators of a query, outermost first."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line.lstrip(" :+-*()0123456789") for line in text.splitlines()]


def test_repeats_are_removed_after_tickets_are_dealt_by_key(spark):
    plan = _plan(dedupe_tickets(spark.createDataFrame([], TICKET_SCHEMA).repartition(2)))
    deals = [i for i, line in enumerate(plan) if line.startswith("Exchange hashpartitioning(Year")]
    assert len(deals) == 1 and not any("Aggregate" in line for line in plan[deals[0]:])


def test_the_funnel_groups_legs_after_they_are_dealt_by_key(spark):
    tickets, coupons = (spark.createDataFrame([], s).repartition(2) for s in (TICKET_SCHEMA, COUPON_SCHEMA))
    by_key = [line for line in _plan(funnel_counts(tickets, coupons)) if line.startswith("Exchange hashpartitioning(Year")]
    assert len(by_key) == 2 and all("REPARTITION_BY_COL" in line for line in by_key)


def test_preparation_sorts_by_the_column_that_tells_itineraries_apart(spark):
    tickets, coupons = (spark.createDataFrame([], s).repartition(2) for s in (TICKET_SCHEMA, COUPON_SCHEMA))
    sorts = [line for line in _plan(prepare_tickets(tickets, coupons)) if line.startswith("Sort [")]
    assert sorts and all(line.startswith("Sort [ItinID") for line in sorts)


def test_labelling_markets_joins_nothing(spark):
    rows = [(f"A-{c}", float(v)) for c, v in zip("BCDE", (0, 2, 10, 12))]
    points = mdl.market_points(spark.createDataFrame(rows, "OD_ndir string, Distance double"))
    labelled = mdl.label_points(points, mdl.fit_market_model(points, 2)[0])
    assert not any("Join" in line for line in _plan(labelled))
    got = {r["OD_ndir"]: (r["features"], round(r["scaled"][0], 6), r["cluster_kmeans"]) for r in labelled.collect()}
    assert got["A-B"] == ([0.0], -1.176697, 0) and got["A-E"] == ([12.0], 1.176697, 1)
