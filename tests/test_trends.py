"""Fare index, carrier entries and feature separation on small rows built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from odlens.operators.trends import carrier_entries, fare_index
from odlens.schemas import CABIN_FLAGS

SCHEMA = "Year int, Quarter int, OD_ndir string, RPCarrier string, RoundTrip double, ItinFare double, FarePerMile double, " + ", ".join(
    f"{c} boolean" for c in CABIN_FLAGS)


def sold(spark, rows):
    """Made-up coach tickets: (year, quarter, market, carrier, fare)."""
    return spark.createDataFrame([(y, q, m, c, 0.0, f, f and f / 100, True, *[False] * 4) for y, q, m, c, f in rows], SCHEMA)


def test_index_ignores_a_shift_to_dearer_markets(spark):
    rows = [(2019, 1, "A-B", "X", 100.0)] * 9 + [(2019, 1, "A-C", "X", 500.0), (2019, 4, "A-B", "X", 110.0)]
    rows += [(2019, 4, "A-C", "X", 550.0)] * 9 + [(2020, 1, "A-D", "Y", 70.0), (2020, 2, "A-D", "Y", 140.0), (2020, 2, None, "Y", 1.0)]
    got = {(r.Year, r.Quarter): r for r in fare_index(sold(spark, rows)).collect()}
    first, second, third, last = (got[k] for k in sorted(got))
    assert (first.fare_index, first.change, first.matched_tickets) == (100, None, None)
    assert second.change == pytest.approx(1.1) and second.fare_index == pytest.approx(110) and second.matched_tickets == 10
    assert second.mean_fare > 3 * first.mean_fare
    assert (third.change, third.fare_index, third.matched_tickets) == (None, None, 0)
    assert last.change == pytest.approx(2) and last.fare_index is None and last.tickets == 1


def test_carriers_that_come_go_and_stay(spark):
    rows = [(2019, 4, "A-B", "X", 100.0), (2019, 4, "A-B", "X", 300.0), (2019, 4, "A-B", "Y", 50.0), (2019, 4, "A-B", "Y", None),
            (2020, 1, "A-B", "X", 400.0), (2020, 1, "A-B", "X", 400.0), (2020, 1, "A-B", "Z", 90.0), (2020, 1, "A-B", None, 90.0),
            (2020, 3, "A-B", "W", 10.0)]
    got = {(r.Year, r.Quarter, r.RPCarrier): tuple(r)[4:] for r in carrier_entries(sold(spark, rows)).collect()}
    assert got == {(2020, 1, "Y"): ("exit", 2, 0.5, 0.5, 1, 2.0, 4.0), (2020, 1, "Z"): ("entry", 1, 1 / 3, 0.9, 1, 2.0, 4.0)}
    assert [r.RPCarrier for r in carrier_entries(sold(spark, rows), min_tickets=2).collect()] == ["Y"]


def test_no_tickets(spark):
    assert fare_index(sold(spark, [])).count() == carrier_entries(sold(spark, [])).count() == 0
