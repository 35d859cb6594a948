"""Broken itineraries on faults built by the test, and similar markets against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from odlens.operators.journeys import broken_itineraries
from odlens.operators.similar import similar_markets

KEY = "Year int, Quarter int, ItinID bigint"


def test_every_kind_of_fault_is_found(spark):
    # Made-up journeys: itinerary -> (ticket origin and coupons, or None; legs as number, coupons, origin, destination)
    journeys = {
        1: (("A", 2), [(2, 2, "B", "A"), (1, 2, "A", "B")]),
        2: (("A", 2), [(1, 2, "A", "B"), (1, 2, "A", "B"), (2, 2, "B", "A")]),
        3: (("A", 3), [(1, 3, "A", "B"), (3, 3, "C", "A")]),
        4: (("A", 2), [(1, 2, "A", "B"), (2, 2, "C", "A")]),
        5: (("A", 1), [(1, 2, "A", "B"), (2, 2, "B", "A")]),
        6: (("Z", 1), [(1, 1, "A", "B")]),
        7: (None, [(2, 2, "B", "A")]),
        8: (("A", 3), [(1, 3, "A", "B"), (2, 3, "B", "C")]),
        9: (("A", 2), [(1, 2, "A", "B"), (1, 2, "A", "D"), (2, 2, "B", "A")]),
        10: (("A", 1), []),
    }
    tickets = spark.createDataFrame([(2019, 1, i, *t) for i, (t, _) in journeys.items() if t], f"{KEY}, Origin string, Coupons int")
    coupons = spark.createDataFrame([(2019, 1, i, *leg) for i, (_, legs) in journeys.items() for leg in legs],
                                    f"{KEY}, SeqNum int, Coupons int, Origin string, Dest string")
    prepared = spark.createDataFrame([(2019, 1, 4), (2019, 1, 4), (2019, 2, 3)], KEY)
    got = {r.ItinID: (r.legs, r.faults, r.prepared) for r in broken_itineraries(tickets, coupons, prepared).collect()}
    assert got == {
        2: (3, ["repeated_leg"], False), 3: (2, ["missing_leg"], False), 4: (2, ["gap"], True), 5: (2, ["coupon_count"], False),
        6: (1, ["origin"], False), 7: (1, ["missing_leg"], False), 8: (2, ["missing_leg"], False), 9: (3, ["repeated_leg", "gap"], False),
    }


@pytest.mark.parametrize("markets, n", [(700, 10), (5, 10), (1, 3), (0, 3)])
def test_similar_markets_are_the_nearest_of_all(spark, markets, n):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(markets, 6)) + random.integers(0, 4, (markets, 1)) * 20.0
    vectors[markets // 2:markets // 2 + 60] = vectors[:1]  # many equal markets
    points = spark.createDataFrame([(f"M{i}", v.tolist()) for i, v in enumerate(vectors)], "OD_ndir string, scaled array<double>")
    found = similar_markets(points, n, block_size=50).collect()
    away = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2))
    seen = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        i, j = int(r["OD_ndir"][1:]), int(r["similar_OD_ndir"][1:])
        assert i != j and r["distance"] == pytest.approx(away[i, j], abs=1e-12) and (away[i, j] > 0 or r["distance"] == 0)
        seen.setdefault(i, []).append((j, r["distance"]))
    for i in range(markets):
        pairs = seen.get(i, [])
        assert len({j for j, _ in pairs}) == len(pairs) == min(n, markets - 1)
        assert [d for _, d in pairs] == pytest.approx(sorted(np.delete(away[i], i))[:n], abs=1e-12)
