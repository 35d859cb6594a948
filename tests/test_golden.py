"""A hand-worked example: eighteen tickets and their legs, each built to hit one
rule (repeats, credibility, fare bounds, missing fare class, missing legs,
break counts, fan-out). The rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from odlens.plans.prepare import prepare_tickets, prepared_coupons
from odlens.schemas import COUPON_SCHEMA, TICKET_SCHEMA

TICKETS = """\
1,1,EWR,0,1,1,0.10,0,UA,250,2500,2
2,2,SFO,1,1,1,0.12,0,UA,600,5000,2
3,2,EWR,0,0,1,0.20,0,AA,520,2600,2
4,3,SFO,1,1,1,0.60,0,UA,3060,5100,2
5,3,BOS,0,1,1,0.10,0,DL,260,2600,2
6,1,LAX,0,1,1,0.30,0,AA,780,2600,2
6,1,LAX,0,1,1,0.30,0,AA,780,2600,2
7,1,EWR,0,1,1,0.01,0,UA,25,2500,2
8,2,EWR,1,1,1,0.01,0,UA,50,5000,2
9,1,EWR,0,1,1,1.00,0,UA,2500,2500,2
10,1,EWR,0,1,0,0.10,0,UA,250,2500,2
11,1,EWR,0,1,1,0.10,1,UA,250,2500,2
12,1,EWR,0,1,1,0.10,0,UA,250,2500,1
13,2,EWR,0,1,1,0.10,0,UA,260,2600,2
14,2,EWR,0,1,1,0.10,0,UA,260,2600,2
15,3,EWR,1,1,1,0.10,0,UA,510,5100,2
16,3,DCA,1,1,1,0.10,0,AA,300,3000,2
17,1,EWR,0,1,1,0.10,0,UA,250,2500,2"""

COUPONS = """\
1,11,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
2,21,1,2,SFO,EWR,X,UA,UA,UA,F,2500,CA,NJ
2,22,2,2,EWR,SFO,X,UA,UA,UA,G,2500,NJ,CA
3,31,1,2,EWR,ORD,,AA,MQ,AA,X,700,NJ,IL
3,31,2,2,ORD,SFO,X,AA,AA,AA,C,1900,IL,CA
4,41,1,3,SFO,ORD,,UA,UA,UA,C,1900,CA,IL
4,41,2,3,ORD,EWR,X,UA,UA,UA,D,700,IL,NJ
4,42,3,3,EWR,SFO,X,UA,UA,UA,C,2500,NJ,CA
5,51,1,3,BOS,ORD,,DL,DL,DL,U,900,MA,IL
5,51,2,3,ORD,DEN,,DL,DL,DL,U,900,IL,CO
5,51,3,3,DEN,LAX,X,DL,DL,DL,U,800,CO,CA
6,61,1,1,LAX,BOS,X,AA,AA,AA,Z,2600,CA,MA
7,71,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
8,81,1,2,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
8,82,2,2,SFO,EWR,X,UA,UA,UA,X,2500,CA,NJ
9,91,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
10,101,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
11,111,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
12,121,1,1,EWR,SFO,X,UA,UA,UA,X,2500,NJ,CA
13,131,1,2,EWR,ORD,,UA,UA,UA,X,700,NJ,IL
13,131,2,2,ORD,SFO,X,UA,UA,UA,,1900,IL,CA
14,141,1,2,EWR,ORD,X,UA,UA,UA,X,700,NJ,IL
14,142,2,2,ORD,SFO,X,UA,UA,UA,X,1900,IL,CA
15,151,1,3,EWR,ORD,X,UA,UA,UA,X,700,NJ,IL
15,152,2,3,ORD,SFO,X,UA,UA,UA,X,1900,IL,CA
15,153,3,3,SFO,EWR,X,UA,UA,UA,X,2500,CA,NJ
16,161,1,3,DCA,ORD,X,AA,AA,AA,X,600,VA,IL
16,162,2,3,ORD,DEN,X,AA,AA,AA,Y,900,IL,CO
16,163,3,3,DEN,DCA,,AA,AA,AA,X,1500,CO,VA"""


def _none(v):
    return v if v != "" else None


@pytest.fixture(scope="module")
def golden(spark):
    trows = []
    for line in TICKETS.splitlines():
        i, n, o, rt, on, dc, fpm, bulk, car, fare, dist, geo = line.split(",")
        trows.append((int(i), 2019, 3, o, None, int(n), int(rt), int(on), int(dc), float(fpm), car, 1.0,
                      float(fare), int(bulk), float(dist), None, None, int(geo)))
    crows = []
    for line in COUPONS.splitlines():
        i, m, s, n, o, d, b, tkc, opc, rpc, fc, dist, os_, ds = line.split(",")
        crows.append((int(i), int(m), int(s), int(n), 2019, 3, o, os_, d, ds, _none(b), tkc, opc, rpc, 1.0,
                      _none(fc), float(dist), None, None, 2))
    return spark.createDataFrame(trows, TICKET_SCHEMA), spark.createDataFrame(crows, COUPON_SCHEMA)


def test_prepared_tickets(golden):
    t, c = golden
    rows = prepare_tickets(t, c).collect()
    got = sorted((r.ItinID, r.Origin, r.Dest, r.OD_ndir, r.State_ndir, round(r.TkOpDistPropMatch, 6)) for r in rows)
    assert got == [
        (1, "EWR", "SFO", "EWR-SFO", "CA-NJ", 1.0), (2, "SFO", "EWR", "EWR-SFO", "CA-NJ", 1.0),
        (3, "EWR", "SFO", "EWR-SFO", "CA-NJ", 0.730769), (4, "SFO", "EWR", "EWR-SFO", "CA-NJ", 1.0),
        (5, "BOS", "LAX", "BOS-LAX", "CA-MA", 1.0), (6, "LAX", "BOS", "BOS-LAX", "CA-MA", 1.0),
        (16, "DCA", "DEN", "DCA-DEN", "CO-VA", 1.0), (16, "DCA", "ORD", "DCA-ORD", "IL-VA", 1.0)]
    cabins = {r.ItinID: [f for f in ("Coach", "First", "Business", "Unknown") if r[f"FareClass_{f}_Only"]]
              or (["Mixed"] if r.FareClass_Mixed else []) for r in rows}
    assert cabins == {1: ["Coach"], 2: ["First"], 3: ["Mixed"], 4: ["Business"], 5: ["Unknown"], 6: ["Mixed"],
                      16: ["Coach"]}
    assert prepared_coupons(c, prepare_tickets(t, c)).count() == 15


def test_zero_distance_gives_null_share(spark, golden):
    t, c = golden
    t0 = t.withColumn("Distance", F.when(F.col("ItinID") == 1, F.lit(0.0)).otherwise(F.col("Distance")))
    row = prepare_tickets(t0, c).where("ItinID = 1").first()
    assert row.TkOpDistPropMatch is None
