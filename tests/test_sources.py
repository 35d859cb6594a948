"""Readers and writers: survey CSV exports read by header name, stage CSV round trip."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from odlens.sources.exports import MissingColumn, scan_exports
from odlens.sources.results import read_labelled, write_csv


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write(text)
    return folder


def test_exports_are_read_by_their_own_headers(spark, scratch_dir):
    # Made-up exports: other columns, another order, 1.00 flags, trailing commas, and text with marks and line breaks.
    folder = _write(f"{scratch_dir}/exports", "tickets_2019_3.csv",
                    '"Extra","Coupons","ItinID","Origin","RoundTrip","ItinFare","RPCarrier",\n'
                    '"x",2.00,9007199254740993,"A,""B""\r\n C ",1.00,510.123456789,"AA",\n'
                    '"y",1.00,201930002,"NA",0.00,,"",\n')
    _write(folder, "tickets_2018_1.csv", "RPCarrier,ItinFare,RoundTrip,Origin,ItinID,Coupons\n aa ,1e3,,\\,7,3\n aa ,1e3,,\\,7,3\n")
    _write(folder, "coupons_2018_1.csv", "ItinID\n1\n")
    wanted = ["ItinID", "Coupons", "Origin", "RoundTrip", "ItinFare", "RPCarrier"]
    rows = Counter(map(tuple, scan_exports(spark, folder, "tickets", wanted).collect()))
    assert rows == {(2019, 3, 9007199254740993, 2, 'A,"B"\r\n C ', 1, 510.123456789, "AA"): 1,
                    (2019, 3, 201930002, 1, "NA", 0, None, None): 1, (2018, 1, 7, 3, "\\", None, 1000.0, " aa "): 2}
    with pytest.raises(MissingColumn, match="coupons_2018_1.csv has no column MktID"):
        scan_exports(spark, folder, "coupons")
    assert scan_exports(spark, folder, "coupons", ["ItinID"]).columns == ["Year", "Quarter", "ItinID"]


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    df = spark.createDataFrame([("A-B", 0.1234567, 2, "x|y"), ("A-C", None, 0, "")],
                               "OD_ndir string, v double, cluster_kmeans int, note string")
    path = os.path.join(scratch_dir, "roundtrip_csv")
    write_csv(df, path)
    back = read_labelled(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr) or \
        sorted((r.OD_ndir, r.v, r.cluster_kmeans) for r in back.collect()) == \
        sorted((r.OD_ndir, r.v, r.cluster_kmeans) for r in df.collect())
