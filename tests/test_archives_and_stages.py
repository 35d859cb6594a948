"""Archive ingest on archives built by the test, and stage load semantics."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odlens.plans import jobs, maintenance
from odlens.plans.maintenance import (load_quarters, merge_quarter_features, read_coupon_stage, read_feature_table,
                                       read_prepared_stage)
from odlens.plans.archive_run import prepare_archives
from odlens.plans.prepare import prepare_and_write, prepare_tickets
from odlens.schemas import COUPON_SCHEMA, TICKET_SCHEMA
from odlens.sources.archives import (archive_rows, check_period, ingest, read_ingested, read_quarantine,
                                     unpack_archives, unreadable_archives)
from odlens.sources.stages import read_stage
from odlens.sources.tables import read_coupons, read_tickets

HEADER = ('"ItinID","Year","Quarter","Origin","OriginState","Coupons","RoundTrip","OnLine","DollarCred",'
          '"FarePerMile","RPCarrier","Passengers","ItinFare","BulkFare","Distance","DistanceGroup",'
          '"MilesFlown","ItinGeoType",')


def _zip(lines, with_readme=True) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("Origin_and_Destination_Survey_DB1BTicket_2019_3.csv", "\n".join(lines) + "\n")
        if with_readme:
            zf.writestr("readme.html", "<html></html>")
    return buf.getvalue()


def test_ticket_archive_round_trip(spark):
    # Made-up export rows in the survey's CSV layout (quoted text, 1.00 flags, trailing comma).
    lines = [HEADER,
             '201930001,2019,3,"ABC","XY",2.00,1.00,1.00,1.00,0.25,"AA",1.00,500.00,0.00,2000.00,4,2000.00,2,',
             '201930002,2019,2,"DEF",,1.00,0.00,1.00,1.00,,"",1.00,100.00,0.00,800.00,2,800.00,2,']
    good = _zip(lines)
    ts = dt.datetime(2020, 2, 1)
    archives = spark.createDataFrame([
        ("file:/land/a/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip", ts, len(good), good),
        ("file:/land/b/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip", ts, len(good), good),
        ("file:/land/c/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip", ts, 10, good[:10]),
        ("file:/land/d/readme.zip", ts, len(good), good),
    ], "path string, modificationTime timestamp, length bigint, content binary")
    unpacked = unpack_archives(archives, "Ticket")
    rows = archive_rows(unpacked, "Ticket").orderBy("path", "line_number").collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.line_number, first.ItinID, first.Coupons, first.RoundTrip, first.FarePerMile) == (1, 201930001, 2, 1, 0.25)
    assert rows[1].OriginState is None and rows[1].FarePerMile is None and rows[1].Quarter == 2
    assert rows[1].RPCarrier is None
    bad = unreadable_archives(unpacked).collect()
    assert [b.path for b in bad] == ["file:/land/c/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip"]
    periods = {r.path: (r.row_count, r.violations, r.passed) for r in check_period(archives).collect()}
    assert periods == {"file:/land/a/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip": (2, 1, False),
                       "file:/land/b/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip": (2, 1, False)}


def test_archives_match_tables_decoded_directly(spark, sf0001):
    import csv
    import pyarrow.parquet as pq
    raw = pq.read_table(f"{sf0001}/archives.parquet").to_pandas()
    expected = 0
    for r in raw.itertuples():
        if "DB1BCoupon" not in r.path:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r.content))
            name = [n for n in zf.namelist() if n.endswith(".csv")][0]
            expected += sum(1 for _ in csv.reader(io.TextIOWrapper(zf.open(name)))) - 1
        except (zipfile.BadZipFile, EOFError):
            pass
    archives = spark.read.parquet(f"{sf0001}/archives.parquet")
    assert archive_rows(unpack_archives(archives, "Coupon"), "Coupon").count() == expected


def test_stage_loads_replace_one_quarter_and_ignore_stopped_loads(spark, sf0001, scratch_dir):
    t, c = read_tickets(spark, sf0001), read_coupons(spark, sf0001)
    quarters = sorted((r.Year, r.Quarter) for r in t.select("Year", "Quarter").distinct().collect())
    stage = f"{scratch_dir}/stage-semantics"
    (y1, q1), (y2, q2) = quarters[0], quarters[1]
    load_quarters(t, c, stage, [(y1, q1)])
    load_quarters(t, c, stage, [(y1, q1)])
    load_quarters(t, c, stage, [(y2, q2)])
    # A load that wrote its files but stopped before committing stays invisible.
    prepare_tickets(t, c).limit(5).drop("Year", "Quarter").write.parquet(
        f"{stage}/tickets_pp/Year={y1}/Quarter={q1}/load=99999999999999999999-stopped")
    got = read_prepared_stage(spark, stage)
    want = prepare_tickets(t.where(F.struct("Year", "Quarter").isin(F.struct(F.lit(y1), F.lit(q1)),
                                                                       F.struct(F.lit(y2), F.lit(q2)))), c)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert read_coupon_stage(spark, stage).count() > 0


def _archive_table(spark, contents):
    ts = dt.datetime(2020, 2, 1)
    return spark.createDataFrame(
        [(f"file:/land/{name}/Origin_and_Destination_Survey_DB1BTicket_2019_3.zip", ts, len(c), c)
         for name, c in contents.items()],
        "path string, modificationTime timestamp, length bigint, content binary")


def _ticket_line(itinerary: int, quarter: int = 3) -> str:
    # A made-up export row.
    return f'{itinerary},2019,{quarter},"ABC","XY",2.00,1.00,1.00,1.00,0.25,"AA",1.00,500.00,0.00,2000.00,4,2000.00,2,'


def test_a_rerun_replaces_the_rows_of_its_own_archives_only(spark, scratch_dir):
    out = f"{scratch_dir}/archive-reruns"

    def ids_after(contents):
        ingest(_archive_table(spark, contents), "Ticket", out)
        return sorted(r["ItinID"] for r in read_ingested(spark, out, "Ticket").collect())

    second = _zip([HEADER, _ticket_line(30), _ticket_line(40, quarter=2)])
    assert ids_after({"a": _zip([HEADER, _ticket_line(10), _ticket_line(20)]), "b": second}) == [10, 20, 30, 40]
    assert ids_after({"b": second}) == [10, 20, 30, 40]
    assert ids_after({"b": _zip([HEADER, _ticket_line(50)])}) == [10, 20, 50]
    assert ids_after({"b": b"not a zip"}) == [10, 20]
    assert [r["path"].split("/")[2] for r in read_quarantine(spark, out, "Ticket").collect()] == ["b"]


def test_an_archive_with_a_malformed_line_is_quarantined_alone(spark, scratch_dir):
    out = f"{scratch_dir}/malformed-line"
    bad = _zip([HEADER, _ticket_line(1), _ticket_line(2) + '"one","field","too many",'])
    ingest(_archive_table(spark, {"bad": bad, "good": _zip([HEADER, _ticket_line(3)])}), "Ticket", out)
    assert [r["ItinID"] for r in read_ingested(spark, out, "Ticket").collect()] == [3]
    assert [r["path"].split("/")[2] for r in read_quarantine(spark, out, "Ticket").collect()] == ["bad"]


def test_a_load_stopped_between_tickets_and_coupons_changes_neither(spark, sf0001, scratch_dir, monkeypatch):
    t, c = read_tickets(spark, sf0001), read_coupons(spark, sf0001)
    year, quarter = t.select("Year", "Quarter").first()
    kept = t.where((F.col("Year") == year) & (F.col("Quarter") == quarter))
    half = kept.where(F.pmod(F.xxhash64("ItinID"), F.lit(2)) == 0)
    stage = f"{scratch_dir}/stopped-load"
    load_quarters(half, c, stage, [(year, quarter)])
    before = read_prepared_stage(spark, stage).count(), read_coupon_stage(spark, stage).count()

    def stops(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(maintenance, "prepared_coupons", stops)
        load_quarters(kept, c, stage, [(year, quarter)])
    assert (read_prepared_stage(spark, stage).count(), read_coupon_stage(spark, stage).count()) == before
    load_quarters(kept, c, stage, [(year, quarter)])
    assert read_prepared_stage(spark, stage).count() > before[0]


def test_one_quarter_can_be_loaded_alone(spark, sf0001, scratch_dir):
    year, quarter = read_tickets(spark, sf0001).select("Year", "Quarter").first()
    got = jobs.quarter_stage_upsert(spark, sf0001, f"{scratch_dir}/one-quarter", year=year, quarter=quarter)
    assert [tuple(r) for r in got.select("Year", "Quarter").distinct().collect()] == [(year, quarter)]


# Made-up coupon rows of one round trip, in the survey's layout.
COUPON_HEADER = ('"ItinID","MktID","SeqNum","Coupons","Year","Quarter","Origin","OriginState","Dest","DestState","Break","TkCarrier",'
                 '"OpCarrier","RPCarrier","Passengers","FareClass","Distance","DistanceGroup","CouponGeoType","ItinGeoType",')


def _coupon_lines(itinerary: int, quarter: int = 3) -> list[str]:
    rest = '"X","AA","AA","AA",1.00,"Y",1000.00,2,2,2,'
    return [f'{itinerary},{itinerary}1,1,2,2019,{quarter},"ABC","XY","DEF","ZZ",{rest}',
            f'{itinerary},{itinerary}2,2,2,2019,{quarter},"DEF","ZZ","ABC","XY",{rest}']


def _staged(spark, files):
    rows = [(f"file:/land/{folder}/Origin_and_Destination_Survey_DB1B{kind}_2019_{quarter}.zip", dt.datetime(2020, 2, 1), len(c), c)
            for folder, kind, quarter, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_archives_are_prepared_once_each_and_only_if_sound(spark, scratch_dir):
    out = f"{scratch_dir}/archive-run"

    def prepared(files, **period):
        return sorted(r["ItinID"] for r in prepare_archives(_staged(spark, files), out, **period).collect())

    def set_aside():
        schema = "Year int, Quarter int, kind string, path string, reason string"
        rows = read_stage(spark, out, "archives_set_aside", T.StructType.fromDDL(schema)).collect()
        return {r["path"].split("/")[2]: r["reason"] for r in rows}

    tickets = _zip([HEADER, _ticket_line(10), _ticket_line(10), _ticket_line(20)])
    coupons = _zip([COUPON_HEADER, *_coupon_lines(10), *_coupon_lines(20), *_coupon_lines(30)])
    base = [("a", "Ticket", 3, tickets), ("a", "Coupon", 3, coupons)]
    assert prepared(base) == [10, 20]
    again = [("z", "Ticket", 3, tickets), ("z", "Coupon", 3, coupons)]
    assert prepared(base + again) == [10, 20]  # staged twice, and the run replaces its period
    off = _zip([HEADER, _ticket_line(30), _ticket_line(30, quarter=2)])
    more = [("off", "Ticket", 3, off), ("cut", "Coupon", 3, coupons[:50]), ("late", "Ticket", 3, _zip([HEADER, _ticket_line(30)])),
            ("alone", "Ticket", 2, _zip([HEADER, _ticket_line(40, quarter=2)]))]
    assert prepared(base + more) == [10, 20, 30]
    assert set(set_aside()) == {"off", "cut"} and set_aside()["off"] == "1 of 2 rows are of another period"
    assert prepared(more, year=2019, quarter=2) == [] and set(set_aside()) == {"off", "cut"}
    assert read_prepared_stage(spark, out).count() == 3  # the other period is untouched
    assert prepared([("cut", "Ticket", 3, tickets[:50])]) == [] and read_prepared_stage(spark, out).count() == 0
    assert prepared([]) == []


def test_a_smaller_run_into_the_same_folder_leaves_no_old_quarters(spark, sf0001, scratch_dir):
    t, c = read_tickets(spark, sf0001), read_coupons(spark, sf0001)
    year, quarter = t.select("Year", "Quarter").first()
    for tickets in (t, t.where((F.col("Year") == year) & (F.col("Quarter") == quarter))):
        paths = prepare_and_write(tickets, c, f"{scratch_dir}/reused")
    for stage in ("tickets_pp", "coupons_pp"):
        assert spark.read.parquet(paths[stage]).select("Year", "Quarter").distinct().count() == 1


def test_maintenance_of_empty_tables(spark, scratch_dir):
    t, c = spark.createDataFrame([], TICKET_SCHEMA), spark.createDataFrame([], COUPON_SCHEMA)
    load_quarters(t, c, f"{scratch_dir}/nothing", [])
    merge_quarter_features(t, c, f"{scratch_dir}/nothing", [])
    assert read_prepared_stage(spark, f"{scratch_dir}/nothing").count() == 0
    assert read_feature_table(spark, f"{scratch_dir}/nothing").count() == 0
