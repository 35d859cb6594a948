"""Incremental preparation fed batch by batch equals the batch preparation,
including late legs that change or remove tickets prepared earlier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from odlens.plans.prepare import prepare_tickets
from odlens.schemas import COUPON_SCHEMA, TICKET_SCHEMA
from odlens.sources.tables import read_coupons, read_tickets
from odlens.streaming.prepare import IncrementalPreparation, start_incremental_preparation


def _envelope(df, kind):
    return df.select(F.lit(kind).alias("kind"), "Year", "Quarter", "ItinID",
                     F.to_json(F.struct(*df.columns)).alias("payload"))


def test_a_market_that_vanishes_is_gone_after_a_stop_between_commits(spark, sf0001, scratch_dir, monkeypatch):
    t, c = read_tickets(spark, sf0001), read_coupons(spark, sf0001)
    one = prepare_tickets(t, c).where("OD_ndir IS NOT NULL").select("Year", "Quarter", "ItinID").limit(1)
    keys = spark.createDataFrame(one.collect(), one.schema)
    t, c = (df.join(keys, keys.columns, "left_semi").select(*df.columns) for df in (t, c))
    # A late leg without a fare class removes the itinerary, and its market with it.
    late = c.limit(1).withColumns({"SeqNum": F.lit(99), "FareClass": F.lit(None).cast("string")})
    out = f"{scratch_dir}/stopped-between-commits"
    state = IncrementalPreparation(spark, out, with_features=True)
    state.process(_envelope(t, "ticket").unionByName(_envelope(c, "coupon")), 0)
    assert state.market_rows().count() == 1

    def stops(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(state, "_refresh_markets", stops)
        state.process(_envelope(late, "coupon"), 1)
    restarted = IncrementalPreparation(spark, out, with_features=True)
    restarted.process(_envelope(late, "coupon"), 1)
    assert restarted.prepared_rows().count() == restarted.market_rows().count() == 0


def test_arriving_rows_are_stored_as_columns(spark, scratch_dir):
    land, out = f"{scratch_dir}/typed-landing", f"{scratch_dir}/typed"
    # One made-up one-way trip of two legs.
    both = dict(ItinID=7, Year=2019, Quarter=2, Coupons=2, RPCarrier="AA", Distance=900.0)
    ticket = both | dict(Origin="AAA", RoundTrip=0, DollarCred=1, ItinGeoType=2, BulkFare=0, ItinFare=180.25, FarePerMile=0.2)
    legs = [both | dict(SeqNum=1, Origin="AAA", Dest="BBB", FareClass="Y"), both | dict(SeqNum=2, Origin="BBB", Dest="CCC", FareClass="Y", Break="X")]
    tables = {"ticket": spark.createDataFrame([ticket], TICKET_SCHEMA), "coupon": spark.createDataFrame(legs, COUPON_SCHEMA)}
    for kind, rows in tables.items():
        rows.write.parquet(f"{land}/{kind}s")
    start_incremental_preparation(spark, f"{land}/tickets", f"{land}/coupons", out, f"{out}-checkpoint").awaitTermination()
    raw = spark.read.parquet(f"{out}/raw")
    for kind, rows in tables.items():
        kept = raw.where(F.col("kind") == kind).select(*rows.columns)
        assert sorted(kept.collect(), key=repr) == sorted(rows.collect(), key=repr)
    assert [r["OD_ndir"] for r in IncrementalPreparation(spark, out).prepared_rows().collect()] == ["AAA-CCC"]
