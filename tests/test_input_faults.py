"""Malformed input and failed reads are reported, not turned into missing rows."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from odlens.operators.quality import invalid_coupon_rows
from odlens.plans.prepare import prepare_and_write, read_prepared
from odlens.plans.requests import parse_scope_requests
from odlens.sources.stages import committed_loads

REQUEST = "request_id long, submitted_at timestamp, state string, airport string, rpcarrier string, roundtrip string, distance_min string, distance_max string, n_clusters string"


def test_a_huge_cluster_count_rejects_its_request_only(spark):
    rows = [(1, None, "CA", None, None, None, None, None, "9999999999"), (2, None, "CA", None, None, None, None, None, "5")]
    got = {r["request_id"]: (r["status"], r["n_clusters"]) for r in parse_scope_requests(spark.createDataFrame(rows, REQUEST)).collect()}
    assert got == {1: ("rejected", None), 2: ("ok", 5)}


def test_a_missing_log_is_empty_but_a_failed_read_is_an_error(spark, scratch_dir, monkeypatch):
    assert committed_loads(spark, f"{scratch_dir}/never-written", "tickets") == []

    def fails(*args, **kwargs):
        raise OSError("storage did not answer")
    monkeypatch.setattr(DataFrameReader, "json", fails)
    with pytest.raises(OSError):
        committed_loads(spark, f"{scratch_dir}/never-written", "tickets")


def test_a_code_with_a_line_feed_is_invalid(spark, sf0001):
    coupons = spark.read.parquet(f"{sf0001}/coupons.parquet")
    before = invalid_coupon_rows(coupons).count()
    broken = coupons.withColumn("Origin", F.concat("Origin", F.lit("\n")))
    assert before < invalid_coupon_rows(broken).count()


def test_preparation_writes_its_checks_and_survives_no_tickets(spark, sf0001, scratch_dir):
    tickets, coupons = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("tickets", "coupons"))
    run = prepare_and_write(tickets.where("false"), coupons, f"{scratch_dir}/no-tickets")
    assert read_prepared(spark, run["tickets_pp"], run["tickets_schema"]).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/no-tickets/checks").count() > 0
    assert spark.read.parquet(f"{scratch_dir}/no-tickets/dropped").count() == run["dropped"].count() > 0
