"""Every batch job against an SQL statement of the same result, run by DuckDB
over the same Parquet tables (the dirty 'odd' copy and sf0.001)."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from odlens.operators import checks, legs, quality
from odlens.operators import tickets as tk
from odlens.plans import jobs
from odlens.sources import archives

PAIRS = {
    "dedupe_tickets": tk.DEDUPE_TICKETS_SQL,
    "filter_credible": tk.FILTER_CREDIBLE_SQL,
    "filter_fare_bounds": tk.FILTER_FARE_BOUNDS_SQL,
    "drop_incomplete_itineraries": tk.DROP_INCOMPLETE_ITINERARIES_SQL,
    "break_flag": tk.BREAK_FLAG_SQL,
    "attach_trip_type": tk.ATTACH_TRIP_TYPE_SQL,
    "resolve_ticket_od": tk.RESOLVE_TICKET_OD_SQL,
    "break_counts": tk.BREAK_COUNTS_SQL,
    "keep_consistent_breaks": tk.KEEP_CONSISTENT_BREAKS_SQL,
    "coupon_flight_keys": legs.COUPON_FLIGHT_KEYS_SQL,
    "coupon_cabin": legs.COUPON_CABIN_SQL,
    "ticket_cabin": legs.TICKET_CABIN_SQL,
    "carrier_match_share": legs.CARRIER_MATCH_SHARE_SQL,
    "check_break_domain": checks.CHECK_BREAK_DOMAIN_SQL,
    "funnel_counts": quality.FUNNEL_COUNTS_SQL,
    "conflicting_ticket_duplicates": quality.CONFLICTING_TICKET_DUPLICATES_SQL,
    "orphan_itineraries": quality.ORPHAN_ITINERARIES_SQL,
    "invalid_coupon_rows": quality.INVALID_COUPON_ROWS_SQL,
    "od_pair_key": jobs.OD_PAIR_KEY_SQL,
    "state_pair_key": jobs.STATE_PAIR_KEY_SQL,
    "prepare_tickets": jobs.PREPARE_TICKETS_SQL,
    "prepared_coupons": jobs.PREPARED_COUPONS_SQL,
    "check_cabin_partition": jobs.CHECK_CABIN_PARTITION_SQL,
    "dropped_itinerary_count": jobs.DROPPED_ITINERARY_COUNT_SQL,
    "distinct_ods": jobs.DISTINCT_ODS_SQL,
    "od_stop_mix": jobs.OD_STOP_MIX_SQL,
    "od_cabin_mix": jobs.OD_CABIN_MIX_SQL,
    "od_carrier_counts": jobs.OD_CARRIER_COUNTS_SQL,
    "od_median_fare": jobs.OD_MEDIAN_FARE_SQL,
    "od_means": jobs.OD_MEANS_SQL,
    "od_top_carrier": jobs.OD_TOP_CARRIER_SQL,
    "market_network_edges": jobs.MARKET_NETWORK_EDGES_SQL,
    "check_share_sum": jobs.CHECK_SHARE_SUM_SQL,
    "check_od_coverage": jobs.CHECK_OD_COVERAGE_SQL,
    "scoped_od_features": jobs.SCOPED_OD_FEATURES_SQL,
    "od_features_by_quarter": jobs.OD_FEATURES_BY_QUARTER_SQL,
    "fare_index": jobs.FARE_INDEX_SQL,
    "carrier_entries": jobs.CARRIER_ENTRIES_SQL,
    "late_archives": archives.LATE_ARCHIVES_SQL,
    "check_not_null": jobs.CHECK_NOT_NULL_SQL,
    "broken_itineraries": jobs.BROKEN_ITINERARIES_SQL,
    "one_hot_top_carrier": jobs.ONE_HOT_TOP_CARRIER_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), PAIRS[name])


@pytest.mark.parametrize("name", ["prepare_tickets", "scoped_od_features", "funnel_counts", "fare_index", "carrier_entries"])
def test_job_matches_sql_at_smallest_scale(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same(df, duck(sf0001), PAIRS[name])


def test_maintenance_jobs_equal_batch_results(spark, sf0001, scratch_dir):
    con = duck(sf0001)
    stage = jobs.quarter_stage_upsert(spark, sf0001, stage_dir=f"{scratch_dir}/stage-a")
    assert_same(stage, con, jobs.PREPARE_TICKETS_SQL)
    merged = jobs.od_features_quarter_merge(spark, sf0001, table_dir=f"{scratch_dir}/features-a")
    assert_same(merged, con, jobs.OD_FEATURES_BY_QUARTER_SQL)
