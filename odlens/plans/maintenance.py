"""Maintenance of the prepared stages and the per-quarter market feature table: a
load recomputes chosen quarters from their raw rows, in one pass over the tables
(with a pushed-down filter on Year and Quarter), and replaces only them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.functions.scope import Scope
from odlens.plans.features import od_features_by_quarter
from odlens.plans.prepare import prepare_tickets, prepared_coupons
from odlens.schemas import COUPON_SCHEMA, TICKET_SCHEMA
from odlens.sources.stages import commit_quarters, new_load_id, read_stage, write_quarters

TICKETS_PP, COUPONS_PP, OD_FEATURES = "tickets_pp", "coupons_pp", "od_features"


def rows_of(df: DataFrame, quarters: list) -> DataFrame:
    """The rows of the given (year, quarter) pairs."""
    chosen = [(F.col("Year") == y) & (F.col("Quarter") == q) for y, q in quarters]
    return df.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))


def load_quarters(tickets: DataFrame, coupons: DataFrame, stage: str, quarters: list) -> None:
    """Prepare the given quarters and make that their whole content in both stages at once."""
    t, c = rows_of(tickets, quarters), rows_of(coupons, quarters)
    load_id = new_load_id()
    written = write_quarters(prepare_tickets(t, c), stage, TICKETS_PP, load_id)
    write_quarters(prepared_coupons(c, written), stage, COUPONS_PP, load_id)
    commit_quarters(tickets.sparkSession, stage, [TICKETS_PP, COUPONS_PP], quarters, load_id)


def _no_rows(spark) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame([], TICKET_SCHEMA), spark.createDataFrame([], COUPON_SCHEMA)


def read_prepared_stage(spark, stage: str) -> DataFrame:
    return read_stage(spark, stage, TICKETS_PP, prepare_tickets(*_no_rows(spark)).schema)


def read_coupon_stage(spark, stage: str) -> DataFrame:
    tickets, coupons = _no_rows(spark)
    return read_stage(spark, stage, COUPONS_PP, prepared_coupons(coupons, tickets).schema)


def merge_quarter_features(tickets: DataFrame, coupons: DataFrame, table: str, quarters: list,
                           scope: Scope | None = None) -> None:
    """Recompute the market features of the given quarters and replace those quarters' rows.

    Markets new to a quarter appear, changed ones are replaced and markets no
    longer present disappear, because each quarter is swapped as a whole.
    """
    prepared = prepare_tickets(rows_of(tickets, quarters), rows_of(coupons, quarters))
    load_id = new_load_id()
    write_quarters(od_features_by_quarter(prepared, scope), table, OD_FEATURES, load_id)
    commit_quarters(tickets.sparkSession, table, [OD_FEATURES], quarters, load_id)


def read_feature_table(spark, table: str) -> DataFrame:
    return read_stage(spark, table, OD_FEATURES, od_features_by_quarter(prepare_tickets(*_no_rows(spark))).schema)
