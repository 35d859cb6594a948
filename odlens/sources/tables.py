"""Readers for the survey tables held as Parquet, and the typing of values held as text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def read_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coupons")


def typed(text: Column, dtype: T.DataType | None) -> Column:
    """Text as a value of ``dtype``; text that is none is null.

    Integers are read through a decimal so that values written like ``1.00``
    are accepted; identifiers go straight to bigint to keep all 64 bits.
    """
    name = dtype.simpleString() if dtype else "string"
    if name == "int":
        return text.try_cast("decimal(38,6)").try_cast("int")
    if name == "bigint":
        return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,6)").try_cast("bigint"))
    return text.try_cast("double") if name == "double" else text
