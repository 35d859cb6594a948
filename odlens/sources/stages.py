"""Period-partitioned stage tables of which chosen quarters are replaced.

A load writes its quarters' rows of each table into fresh folders
``<stage>/<table>/Year=Y/Quarter=Q/load=<id>`` and, only once all of them are
written, commits them together by one file in the stage's commit log. Readers take, per
quarter, the folder named by the latest committed log row. A load stopped
part way therefore leaves the previous content of its quarters visible (its
folders are never referenced), a finished load replaces exactly its quarters,
and rerunning a load is idempotent. Nothing is deleted: superseded folders
stay until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odlens.session import is_missing

LOG = "_commits"


def new_load_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_quarters(df: DataFrame, stage: str, table: str, load_id: str) -> DataFrame:
    """Write the rows of any quarters under one load, and return them read back; readers see them once committed."""
    path = f"{stage.rstrip('/')}/{table}"
    df.withColumn("load", F.lit(load_id)).write.mode("append").partitionBy("Year", "Quarter", "load").parquet(path)
    return _read(df.sparkSession, path, df.schema).where(F.col("load") == load_id).drop("load")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stage table with its superseded loads; empty before anything is written."""
    return spark.read.schema(T.StructType([*schema, T.StructField("load", T.StringType())])).parquet(path)


def commit_quarters(spark: SparkSession, stage: str, tables: list[str], quarters: list, load_id: str) -> None:
    """Make one load the content of ``quarters`` in all ``tables`` at once; one without rows in it becomes empty."""
    rows = [(table, int(year), int(quarter), load_id) for table in tables for year, quarter in quarters]
    commit = spark.createDataFrame(rows, "table string, Year int, Quarter int, load_id string")
    commit.coalesce(1).write.mode("append").json(f"{stage.rstrip('/')}/{LOG}")


def committed_loads(spark: SparkSession, stage: str, table: str) -> list:
    """Latest committed load per quarter of one stage table (a small metadata list)."""
    log_path = f"{stage.rstrip('/')}/{LOG}"
    try:
        log = spark.read.schema("table string, Year int, Quarter int, load_id string").json(log_path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []
    latest = (log.where(F.col("table") == table).groupBy("Year", "Quarter")
              .agg(F.max("load_id").alias("load_id")).collect())
    return [(r["Year"], r["Quarter"], r["load_id"]) for r in latest]


def read_stage(spark: SparkSession, stage: str, table: str, schema) -> DataFrame:
    """The current content of a stage table, with the columns of ``schema``: every quarter's latest committed load."""
    current = F.lit(False)
    for year, quarter, load_id in committed_loads(spark, stage, table):
        current |= (F.col("Year") == year) & (F.col("Quarter") == quarter) & (F.col("load") == load_id)
    try:
        return _read(spark, f"{stage.rstrip('/')}/{table}", schema).where(current).select(*schema.names)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def quarters_of(tickets: DataFrame) -> list:
    """Distinct (Year, Quarter) of a table; a handful of rows per year."""
    return sorted((r["Year"], r["Quarter"]) for r in tickets.select("Year", "Quarter").distinct().collect())
