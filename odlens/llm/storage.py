"""Intermediate tables in the session's shared folder, and the memory of Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from odlens.llm import tokens
from odlens.session import ship_package, work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the table read back.

    The table lies in the folder that ``spark.checkpoint.dir`` names, so a lost
    executor costs a reread, never a recomputation of what led to it.
    """
    ship_package(df.sparkSession)
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand at most ``rows`` documents at a time to Python functions of this session.

    Spark's default of 10,000 suits numbers; as many texts fill a worker's memory.
    Also makes this package importable there.
    """
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= rows:
        spark.conf.set(key, str(rows))


def release_memory() -> None:
    """Return what this Python worker no longer needs to the system.

    Spark keeps workers for the tasks of later stages. Without this, a worker would hold the
    words that a tokenizing stage remembered, and its freed memory, while others need both.
    """
    tokens.encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
