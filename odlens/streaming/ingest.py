"""Continuous archive ingest: archives are picked up as they land in a folder.

A Structured Streaming file source lists new ``.zip`` files (binary content);
each micro-batch is unpacked by the batch unpacker and written to a folder
named by the batch id, so a batch replayed after a restart overwrites its own
output instead of appending. Progress lives in the query's checkpoint.
Archives are taken in landing order, whatever period they hold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odlens.session import is_missing
from odlens.sources.archives import KINDS, archive_rows, unpack_archives, unreadable_archives

KEY_COLUMNS = ["kind", "path", "line_number", "Year", "Quarter", "ItinID"]
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_archives(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .load(landing_dir))


def _relative(path_col, strip_prefix: str | None):
    if not strip_prefix:
        return path_col
    return F.when(path_col.startswith(strip_prefix),
                  F.concat(F.lit("file:"), F.expr(f"substring(path, {len(strip_prefix) + 1})"))
                  ).otherwise(path_col)


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, strip_prefix: str | None = None) -> None:
    """Unpack one micro-batch of archives; outputs are keyed by the batch id."""
    batch = batch.withColumn("path", _relative(F.col("path"), strip_prefix)).persist()
    for kind in KINDS:
        unpacked = unpack_archives(batch, kind).persist()
        rows = archive_rows(unpacked, kind).withColumn("kind", F.lit(kind))
        (rows.write.mode("overwrite").partitionBy("Year", "Quarter")
         .parquet(f"{out_dir}/{kind.lower()}s/batch={batch_id}"))
        (unreadable_archives(unpacked).write.mode("overwrite")
         .parquet(f"{out_dir}/quarantine/{kind.lower()}/batch={batch_id}"))
        unpacked.unpersist()
    batch.unpersist()


def start_archive_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         strip_prefix: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the ingest of a landing folder."""
    writer = (landed_archives(spark, landing_dir).writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir, strip_prefix))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_keys(spark: SparkSession, out_dir: str) -> DataFrame:
    """(kind, path, line_number, Year, Quarter, ItinID) of every ingested data line."""
    parts = []
    for kind in KINDS:
        try:
            df = spark.read.option("basePath", f"{out_dir}/{kind.lower()}s").parquet(f"{out_dir}/{kind.lower()}s")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            continue
        parts.append(df.select(*KEY_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
