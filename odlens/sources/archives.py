"""Staged survey archives: zip files holding one headered CSV export each.

The archive table is a binary-file listing (path, modificationTime, length,
content), as ``spark.read.format("binaryFile")`` yields for a landing folder.
Archives are spread over tasks by path; each task verifies an archive, then
streams its CSV member through Arrow's CSV reader in bounded batches, so no
archive is ever held decoded in memory. Every archive also yields one marker
row recording whether it could be read, which feeds the quarantine and the
period check.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odlens.schemas import COUPON_COLUMNS, TICKET_COLUMNS
from odlens.session import materialize, ship_package
from odlens.sources.stages import new_load_id
from odlens.sources.tables import typed

# File names of staged archives: kind, year and quarter of the export.
ARCHIVE_NAME = r"Origin_and_Destination_Survey_DB1B(Ticket|Coupon)_([0-9]{4})_([0-9]+)\.zip$"
KINDS = {"Ticket": TICKET_COLUMNS, "Coupon": COUPON_COLUMNS}


def archive_listing(archives: DataFrame) -> DataFrame:
    """Archives whose file name names a ticket or coupon export, with kind and period."""
    kind = F.regexp_extract("path", ARCHIVE_NAME, 1)
    return (archives.where(F.col("path").rlike(ARCHIVE_NAME))
            .withColumns({"kind": kind,
                          "modificationTime": F.col("modificationTime").cast("timestamp"),
                          "file_year": F.regexp_extract("path", ARCHIVE_NAME, 2).cast("int"),
                          "file_quarter": F.regexp_extract("path", ARCHIVE_NAME, 3).cast("int")}))


def _read_member(content: bytes):
    """Open a complete archive and return (zip, csv member name); raises when unreadable."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    bad = zf.testzip()
    if bad is not None:
        raise zipfile.BadZipFile(f"corrupt member {bad}")
    members = [n for n in zf.namelist() if n.lower().endswith(".csv")]
    if len(members) != 1:
        raise zipfile.BadZipFile(f"expected one CSV member, found {len(members)}")
    return zf, members[0]


def _csv_batches(zf: zipfile.ZipFile, member: str, names):
    """Stream the member's rows as string columns picked by header name."""
    import pyarrow as pa
    import pyarrow.csv as pacsv

    with zf.open(member) as raw:
        header = raw.readline().decode("utf-8").rstrip("\r\n")
    header_names = [h.strip().strip('"') for h in header.split(",")]
    with zf.open(member) as raw:
        reader = pacsv.open_csv(
            raw,
            read_options=pacsv.ReadOptions(column_names=[f"c{i}" for i in range(len(header_names))],
                                           skip_rows=1, block_size=1 << 22),
            convert_options=pacsv.ConvertOptions(
                column_types={f"c{i}": pa.string() for i in range(len(header_names))},
                strings_can_be_null=True, quoted_strings_can_be_null=True, null_values=[""]),
            parse_options=pacsv.ParseOptions(newlines_in_values=False))
        index = {h: i for i, h in enumerate(header_names) if h}
        for batch in reader:
            cols = {}
            for name in names:
                i = index.get(name)
                cols[name] = (batch.column(i).to_pylist() if i is not None else [None] * batch.num_rows)
            yield pd.DataFrame(cols, dtype=object)


def _unpack(kind_columns):
    names = [n for n, _ in kind_columns]

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                base = {"path": row.path, "file_year": row.file_year, "file_quarter": row.file_quarter}
                try:
                    zf, member = _read_member(bytes(row.content))
                    # Read to the end first: a malformed line must not leave half an archive's rows.
                    for _ in _csv_batches(zf, member, []):
                        pass
                except Exception as exc:
                    yield pd.DataFrame([{**base, "marker": True, "error": f"{type(exc).__name__}: {exc}",
                                         "line_number": None, **{n: None for n in names}}])
                    continue
                yield pd.DataFrame([{**base, "marker": True, "error": None, "line_number": None,
                                     **{n: None for n in names}}])
                start = 1
                for frame in _csv_batches(zf, member, names):
                    n = len(frame)
                    frame.insert(0, "line_number", range(start, start + n))
                    start += n
                    for k, v in base.items():
                        frame.insert(0, k, v)
                    frame["marker"] = False
                    frame["error"] = None
                    yield frame
    return run


def _raw_schema(kind_columns) -> T.StructType:
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("file_year", T.IntegerType()),
         T.StructField("file_quarter", T.IntegerType()), T.StructField("line_number", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n, _ in kind_columns]
        + [T.StructField("marker", T.BooleanType()), T.StructField("error", T.StringType())])


def unpack_archives(archives: DataFrame, kind: str) -> DataFrame:
    """Raw rows plus one marker row per archive of one kind ('Ticket' or 'Coupon').

    Data rows carry the typed columns of the kind; marker rows carry
    ``error`` (null when the archive was readable).
    """
    ship_package(archives.sparkSession)
    columns = KINDS[kind]
    listing = archive_listing(archives).where(F.col("kind") == kind)
    parts = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    spread = listing.select("path", "file_year", "file_quarter", "content").repartition(parts, "path")
    raw = spread.mapInPandas(_unpack(columns), _raw_schema(columns))
    return raw.select("path", "line_number", "file_year", "file_quarter",
                      *[typed(F.col(n), t).alias(n) for n, t in columns], "marker", "error")


def archive_rows(unpacked: DataFrame, kind: str) -> DataFrame:
    """Data rows of readable archives, in the documented column order."""
    return unpacked.where(~F.col("marker")).select(
        "path", "line_number", "file_year", "file_quarter", *[n for n, _ in KINDS[kind]])


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("marker") & F.col("error").isNotNull()).select(
        "path", "file_year", "file_quarter", F.col("error").alias("reason"))


def ingest(archives: DataFrame, kind: str, out_dir: str) -> None:
    """Write one kind's raw rows partitioned by Year and Quarter, and how each archive fared.

    Each run writes its rows to a folder of its own, then lists its archives, with
    the reason if one was unreadable. Readers take each archive's last listed run, so a
    rerun replaces the rows of its own archives only, and a stopped run changes nothing.
    """
    load = new_load_id()
    unpacked = materialize(unpack_archives(archives, kind))
    archive_rows(unpacked, kind).write.partitionBy("Year", "Quarter").parquet(
        f"{_raw_path(out_dir, kind)}/load={load}")
    fared = unpacked.where("marker").select("path", "file_year", "file_quarter", F.col("error").alias("reason"),
                                            F.lit(load).alias("load"))
    fared.repartition(1).write.mode("append").parquet(_archive_log(out_dir, kind))


def _raw_path(out_dir: str, kind: str) -> str:
    return f"{out_dir}/{kind.lower()}s_raw"


def _archive_log(out_dir: str, kind: str) -> str:
    return f"{out_dir}/{kind.lower()}_archives"


def latest_runs(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Per ingested archive: its last run (``load``) and why it was unreadable then, else null."""
    log = spark.read.schema("path string, file_year int, file_quarter int, reason string, load string").parquet(
        _archive_log(out_dir, kind))
    last = F.max_by(F.struct("file_year", "file_quarter", "reason", "load"), "load")
    return log.groupBy("path").agg(last.alias("last")).select("path", "last.*")


def read_quarantine(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Archives that were unreadable when last ingested, with the reason."""
    return latest_runs(spark, out_dir, kind).where("reason IS NOT NULL").drop("load")


def read_ingested(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The raw table: every archive's rows as last ingested, columns in their documented order."""
    columns = ["path string", "line_number int", "file_year int", "file_quarter int",
               *[f"{n} {t.simpleString()}" for n, t in KINDS[kind]]]
    rows = spark.read.schema(", ".join([*columns, "load string"])).parquet(_raw_path(out_dir, kind))
    return rows.join(latest_runs(spark, out_dir, kind), ["path", "load"], "left_semi").select(
        *[c.split()[0] for c in columns])


def check_period(archives: DataFrame) -> DataFrame:
    """Per readable archive: data rows and rows whose Year/Quarter differ from its name."""
    out = None
    for kind in KINDS:
        unpacked = unpack_archives(archives, kind)
        wrong = ~F.coalesce((F.col("Year") == F.col("file_year")) & (F.col("Quarter") == F.col("file_quarter")),
                            F.lit(False))
        per = unpacked.groupBy("path", "file_year", "file_quarter").agg(
            F.max(F.when(F.col("marker"), F.col("error").isNull())).alias("_readable"),
            F.count_if(~F.col("marker")).alias("row_count"),
            F.count_if(~F.col("marker") & wrong).alias("violations"))
        part = per.where(F.col("_readable")).select(
            "path", F.lit(kind).alias("kind"), "file_year", "file_quarter",
            F.col("row_count").cast("bigint"), F.col("violations").cast("bigint"),
            (F.col("violations") == 0).alias("passed"))
        out = part if out is None else out.unionByName(part)
    return out


def late_archives(archives: DataFrame) -> DataFrame:
    """Flag archives that landed after an archive of a later period of the same kind.

    The earliest landing per (kind, period) is a table of a few rows per
    quarter; a window over it gives, per period, the earliest landing of any
    later period, which is joined back to the listing.
    """
    listing = archive_listing(archives).select("path", "kind", "file_year", "file_quarter",
                                               "modificationTime")
    period = F.col("file_year") * 100 + F.col("file_quarter")
    listing = listing.withColumn("_p", period)
    firsts = (listing.groupBy(F.col("kind").alias("_k"), F.col("_p").alias("_q"))
              .agg(F.min("modificationTime").alias("_first")))
    later = Window.partitionBy("_k").orderBy(F.col("_q").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_later_first", F.min("_first").over(later)).drop("_first")
    return (listing.join(F.broadcast(firsts), (F.col("kind") == F.col("_k")) & (F.col("_p") == F.col("_q")),
                         "left")
            .select("path", "kind", "file_year", "file_quarter", "modificationTime",
                    F.coalesce(F.col("modificationTime") > F.col("_later_first"), F.lit(False))
                    .alias("late")))


LATE_ARCHIVES_SQL = """
WITH l AS (
  SELECT path, regexp_extract(path, 'DB1B(Ticket|Coupon)_([0-9]{4})_([0-9]+)\\.zip$', 1) AS kind,
         CAST(regexp_extract(path, 'DB1B(Ticket|Coupon)_([0-9]{4})_([0-9]+)\\.zip$', 2) AS INTEGER) AS file_year,
         CAST(regexp_extract(path, 'DB1B(Ticket|Coupon)_([0-9]{4})_([0-9]+)\\.zip$', 3) AS INTEGER) AS file_quarter,
         modificationTime
  FROM archives WHERE regexp_matches(path, 'Origin_and_Destination_Survey_DB1B(Ticket|Coupon)_([0-9]{4})_([0-9]+)\\.zip$'))
SELECT a.path, a.kind, a.file_year, a.file_quarter, a.modificationTime,
       EXISTS (SELECT 1 FROM l b WHERE b.kind = a.kind
                 AND (b.file_year * 100 + b.file_quarter) > (a.file_year * 100 + a.file_quarter)
                 AND b.modificationTime < a.modificationTime) AS late
FROM l a
"""
