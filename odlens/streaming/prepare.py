"""Incremental ticket preparation and market features over streams of ticket and
coupon rows.

Rows of an itinerary may arrive in any micro-batch, either table first, and a
quarter may arrive after later quarters, so a prepared ticket can change or
vanish when a late leg arrives: the output is not append-only and Spark's
streaming aggregations (which cannot retract) do not fit. Instead each
micro-batch, in one ``foreachBatch``:

1. appends its raw rows to a raw store, in a folder named by the batch id (a
   replayed batch overwrites its own folder, so restarts never duplicate);
2. finds the itinerary buckets it touches, (Year, Quarter, hash(ItinID) mod B);
3. recomputes ticket preparation for exactly those buckets from the raw store
   and commits them as the buckets' new content;
4. optionally recomputes the market features of every market whose tickets
   changed (markets hashed into buckets the same way) from the prepared store.

Nothing is ever closed, so late rows are always taken; after the last row the
stores equal the batch results. Commits are rows appended to a log, and readers
take each bucket's latest committed load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from odlens.session import is_missing
from odlens.operators.markets import market_features
from odlens.plans.prepare import prepare_tickets
from odlens.schemas import COUPON_SCHEMA, MARKET_FEATURE_COLUMNS, PREPARED_TICKET_COLUMNS, TICKET_SCHEMA

# Itineraries and markets are hashed into buckets; a micro-batch recomputes only the
# buckets it touches. More buckets mean less recomputation per small batch.
TICKET_BUCKETS = 16
MARKET_BUCKETS = 16
LOG_SCHEMA = "part string, load_id string, empty boolean"
RAW_PARTS = ["kind", "Year", "Quarter", "bucket"]
# One row shape for both tables; columns that the other table alone has are null.
RAW_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [f for f in COUPON_SCHEMA.fields if f.name not in TICKET_SCHEMA.names])


def _ticket_bucket():
    return F.pmod(F.xxhash64("ItinID"), F.lit(TICKET_BUCKETS)).cast("int")


def _market_bucket():
    return F.pmod(F.xxhash64("OD_ndir"), F.lit(MARKET_BUCKETS)).cast("int")


def arriving_rows(spark: SparkSession, tickets_dir: str, coupons_dir: str, files_per_batch: int = 50) -> DataFrame:
    """Both streams as one, each row with its ``kind`` and the columns of ``RAW_SCHEMA``."""
    def source(schema, path):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(path))
    t, c = source(TICKET_SCHEMA, tickets_dir), source(COUPON_SCHEMA, coupons_dir)
    return t.withColumn("kind", F.lit("ticket")).unionByName(c.withColumn("kind", F.lit("coupon")), allowMissingColumns=True)


class IncrementalStore:
    """Folders of one output table, replaced bucket by bucket through a commit log."""

    def __init__(self, spark: SparkSession, root: str, name: str, part_cols: list[str], schema: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.part_cols, self.schema = part_cols, schema
        self._latest = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log/{self.name}"

    def _part_name(self, row) -> str:
        return "/".join(f"{c}={row[c]}" for c in self.part_cols)

    def latest(self, before: str | None = None) -> dict:
        """Latest committed load per partition; read once, then kept until the next commit.

        ``before``: leave out this load and later ones.
        """
        if self._latest is not None and before is None:
            return self._latest
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            if before is not None:
                log = log.where(F.col("load_id") < before)
            rows = log.groupBy("part").agg(F.max(F.struct("load_id", "empty")).alias("m")).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return {}
        found = {r["part"]: (r["m"]["load_id"], r["m"]["empty"]) for r in rows}
        if before is None:
            self._latest = found
        return found

    def read(self, parts: set | None = None, before: str | None = None) -> DataFrame:
        """Current content, or that before a load, optionally of some partitions only (by path name)."""
        by_load: dict = {}
        for part, (lid, empty) in self.latest(before).items():
            if not empty and (parts is None or part in parts):
                by_load.setdefault(lid, []).append(f"{self.root}/{self.name}/load={lid}/{part}")
        out = None
        for lid, paths in sorted(by_load.items()):
            piece = (self.spark.read.schema(self.schema)
                     .option("basePath", f"{self.root}/{self.name}/load={lid}").parquet(*paths))
            out = piece if out is None else out.unionByName(piece)
        return out if out is not None else self.spark.createDataFrame([], self.schema)

    def replace(self, df: DataFrame, parts: list, load_id: str) -> None:
        """Make ``df`` the whole content of ``parts`` (dicts of partition values)."""
        path = f"{self.root}/{self.name}/load={load_id}"
        # One writer per partition: without the shuffle every task would write a
        # file into every partition it holds rows of.
        (df.repartition(*self.part_cols).write.mode("overwrite").partitionBy(*self.part_cols)
         .parquet(path))
        try:
            written = self.spark.read.parquet(path).select(*self.part_cols).distinct().collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            written = []
        present = {self._part_name(r) for r in written}
        rows = [(self._part_name(p), load_id, self._part_name(p) not in present) for p in parts]
        if rows:
            (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path))
        self._latest = None


def _prepared_schema() -> str:
    types = {"Year": "int", "Quarter": "int", "ItinID": "bigint", "Coupons": "int", "RoundTrip": "int",
             "OnLine": "int", "FarePerMile": "double", "ItinFare": "double", "Distance": "double",
             "TkOpDistPropMatch": "double"}
    cols = [f"{c} {types.get(c, 'boolean' if c.startswith('FareClass_') else 'string')}"
            for c in PREPARED_TICKET_COLUMNS]
    return ", ".join(cols + ["bucket int"])


def _features_schema() -> str:
    doubles = [c for c in MARKET_FEATURE_COLUMNS if c not in ("OD_ndir", "TopCarrier")]
    return ", ".join(["OD_ndir string"] + [f"{c} double" for c in doubles] + ["TopCarrier string",
                                                                             "market_bucket int"])


class IncrementalPreparation:
    """State of the incremental job: raw store, prepared store and market store."""

    def __init__(self, spark: SparkSession, out_dir: str, with_features: bool = False):
        self.spark, self.out = spark, out_dir.rstrip("/")
        self.with_features = with_features
        self.prepared = IncrementalStore(spark, self.out, "prepared", ["Year", "Quarter", "bucket"],
                                         _prepared_schema())
        self.markets = IncrementalStore(spark, self.out, "markets", ["market_bucket"], _features_schema())

    def _raw(self, kind: str, schema, part_keys: list) -> DataFrame:
        """Raw rows of the touched buckets; the filter prunes the raw store's partitions."""
        code = (F.col("Year") * 100 + F.col("Quarter")) * 1000 + F.col("bucket")
        wanted = [(p["Year"] * 100 + p["Quarter"]) * 1000 + p["bucket"] for p in part_keys]
        return self.spark.read.parquet(f"{self.out}/raw").where((F.col("kind") == kind) & code.isin(wanted)).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in rows of both kinds: columns as in ``RAW_SCHEMA``, or a ``payload`` holding them as JSON."""
        if "payload" in batch.columns:
            batch = batch.select("kind", F.from_json("payload", RAW_SCHEMA).alias("r")).select("kind", "r.*")
        raw = f"{self.out}/raw/batch={batch_id:012d}"
        (batch.withColumn("bucket", _ticket_bucket()).repartition(*RAW_PARTS).write.mode("overwrite")
         .partitionBy(*RAW_PARTS).parquet(raw))
        try:
            touched = self.spark.read.parquet(raw).select("Year", "Quarter", "bucket").distinct().collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return
        parts = [r.asDict() for r in touched]
        load_id = f"{batch_id:012d}"
        t = self._raw("ticket", TICKET_SCHEMA, parts)
        c = self._raw("coupon", COUPON_SCHEMA, parts)
        part_names = {self.prepared._part_name(p) for p in parts}
        old_buckets: set = set()
        if self.with_features:
            # A batch run again after a stop may have replaced the tickets already: look before its load.
            old_buckets = self._market_buckets(part_names, before=load_id)
        new = prepare_tickets(t, c).withColumn("bucket", _ticket_bucket())
        self.prepared.replace(new, parts, load_id)
        if self.with_features:
            self._refresh_markets(old_buckets | self._market_buckets(part_names), load_id)

    def _market_buckets(self, part_names: set, before: str | None = None) -> set:
        """Market buckets present in some prepared partitions (at most MARKET_BUCKETS ids)."""
        rows = (self.prepared.read(part_names, before).where(F.col("OD_ndir").isNotNull())
                .select(_market_bucket().alias("b")).distinct().collect())
        return {r["b"] for r in rows}

    def _refresh_markets(self, bucket_ids: set, load_id: str) -> None:
        """Recompute every market of the given buckets from the prepared store."""
        if not bucket_ids:
            return
        ids = sorted(bucket_ids)
        prepared = self.prepared.read().withColumn("market_bucket", _market_bucket()).where(
            F.col("market_bucket").isin(ids))
        feats = (market_features(prepared, group=["market_bucket"])
                 .select(*MARKET_FEATURE_COLUMNS, "market_bucket"))
        self.markets.replace(feats, [{"market_bucket": b} for b in ids], load_id)

    def prepared_rows(self) -> DataFrame:
        return self.prepared.read().select(*PREPARED_TICKET_COLUMNS)

    def market_rows(self) -> DataFrame:
        return self.markets.read().select(*MARKET_FEATURE_COLUMNS)


def start_incremental_preparation(spark: SparkSession, tickets_dir: str, coupons_dir: str, out_dir: str,
                                  checkpoint_dir: str, with_features: bool = False,
                                  available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the incremental preparation."""
    state = IncrementalPreparation(spark, out_dir, with_features)
    writer = (arriving_rows(spark, tickets_dir, coupons_dir).writeStream
              .foreachBatch(state.process).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
