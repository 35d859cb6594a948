"""Token ids as length-delimited binary records with a separate offset index.

A record is: payload length (8 bytes), masked checksum of those bytes (4), the
payload, masked checksum of the payload (4), and a closing line feed; integers
are little-endian. The payload is the document id (8 bytes, signed), the width of
an id (1 byte) and the ids (unsigned, 2 bytes each if all of them fit, else 4). Files sort by name in ascending document order.

Spark's own text writer lays the framed bytes down, so records reach any store
that Spark can write, and a task that is lost or run twice leaves one copy. The
offset index is a Parquet table made by reading the files back and checking every
record; it says where each record lies, so readers can fetch records in any order.

Defined cases: a null text is an empty one; rows without an id are refused by
the format and left out; rows that repeat an id follow each other by their text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches
from odlens.llm.tokens import encoder

MASK = 0xA282EAD8
HEAD, TAIL = 12, 5
INDEX = "doc_id long, path string, record long, position long, n_bytes long, n_tokens long, tokens_before long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data with checksums inside stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def framed(doc_id: int, ids: bytes) -> bytes:
    """A record of 4-byte ids without its closing line feed, which the text writer adds."""
    numbers = np.frombuffer(ids, "<u4")
    short = numbers.max(initial=0) < 1 << 16
    payload = struct.pack("<qB", doc_id, 2 if short else 4) + (numbers.astype("<u2").tobytes() if short else ids)
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))))


def record_at(data: bytes, at: int) -> tuple[int, bytes, int]:
    """Document id, ids (4 bytes each) and end of the record at ``at``; fails on damaged bytes."""
    size, check = struct.unpack_from("<QI", data, at)
    if masked_checksum(data[at:at + 8]) != check:
        raise ValueError(f"damaged record length at byte {at}")
    end = at + HEAD + size
    payload = data[at + HEAD:end]
    if len(payload) != size or data[end:end + TAIL] != struct.pack("<I", masked_checksum(payload)) + b"\n":
        raise ValueError(f"damaged record at byte {at}")
    doc_id, width = struct.unpack_from("<qB", payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4").tobytes(), end + TAIL


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add the end token, and write records in ascending id order."""
    small_batches(docs.sparkSession)
    @F.pandas_udf("binary")
    def record(ids: pd.Series, texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 200):
            coded = encoder(tokenizer, 600_000).encode(texts.iloc[at:at + 200].tolist())
            out += (framed(int(i), c + int(end_id).to_bytes(4, "little")) for i, c in zip(ids.iloc[at:at + 200], coded))
        return pd.Series(out)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(record("doc_id", "text").cast("string").alias("value")).write.text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def index_token_records(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read all records under ``path``, check them, write their offset index and return it.

    ``tokens_before`` counts the ids of earlier records in the same file.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows, at, before = [], 0, 0
                while at < len(data):
                    doc_id, ids, end = record_at(data, at)
                    rows.append((doc_id, name, len(rows), at, end - at, len(ids) // 4, before, zlib.crc32(ids)))
                    at, before = end, before + len(ids) // 4
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    _files(spark, path).mapInPandas(scan, INDEX).write.parquet(index_path)
    return spark.read.schema(INDEX).parquet(index_path)


def read_token_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records that rows of the index name: doc_id, ids (array), in no given order."""
    @F.pandas_udf("array<long>")
    def ids_at(data: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(b"".join(record_at(d, p)[1] for p in at), "<u4").astype(np.int64) for d, at in zip(data, places)])

    places = wanted.groupBy("path").agg(F.collect_list("position").alias("places"))
    one = F.explode(F.transform("places", lambda p: F.array(p))).alias("place")
    found = _files(spark, path).join(places, "path")
    named = wanted.select("path", "position", "doc_id")
    return (found.select("path", "content", one).select("path", F.col("place")[0].alias("position"), ids_at("content", "place").alias("ids"))
            .join(named, ["path", "position"]).select("doc_id", "ids"))


def document_offsets(index: DataFrame) -> DataFrame:
    """Each document's place in the whole id stream: doc_id, start, n_tokens, ids_crc32."""
    files = index.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(starts, "path").select(
        "doc_id", (F.col("file_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")
