"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage reads what the one before kept: documents in no known language go, one
document of each near-duplicate group stays, passages that an earlier document
holds are cut out, sources are mixed to their weights, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odlens.llm import jobs, language_id, mixing, packing, repeated_passages, simhash
from odlens.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text lies near some language's centroids."""
    model = language_id.fit_language_model(docs)
    return docs.where(~language_id.language_of(model, F.col("text"))["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate component: the one with the smallest id.

    Rows without an id take part and count as the last ones; of rows that repeat an id
    within a component, or repeat each other in full, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    keyed = docs.withColumn("__key", key)
    groups = simhash.near_duplicates(keyed, shingle=4, distance=4, id_col="__key")
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__key")).distinct()
    copy = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(kept, "__key", "left_semi").withColumn("__copy", copy).where("__copy = 1").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; a text with nothing left goes."""
    cut = repeated_passages.without_repeats(docs, as_text=True)
    whole = F.col("cut.n_removed") == 0
    text = F.when(whole, F.col("text")).otherwise(F.col("cut.kept"))
    size = F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return (cut.where(whole | (F.col("cut.n_removed") < F.col("cut.n_bytes")))
            .withColumn("text", text).withColumn("n_chars", size).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights."""
    return mixing.mixed_documents(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece's place in sequences of 1024 tokens."""
    return packing.packed_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
