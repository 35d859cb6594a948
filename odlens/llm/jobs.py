"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads ``documents.parquet`` or
``embeddings.parquet`` there in full, and returns one row per document (or per
piece, or per neighbour). ``tokenizers`` names the folder of tokenizer files and
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odlens.llm import (alignment, collocations, language_id, mixing, packing, quality, repeated_passages, simhash,
                        token_counts, token_records, vector_search)
from odlens.llm.storage import stored
from odlens.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never sees a fifth of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Unigram tokens of every document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 1, 2, 3 takes."""
    sizes = stored(mixing.document_sizes(_table(spark, data_dir, "documents")), "mix-sizes")
    return mixing.copies_taken(sizes, mixing.mixing_plan(sizes)).drop("copies")


def document_token_records(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids as binary records; return their places, read back from the files."""
    path = work_path(spark, "token-records")
    token_records.write_token_records(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_records.document_offsets(token_records.index_token_records(spark, path, f"{path}-index"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def document_packing(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), kept_words=600_000)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether weak supervision keeps it."""
    return quality.judged_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary end together in every document."""
    return alignment.token_alignment(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers),
                                     tokenizer_file("piece_bpe_32k.model", tokenizers))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in every language of the documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
