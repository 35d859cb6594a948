"""Mix sources to target weights by thresholds on a document hash.

Every source gets a share of the corpus by its weight. A source's share is met
by taking all its documents a whole number of times and, for the rest, once more
those whose hash lies below a threshold. The threshold comes from histograms:
sizes are summed by (source, hash bucket), the bucket in which the budget runs
out is split into finer buckets, and so on until it holds one hash value. Only
sums move between executors; no document is sorted, and a source of any size is
spread over all tasks.

Nulls and ties: a null text has size 0; null sources form one source, ordered
last; documents that share an id share a hash and are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odlens.llm.storage import stored
from odlens.llm.words import WORD

BUCKET_BITS = 12
HASH_BITS = 60


def _draw(doc_id: Column) -> Column:
    """A hash of the id, from 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, weigh ``weights`` in turn. Targets add up to the size of the corpus; one
    that would exceed ``max_repeats`` times its source stops there, and the others
    share the excess by weight. With the sources ordered by cap over weight, those
    that stop are a prefix; the common level of words per weight is the largest one
    that any such prefix leaves to the rest.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    factors = F.array(*[F.lit(float(w)) for w in weights])
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "position")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("position", F.row_number().over(everything))
            .withColumn("weight", F.get(factors, (F.col("position") - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("per_weight", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("per_weight").over(whole))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(sizes: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: target, whole repeats, and the hash threshold for one more.

    ``sizes`` has ``source``, ``size`` and ``draw`` (the document hash).
    """
    plan = source_targets(sizes, weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(plan.withColumn("repeats", repeats.cast("int")).select(
        "source", "source_size", "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("bigint").alias("threshold"))
        .withColumn("open", F.col("budget") > 0), "mix-plan")
    for low in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        state = stored(_refine(sizes, state, low), "mix-plan")
        if state.where("open").isEmpty():
            break
    return state.drop("budget", "open")


def _refine(sizes: DataFrame, state: DataFrame, low: int) -> DataFrame:
    """Raise each source's threshold to the finer bucket in which its budget ends.

    ``low`` is the number of hash bits below this level's buckets. Only documents
    in the bucket found before are summed. A source stays open while that bucket
    can still be split; the last one is taken if that brings the mix nearer.
    """
    width = 1 << low
    known = state.where("open").select(F.col("source").alias("of"), "budget", "threshold")
    inside = (sizes.join(known, F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("draw") >= F.col("threshold")) & (F.col("draw") < F.col("threshold") + width * (1 << BUCKET_BITS))))
    buckets = (inside.groupBy("of", "budget", F.floor(F.col("draw") / width).alias("bucket"))
               .agg(F.sum("size").alias("words"), F.min("draw").alias("first"), F.max("draw").alias("last")))
    upto = Window.partitionBy("of").orderBy("bucket")
    ends = (buckets.withColumn("sum", F.sum("words").over(upto)).where(F.col("sum") > F.col("budget"))
            .groupBy("of").agg(F.min_by(F.struct("bucket", "words", "first", "last", (F.col("budget") - F.col("sum") + F.col("words")).alias("left")), "bucket").alias("end")))
    single = F.col("end.first") == F.col("end.last")
    start = F.col("end.bucket") * width
    closed = F.when(F.col("end.left") * 2 >= F.col("end.words"), F.col("end.last") + 1).otherwise(F.col("end.first"))
    joined = state.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.select(
        "source", "source_size", "target", "repeats",
        F.coalesce("end.left", "budget").alias("budget"),
        F.when(F.col("end").isNull(), F.col("threshold")).when(single, closed).otherwise(start).cast("bigint").alias("threshold"),
        F.coalesce(~single, F.lit(False)).alias("open"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """What the plan needs of each document: (doc_id, source, size, draw), size in words."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                       _draw(F.col(id_col)).alias("draw"))


def copies_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Every document with how often the mix takes it.

    Returns doc_id, size, source_size, target, taken (words, repeats counted), copies.
    """
    of = plan.withColumnRenamed("source", "of")
    copies = F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("int")
    return (sizes.join(of, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies).alias("taken"), copies.alias("copies")))


def mixed_documents(docs: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs`` (doc_id, text, source and any others), repeated or left out."""
    plan = mixing_plan(stored(document_sizes(docs), "mix-sizes"), weights, max_repeats)
    side = plan.select(F.struct("source", "repeats", "threshold").alias("__mix_plan"))
    copies = F.col("__mix_plan.repeats") + (_draw(F.col("doc_id")) < F.col("__mix_plan.threshold")).cast("int")
    return (docs.join(side, F.col("source").eqNullSafe(F.col("__mix_plan.source")))
            .withColumn("__mix_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .drop("__mix_plan", "__mix_copy"))
