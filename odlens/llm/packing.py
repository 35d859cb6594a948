"""Pack documents into fixed-length training sequences by length patterns.

The histogram of document lengths has at most one entry per length, whatever
the corpus. Patterns of up to three lengths that fill a sequence exactly are fitted
to it by non-negative least squares. The repeat counts are rounded down to whole
sequences, and what remains is packed by best fit, on the histogram as well. Should
best fit alone need fewer sequences, its plan is taken. The result is a small table
of slots. Each document finds its slot by its rank among documents of its length, so
packing itself moves no documents, and copies of one length are ranked in salted groups.

Defined cases: documents of length 0 or null take no part (with an end token no
document is empty); repeated rows are packed as separate documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches, stored
from odlens.llm.tokens import encoder

SALTS = 1024


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All triples a >= b >= c of present lengths (b and c may be 0) that add up to ``capacity``."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = present[0] = True
    a, b = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    c = capacity - a - b
    found = (a >= b) & (b >= c) & (c >= 0) & present[a] & present[b] & present[np.maximum(c, 0)]
    return np.stack([a[found], b[found], c[found]], 1)


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack by best fit: the longest document, then again and again the longest that still fits.

    Works on lengths, not documents: each pattern found repeats until one of its lengths runs out.
    """
    left, plan = histogram.copy(), []
    while left.any():
        pattern, room, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= pattern[-1]
        plan.append((tuple(pattern), _supply(pattern, left)))
        _take(pattern, plan[-1][1], left)
    return plan


def _supply(pattern, left: np.ndarray) -> int:
    """How many times the lengths left can fill a pattern."""
    own, need = np.unique(pattern, return_counts=True)
    return int((left[own] // need).min())


def _take(pattern, times: int, left: np.ndarray) -> None:
    own, need = np.unique(pattern, return_counts=True)
    left[own] -= times * need


def fit_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, capacity: int, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to meet the histogram.

    One equation per length, and one that asks for no more sequences than all
    lengths together need. Accelerated projected gradient, from no sequences at all.
    """
    lengths = np.concatenate([np.array(p) for p in patterns])
    sizes = np.array([len(p) for p in patterns])
    owner, first = np.repeat(np.arange(len(patterns)), sizes), np.cumsum(sizes) - sizes
    goal = np.append(histogram.astype(float), np.ceil(histogram @ np.arange(capacity + 1) / capacity))

    def used(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(lengths, x[owner], capacity + 1), x.sum())

    def gathered(error: np.ndarray) -> np.ndarray:
        return np.add.reduceat(error[lengths], first) + error[-1]

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = gathered(used(probe))
        steepest = np.linalg.norm(probe)
        probe /= steepest
    x, ahead, pace = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(steps):
        new = np.maximum(ahead + gathered(goal - used(ahead)) / (1.05 * steepest), 0)
        faster = 1.0 if (ahead - new) @ (new - x) > 0 else (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def fitted_sequences(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Full sequences that the fit asks for, most frequent patterns first; their lengths are taken from ``left``."""
    patterns = [tuple(x for x in p if x) for p in exact_patterns(np.flatnonzero(left), capacity).tolist()]
    if not patterns:
        return []
    counts, plan = (fit_counts(patterns, left, capacity) + 1e-6).astype(np.int64), []
    for p in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
        if times := min(_supply(patterns[p], left), int(counts[p])):
            _take(patterns[p], times, left)
            plan.append((patterns[p], times))
    return plan


def pack_histogram(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their whole repeat counts; together they use the histogram up exactly."""
    left = histogram.astype(np.int64)
    plain = best_fit(left, capacity)
    plan = fitted_sequences(left, capacity) + best_fit(left, capacity)
    return min(plan, plain, key=lambda p: sum(times for _, times in p))


def slot_table(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """One row per place in a pattern: documents of ``length`` ranked from ``first`` on
    go to sequences from ``sequence`` on, at ``offset``."""
    rows, sequence, ranked = [], 0, {}
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            first = ranked.get(length, 0)
            rows.append((length, first, sequence, offset))
            ranked[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def packed(pieces: DataFrame, capacity: int, order_by: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    ``pieces`` must be a stored table with a column ``length`` from 1 to ``capacity``;
    ``order_by`` names columns that order pieces of one length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        histogram[length] = count
    slots = slot_table(pack_histogram(histogram, capacity))
    lengths, firsts, sequences, offsets = (slots[c].to_numpy(np.int64) for c in slots)
    place = lengths << 44 | firsts

    @F.pandas_udf("sequence_id long, offset long")
    def slot_of(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(place, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - firsts[at], "offset": offsets[at]})

    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64(*order_by), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (salted.groupBy("length", "__salt").count()
              .withColumn("__before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("length", "__salt").orderBy(*order_by)
    ranked = salted.withColumn("__rank", F.row_number().over(within) - 1).join(starts, ["length", "__salt"])
    return (ranked.withColumn("__slot", slot_of(F.col("length").cast("long"), F.col("__rank") + F.col("__before")))
            .select(*pieces.columns, "__slot.sequence_id", "__slot.offset"))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text", kept_words: int = 400_000) -> DataFrame:
    """Token ids of every whole text and its end token, cut into pieces that fit a sequence.

    Returns doc_id, piece, start (the document's ids before the piece), length and
    ids (little-endian unsigned 32-bit). Only documents longer than ``capacity`` are
    cut; their first piece takes the remainder. A null text is an empty one.
    """
    small_batches(docs.sparkSession)
    kind = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"

    @F.pandas_udf(kind)
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 200):
            for ids in encoder(tokenizer, kept_words).encode(texts.iloc[at:at + 200].tolist()):
                ids += int(end_id).to_bytes(4, "little")
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                out.append([{"piece": k, "start": a, "length": b - a, "ids": ids[4 * a:4 * b]}
                            for k, (a, b) in enumerate(zip(edges, edges[1:]))])
        return pd.Series(out)

    return (docs.select(F.col(id_col).alias("doc_id"), F.explode(cut(text_col)).alias("p")).select("doc_id", "p.*"))


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024,
                     kept_words: int = 400_000) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    ``kept_words``: how many words' ids a worker remembers; more cost memory and save time.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity, kept_words=kept_words)
    kept = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packed(kept, capacity, ["doc_id", "piece", "start", "ids_crc32"])
