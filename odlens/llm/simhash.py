"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Two fingerprints that differ in at most ``distance`` of 64 bits agree on at least
two of ``distance + 2`` bit blocks. Every distinct fingerprint therefore goes to
one group for each pair of blocks, where all its near ones are as well. Within a
group, fingerprints are sorted by Gray rank, which puts similar ones side by side,
and a hierarchy is built over them: a node keeps the bits that all fingerprints
below it share and its parent does not. A search adds up differing bits on its
way down and leaves a node as soon as they exceed the distance.

Groups report spanning links only, never all pairs: a node whose fingerprints are
already known to hang together with the searching one is left at once. Copies
share a fingerprint and take part once, whatever their number.

Defined cases: null and empty texts, and texts without words, have fingerprint
zero and link like any other; repeated rows and ids fall in one component with
their copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odlens.llm.components import connected_components
from odlens.llm.storage import release_memory, small_batches, stored

SEED = 42
FANOUT = 8
FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles; a bit is set if over half the hashes have it."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        bits = pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
        release_memory()
        return bits

    return compute(text)


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit word in Gray-code order (as a signed number)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(distance: int) -> list[int]:
    """For each pair of the ``distance + 2`` bit blocks, a signed mask of its bits."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest index of each component) after linking ``a[i]`` with ``b[i]``."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


class GrayIndex:
    """Hierarchy over fingerprints in Gray order, one tree for each group.

    ``groups`` numbers the group of each fingerprint in ascending order.
    """

    def __init__(self, groups: np.ndarray, bits: np.ndarray):
        self.bits = bits
        fixed, value = np.full(len(bits), ~np.uint64(0)), bits
        self.levels = []  # from the leaves up: first child, shared bits, their values
        first = np.arange(len(bits))
        self.firsts = [np.append(first, len(bits))]
        while True:
            start = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            size = np.diff(np.append(start, len(groups)))
            done = (size == 1).all()
            self.levels.append((fixed, value))
            if done:
                break
            place = np.arange(len(groups)) - np.repeat(start, size)
            child = np.flatnonzero(place % FANOUT == 0)
            all_set = np.bitwise_and.reduceat(value | ~fixed, child)
            all_clear = np.bitwise_and.reduceat(~value | ~fixed, child)
            loose = np.bitwise_or.reduceat(~fixed, child)
            fixed = (all_set | all_clear) & ~loose
            value, groups, first = all_set & fixed, groups[child], first[child]
            self.firsts.append(np.append(first, len(bits)))
            self.levels[-1] += (np.append(child, len(place)),)
        self.root_of = np.repeat(np.arange(len(groups)), np.diff(self.firsts[-1]))

    def linked(self, distance: int) -> np.ndarray:
        """Labels of the components that links of at most ``distance`` bits make."""
        n = len(self.bits)
        labels = np.arange(n)
        step = max(1 << 12, n // 16)
        for at in range(0, n, step):
            query = np.arange(at, min(at + step, n))
            same = [self._common(labels, firsts) for firsts in self.firsts]
            stack = [(len(self.levels) - 1, query, self.root_of[query], np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64))]
            while stack:
                level, q, node, apart, seen = stack.pop()
                if len(q) > FRONTIER:
                    half = len(q) // 2
                    stack += [(level, q[s], node[s], apart[s], seen[s]) for s in (slice(half), slice(half, None))]
                    continue
                fixed, value = self.levels[level][:2]
                apart = apart + np.bitwise_count((self.bits[q] ^ value[node]) & fixed[node] & ~seen)
                near = (apart <= distance) & (self.firsts[level][node + 1] > q + 1) & (same[level][node] != labels[q])
                q, node, apart = q[near], node[near], apart[near]
                if level == 0:
                    labels = joined_labels(labels, q, node)
                elif len(q):
                    child = self.levels[level - 1][2]
                    count = child[node + 1] - child[node]
                    shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    stack.append((level - 1, np.repeat(q, count), np.repeat(child[node], count) + shift,
                                  np.repeat(apart, count), np.repeat(fixed[node], count)))
        return labels

    @staticmethod
    def _common(labels: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The label that all fingerprints below a node share, or -1."""
        low, high = np.minimum.reduceat(labels, firsts[:-1]), np.maximum.reduceat(labels, firsts[:-1])
        return np.where(low == high, low, -1)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column, ``bits``, without repeats.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).cast("long").alias("mask")) for k, m in enumerate(block_masks(distance))]))
    spread = (prints.select("bits", masks.alias("m"))
              .select("bits", F.col("m.k").alias("k"), F.col("bits").bitwiseAND(F.col("m.mask")).alias("part"), gray_rank(F.col("bits")).alias("gray"))
              .repartition("k", "part").sortWithinPartitions("k", "part", "gray").select("k", "part", "bits"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch["k"] == batch["k"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
            rest = batch[last]
            if not last.all():
                yield links(batch[~last])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        k, part, bits = rows["k"].to_numpy(), rows["part"].to_numpy(), rows["bits"].to_numpy()
        new = np.append(True, (k[1:] != k[:-1]) | (part[1:] != part[:-1]))
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        group, bits = group[shared], bits[shared]
        if not len(bits):
            return pd.DataFrame({"a": bits, "b": bits})
        labels = GrayIndex(group, bits.view(np.uint64)).linked(distance)
        tied = labels != np.arange(len(labels))
        return pd.DataFrame({"a": bits[tied], "b": bits[labels[tied]]})

    return spread.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's fingerprint (16 hex digits) and component (its smallest id).

    Returns doc_id, fingerprint, component_id.
    """
    small_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_of(F.col(text_col), shingle).alias("bits")), "fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(first.select("bits"), distance))
    rooted = first.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
