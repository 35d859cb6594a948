"""Find phrases of two to four words whose words occur together far more than apart.

A phrase can only be frequent if its beginnings and its words are (the Apriori
rule). So each pass over the texts looks for frequent phrases of one word less, and
counts them together with the frequent word that follows. The phrases sought lie in
a double-array trie of bytes that every task gets: from all word starts of a batch
at once, numpy follows the text byte by byte through the trie. Starts that end in an
accepting state are counted per pair of phrase and next word; Spark adds up the
counts of all batches. Extensions that never occur are never listed.

A trie holds ``phrases_per_trie`` phrases at most, plus the frequent words; with more
phrases than that, the texts are read once for each part. The frequent words are the
one thing that every task holds in full: about 100 bytes for each word that occurs
``least`` times.

Scores: cut a phrase in two; its occurrences are divided by the sum of those of both
parts, times two million, rounded down. The lowest-scoring cut counts.

Defined cases: texts that are null or empty have no words; a null language is ``und``;
repeated rows count each time; equal scores go by frequency, then by the phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANK, END = 0x20, 0x0A
#: Lower-case letters, one blank character, and one character for all that ends a piece of text.
_PLAIN = bytes.maketrans((UPPER + "\t.,;:!?\x0b\x0c\r").encode(), (UPPER.lower() + " " + "\n" * 9).encode())
BATCH_BYTES = 4_000_000


class DoubleArrayTrie:
    """Byte strings in two arrays: from state s, byte c leads to base[s] + c if check there says s."""

    def __init__(self, keys: list[bytes], values: np.ndarray):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        sizes = np.array([len(keys[i]) for i in order], np.int64)
        letters = np.frombuffer(b"".join(keys[i] for i in order), np.uint8)
        begin, node = np.cumsum(sizes) - sizes, np.zeros(len(keys), np.int64)
        parents, bytes_, ends, nodes, depth, left = [], [], np.zeros(len(keys), np.int64), 1, 0, np.flatnonzero(sizes)
        while len(left):  # keys are sorted, so those that share a beginning are neighbours
            parent, byte = node[left], letters[begin[left] + depth]
            new = np.r_[True, (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1])]
            node[left] = nodes + np.cumsum(new) - 1
            parents.append(parent[new])
            bytes_.append(byte[new].astype(np.int64))
            nodes, depth = nodes + int(new.sum()), depth + 1
            ends[left] = node[left]
            left = left[sizes[left] > depth]
        parent, byte = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (parents, bytes_))
        base = self._places(parent, byte, nodes)
        state = np.r_[0, base[parent] + byte]
        size = 2 * len(parent) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[state] = base
        self.check[state[1:]] = state[parent]
        self.value[state[ends]] = np.asarray(values)[order]

    @staticmethod
    def _places(parent: np.ndarray, byte: np.ndarray, nodes: int) -> np.ndarray:
        """A base for every node such that no two children get the same place."""
        random, base = np.random.default_rng(0), np.zeros(nodes, np.int64)
        used = np.zeros(2 * len(parent) + 768, bool)
        with_children, first, children = np.unique(parent, return_index=True, return_counts=True)
        for least in (128, 64, 32, 16, 8, 4, 2):  # the widest first, while there is room
            left = np.flatnonzero((children >= least) & ((children < 2 * least) | (least == 128)))
            while len(left):
                n = children[left]
                edge = np.repeat(first[left] - np.cumsum(n) + n, n) + np.arange(n.sum())
                tried = random.integers(1, len(used) - 256, len(left))
                place, who = np.repeat(tried, n) + byte[edge], np.repeat(np.arange(len(left)), n)
                owner = np.zeros(len(used), np.int32)
                owner[place] = who
                fits = np.logical_and.reduceat((owner[place] == who) & ~used[place], np.cumsum(n) - n)
                used[place[fits[who]]] = True
                base[with_children[left[fits]]] = tried[fits]
                left = left[~fits]
        single = np.flatnonzero(children == 1)
        free = np.flatnonzero(~used[256:])[:len(single)] + 256
        base[with_children[single]] = free - byte[first[single]]
        return base

    def state_of(self, key: bytes) -> int | None:
        state = 0
        for c in key:
            after = int(self.base[state]) + c
            if self.check[after] != state:
                return None
            state = after
        return state

    def ending_at_words(self, text: np.ndarray, starts: np.ndarray, state: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """For every word start, the values below ``words`` and from ``words`` on of the strings there that end with a word; else -1.

        The text must end with ``END``.
        """
        short, long = np.full(len(starts), -1, np.int64), np.full(len(starts), -1, np.int64)
        which, at, state = np.arange(len(starts)), starts, np.full(len(starts), state, np.int32)
        while len(which):
            after = self.base[state] + text[at]
            known = self.check[after] == state
            which, at, state = which[known], at[known] + 1, after[known]
            follows, value = text[at], self.value[state]
            ended = (value >= 0) & ((follows == BLANK) | (follows == END))
            one = ended & (value < words)
            short[which[one]] = value[one]
            ended &= ~one
            long[which[ended]] = value[ended]
            on = follows != END
            which, at, state = which[on], at[on], state[on]
        return short, long


def plain_text(texts: list[str]) -> np.ndarray:
    """Texts in lower case with one blank between words and ``END`` between pieces, as bytes."""
    data = "\n".join([*texts, ""]).encode().translate(_PLAIN)
    data = re.sub(rb" *\n[ \n]*", b"\n", data)
    return np.frombuffer(re.sub(b"  +", b" ", data) if b"  " in data else data, np.uint8)


def _by_language(frame: pd.DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, a few megabytes at a time."""
    for lang, texts in frame.groupby("lang")["text"]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= BATCH_BYTES:
                yield lang, held
                held, size = [], 0
        if held:
            yield lang, held


def _extensions(texts: DataFrame, words: DataFrame, stems: DataFrame | None, length: int) -> DataFrame:
    """Occurrences of each stem of ``length`` words with each word after it: (stem, word, f), ids as given."""
    tables = [t.select("id", "lang", "phrase").toArrow() for t in (words, stems) if t is not None]
    keys = [f"{lang}\n{phrase}".encode() for t in tables for lang, phrase in zip(t["lang"].to_pylist(), t["phrase"].to_pylist())]
    ids = np.concatenate([t["id"].to_numpy() for t in tables])
    sent = texts.sparkSession.sparkContext.broadcast((DoubleArrayTrie(keys, np.arange(len(keys))), ids, len(tables[0])))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, ids, n_words = sent.value
        for frame in frames:
            for lang, held in _by_language(frame):
                root = trie.state_of(f"{lang}\n".encode())
                if root is None:
                    continue
                text = plain_text(held)
                apart = (text == BLANK) | (text == END)
                starts = np.flatnonzero(~apart & np.r_[True, apart[:-1]])
                word, stem = trie.ending_at_words(text, starts, root, n_words)
                stem = (word if length == 1 else stem)[:-length]
                after, joined = word[length:], text[starts[length:] - 1] == BLANK
                met = np.flatnonzero((stem >= 0) & (after >= 0) & joined)
                pairs, f = np.unique(stem[met] * n_words + after[met], return_counts=True)
                yield pd.DataFrame({"stem": ids[pairs // n_words], "word": ids[pairs % n_words], "f": f})

    return texts.mapInPandas(count, "stem bigint, word bigint, f bigint").groupBy("stem", "word").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, phrases_per_trie: int = 1_000_000,
                     text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``least`` times in a language, (lang, phrase, words, f), and the words of each language, (lang, n)."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text != ''")
    split = F.explode(F.split(F.translate("text", UPPER, UPPER.lower()), r"[\x20\x09-\x0D.,;:!?]+"))
    counted = stored(texts.select("lang", split.alias("phrase")).where("phrase != ''").groupBy("lang", "phrase").agg(F.count("*").alias("f")), "words")
    key = F.monotonically_increasing_id().alias("id")
    words = stored(counted.where(F.col("f") >= least).select(key, "lang", "phrase", "f"), "frequent-words")
    found, stems = [words.withColumn("words", F.lit(1))], words
    for length in range(1, longest):
        parts = [None] if length == 1 else _parts(stems, phrases_per_trie)
        pairs = [_extensions(texts, words, part, length).where(F.col("f") >= least) for part in parts]
        named = [p.join(stems.select(F.col("id").alias("stem"), "lang", F.col("phrase").alias("start")), "stem")
                 .join(words.select(F.col("id").alias("word"), F.col("phrase").alias("end")), "word")
                 .select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "f") for p in pairs]
        written = [stored(n, "phrases") for n in named]
        stems = stored(_union(written).select(key, "lang", "phrase", "f"), "frequent-phrases")
        found.append(stems.withColumn("words", F.lit(length + 1)))
    return _union(found).select("lang", "phrase", "words", "f"), counted.groupBy("lang").agg(F.sum("f").alias("n"))


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for t in tables[1:]:
        whole = whole.unionByName(t)
    return whole


def _parts(stems: DataFrame, most: int) -> list[DataFrame]:
    """The phrases dealt into parts of about ``most``."""
    n = -(-stems.count() // most)
    return [stems.where(F.pmod(F.xxhash64("phrase"), F.lit(n)) == i) for i in range(max(n, 1))]


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 phrases_per_trie: int = 1_000_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and both parts of its lowest-scoring cut, n all words
    of the language. Phrases that lie inside a longer frequent one are left out if
    that one makes up ``covered`` per cent of their occurrences.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, phrases_per_trie, text_col, lang_col)
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start: str, count: str):
        return F.expr(f"array_join(slice(w, {start}, {count}), ' ')")

    inner = (several.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
             .select("lang", part("start", "size").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    kept = several.join(inner, ["lang", "phrase"], "left").where(F.expr(f"most IS NULL OR 100 * most < {int(covered)} * a"))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("first"), part("k + 1", "words - k").alias("rest"))
    known = phrases.select("lang", "phrase", "f")
    scored = (cuts.join(known.withColumnsRenamed({"phrase": "first", "f": "l"}), ["lang", "first"])
              .join(known.withColumnsRenamed({"phrase": "rest", "f": "r"}), ["lang", "rest"])
              .withColumn("score", F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
