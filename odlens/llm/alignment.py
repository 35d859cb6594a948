"""Align the tokens of two tokenizers over the same text, and count which tokens end together.

Byte offsets at which a token of both tokenizers ends cut a text into groups, the
smallest stretches that both cover with whole tokens. The last tokens of a group
are linked.

What a byte range of a text holds is a ``Fragment``: tokens before the first
common end (open, as their group may have begun earlier), closed groups, and tokens
after the last common end (open again). Joining neighbouring fragments is
associative, so a very long document is cut into ranges of ``chunk_bytes`` that
separate tasks tokenize, and a tree of joins puts them together. Ranges end at any
byte, also within a word or character.

Both tokenizers end a token wherever white space follows another character, but
for white space that pieces of the second go on with, such as a carriage return. So
each distinct word, with the white space before it, is tokenized once in a task. A
stretch without such a place is never cut before it is tokenized.

Defined cases: the text is taken with a space in front. A text that is null, empty,
or not given back byte for byte by both tokenizers has no tokens: its numbers are 0
and its digest is empty. Repeated rows are aligned and counted alike.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches, stored
from odlens.llm.tokens import SPACE, TextEncoder

KEPT_UNITS = 200_000
FAN = 16


class Fragment(NamedTuple):
    """Tokens that end in one byte range: ids as text joined by commas, groups joined by ``;``."""

    closed: bool = False  # whether both tokenizers end a token at one place in the range
    head_a: str = ""
    head_b: str = ""
    groups: str = ""
    tail_a: str = ""
    tail_b: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: bytes = b""
    exact: bool = True  # whether both tokenizers gave the text back


FRAGMENT = ("closed boolean, head_a string, head_b string, groups string, tail_a string, tail_b string, "
            "n_a bigint, n_b bigint, n_groups bigint, links binary, exact boolean")


def _glue(mark: str, *parts: str) -> str:
    return mark.join(filter(None, parts))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. ``Fragment()`` changes nothing."""
    sums = (left.n_a + right.n_a, left.n_b + right.n_b, left.n_groups + right.n_groups, left.links + right.links, left.exact and right.exact)
    if not left.closed:
        return Fragment(right.closed, _glue(",", left.head_a, right.head_a), _glue(",", left.head_b, right.head_b),
                        right.groups, right.tail_a, right.tail_b, *sums)
    met_a, met_b = _glue(",", left.tail_a, right.head_a), _glue(",", left.tail_b, right.head_b)
    if not right.closed:
        return Fragment(True, left.head_a, left.head_b, left.groups, met_a, met_b, *sums)
    return Fragment(True, left.head_a, left.head_b, _glue(";", left.groups, f"{met_a}|{met_b}", right.groups),
                    right.tail_a, right.tail_b, *sums)


class TokenPair:
    """A byte-level BPE file and a SentencePiece file; remembers the ids of words met so far."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        self.a = TextEncoder(byte_level, KEPT_UNITS)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = self.a.tokenizer.get_vocab()
        self.width, most = self.b.get_piece_size(), max(names.values(), default=0) + 1
        self.kind = np.dtype(np.uint32 if most * self.width <= 1 << 32 else np.uint64)
        spelled = [self.b.id_to_piece(i) for i in range(self.width)]
        inner = sorted({c for p in spelled for c in re.findall(f"(?<=[^▁{SPACE}])[▁{SPACE}]", p)})
        if "▁" in inner:
            raise ValueError(f"{pieces} has pieces that go on after a blank")
        self.inner = "".join(inner)
        more = f"(?:[{re.escape(self.inner)}][{SPACE}]*[^{SPACE}]*)*" if inner else ""
        self.units = re.compile(f"[{SPACE}]+[^{SPACE}]*{more}")
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)]
        self.sizes_a, self.sizes_b = np.zeros(most, np.int64), np.array([len(p) for p in self.bytes_b])
        for name, i in names.items():
            self.sizes_a[i] = len(name)  # one letter for each byte
        # every id with what can follow it in a written group: "," and "|" for the first tokenizer, "," and ";" for the second
        self.written = np.array([f"{i}{mark}" for mark, n in ((",", most), ("|", most), (",", self.width), (";", self.width)) for i in range(n)], object)
        self.known: dict[str, bytes | None] = {}

    def learn(self, units: set[str]) -> None:
        """Find the second tokenizer's ids of new units; None for one that they do not give back."""
        if len(self.known) > KEPT_UNITS:
            self.known = {}
        new = [u for u in units if u not in self.known]
        # the letter in front takes the blank that the tokenizer adds
        for unit, ids in zip(new, self.b.encode(["x" + u for u in new], num_threads=1)):
            exact = b"".join(map(self.bytes_b.__getitem__, ids[1:])) == unit.encode()
            self.known[unit] = array("I", ids[1:]).tobytes() if exact else None

    def fragments(self, texts: list[str], ranges: list[tuple[int, int]] | None = None) -> list[Fragment]:
        """The fragment of each text, which starts with white space, or of the bytes after ``low`` up to ``high`` of it."""
        cut = [self.units.findall(t) if any(map(t.__contains__, self.inner)) else self.a.units(t) for t in texts]
        self.learn(set().union(*cut))
        out = []
        for k, (text, ids_a, units) in enumerate(zip(texts, self.a.encode(texts), cut)):
            ids_b = [self.known[u] for u in units]
            size = len(text.encode())
            a = np.frombuffer(ids_a, np.uint32)
            ends_a = np.cumsum(self.sizes_a[a])
            if None in ids_b or size and (not len(a) or ends_a[-1] != size):
                out.append(Fragment(exact=False))
                continue
            b = np.frombuffer(b"".join(ids_b), np.uint32)
            out.append(self.fragment_of_tokens(a, ends_a, b, np.cumsum(self.sizes_b[b]), *(ranges[k] if ranges else (0, size))))
        return out

    def fragment_of_tokens(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, low: int, high: int) -> Fragment:
        """The fragment of the tokens that end after byte ``low`` and up to byte ``high``."""
        at_a, at_b = (slice(*np.searchsorted(e, (low, high), "right")) for e in (ends_a, ends_b))
        a, ends_a, b, ends_b = a[at_a], ends_a[at_a], b[at_b], ends_b[at_b]
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)

        def written(ids: np.ndarray) -> str:
            return ",".join(map(str, ids.tolist()))

        if not len(last_a):
            return Fragment(False, written(a), written(b), n_a=len(a), n_b=len(b))
        links = a[last_a].astype(self.kind) * self.kind.type(self.width) + b[last_b]
        until_a, until_b = last_a + 1, last_b + 1  # tokens up to the end of each group
        first_a, first_b, end_a, end_b = until_a[0], until_b[0], until_a[-1], until_b[-1]
        # within the closed groups, every token's place is its own number and that of the other tokenizer's tokens before it
        inner = np.empty(end_a - first_a + end_b - first_b, np.int64)
        codes_a, codes_b = a[first_a:end_a].astype(np.int64), b[first_b:end_b] + 2 * len(self.sizes_a)
        codes_a[last_a[1:] - first_a] += len(self.sizes_a)
        codes_b[last_b[1:] - first_b] += self.width
        inner[np.arange(len(codes_a)) + np.repeat(until_b[:-1] - first_b, np.diff(until_a))] = codes_a
        inner[np.arange(len(codes_b)) + np.repeat(until_a[1:] - first_a, np.diff(until_b))] = codes_b
        return Fragment(True, written(a[:first_a]), written(b[:first_b]), "".join(self.written[inner].tolist())[:-1],
                        written(a[end_a:]), written(b[end_b:]), len(a), len(b), len(links), links.tobytes())


def byte_ranges(text: str, size: int, units: re.Pattern) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of ``size`` bytes: the units that touch a range, and its ends within them.

    A range goes on to the end of a unit that is longer than ``size``, so none is tokenized more than twice.
    """
    held, held_bytes, low = [], 0, 0
    for unit in units.findall(text):
        long = len(unit.encode())
        held.append(unit)
        held_bytes += long
        while held_bytes - low >= size:
            high = held_bytes if long > size else low + size
            yield "".join(held), low, high
            if high == held_bytes:
                held, held_bytes, low = [], 0, 0
                break
            low = high - (held_bytes - long)
            held, held_bytes = [unit], long
    if held_bytes > low:
        yield "".join(held), low, held_bytes


def _finished(f: Fragment) -> tuple[int, int, int, str, bytes]:
    """Numbers, digest and links of a whole text's fragment."""
    if not f.exact or not f.closed:
        return 0, 0, 0, "", b""
    groups = _glue(";", f"{f.head_a}|{f.head_b}", f.groups)
    return f.n_a, f.n_b, f.n_groups, hashlib.sha256(groups.encode()).hexdigest(), f.links


FINISHED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"


def _finished_frame(ids: pd.Series, fragments: list[Fragment]) -> pd.DataFrame:
    columns = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
    out = pd.DataFrame([_finished(f) for f in fragments], columns=columns)
    out.insert(0, "doc_id", ids.astype("Int64").to_numpy())
    return out


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str, chunk_bytes: int = 1 << 18,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token and group numbers, the digest of the groups and the links of every whole text.

    A link is the first tokenizer's id times the second's vocabulary size plus the second's id.
    """
    spark = docs.sparkSession
    small_batches(spark)
    units = TokenPair(byte_level, pieces).units
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.octet_length("text") > chunk_bytes, F.lit(False))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenPair(byte_level, pieces)
        for frame in frames:
            for at in range(0, len(frame), 200):
                some = frame.iloc[at:at + 200]
                yield _finished_frame(some["doc_id"], pair.fragments([" " + t if t else "" for t in some["text"]]))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, i, text in zip(frame["row"], frame["doc_id"].astype("Int64"), frame["text"]):
                for no, (part, low, high) in enumerate(byte_ranges(" " + text, chunk_bytes, units)):
                    yield pd.DataFrame({"row": [row], "doc_id": pd.array([i], "Int64"), "no": [no], "part": [part], "low": [low], "high": [high]})

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenPair(byte_level, pieces)
        for frame in frames:
            for at in range(len(frame)):
                r = frame.iloc[at]
                out = pd.DataFrame(pair.fragments([r["part"]], [(r["low"], r["high"])]))
                out.insert(0, "no", r["no"])
                out.insert(0, "doc_id", pd.array([r["doc_id"]], "Int64"))
                out.insert(0, "row", r["row"])
                yield out

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("no")
        whole = reduce(joined, (Fragment(*f) for f in frame[list(Fragment._fields)].itertuples(index=False)))
        out = pd.DataFrame([whole])
        out.insert(0, "no", frame["no"].iloc[0] // FAN)
        out.insert(0, "doc_id", frame["doc_id"].iloc[:1].astype("Int64").to_numpy())
        out.insert(0, "row", frame["row"].iloc[0])
        return out

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _finished_frame(frame["doc_id"], [Fragment(*f) for f in frame[list(Fragment._fields)].itertuples(index=False)])

    short = texts.where(~long).mapInPandas(align, FINISHED)
    keyed = texts.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = stored(keyed.mapInPandas(cut, "row bigint, doc_id bigint, no bigint, part string, low bigint, high bigint"), "text-ranges")
    most = parts.agg(F.max("no")).first()[0]
    if most is None:
        return short
    schema = f"row bigint, doc_id bigint, no bigint, {FRAGMENT}"
    fragments = stored(parts.repartition("row", "no").mapInPandas(measure, schema), "fragments")
    while most:
        fragments = fragments.groupBy("row", F.floor(F.col("no") / FAN)).applyInPandas(merge, schema)
        most //= FAN
    return short.unionByName(fragments.mapInPandas(finish, FINISHED))


def link_counts(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """How many links of the corpus join each pair of ids: (pair, links)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "links"])

    return aligned.select("links").mapInArrow(count, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def token_alignment(docs: DataFrame, byte_level: str, pieces: str, chunk_bytes: int = 1 << 18,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text its tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts the links that no other partner of their second id beats;
    ``count_sum`` adds up how often each link's pair is linked in the corpus.

    The counts of all pairs go to every task. Of two tokens that end together one
    is the other's ending, so there are at most as many pairs as the tokens of both
    vocabularies have bytes, however large the corpus is.
    """
    pair = TokenPair(byte_level, pieces)
    kind, width = pair.kind, pair.width
    aligned = stored(aligned_texts(docs, byte_level, pieces, chunk_bytes, id_col, text_col), "aligned-texts")
    table = link_counts(aligned, kind).orderBy("pair").toArrow()
    pairs, counts = (table.column(c).to_numpy().astype(np.int64) for c in ("pair", "links"))
    most = np.zeros(width, np.int64)
    np.maximum.at(most, pairs % width, counts)
    known = docs.sparkSession.sparkContext.broadcast((pairs.astype(kind), counts, counts == most[pairs % width]))

    @F.pandas_udf("n_best bigint, count_sum bigint")
    def weigh(links: pd.Series) -> pd.DataFrame:
        pairs, counts, best = known.value
        rows = []
        for held in links:
            at = np.searchsorted(pairs, np.frombuffer(held, kind))
            rows.append((int(best[at].sum()), int(counts[at].sum())))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    return aligned.withColumn("w", weigh("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "w.n_best", "w.count_sum", "groups_sha256")
