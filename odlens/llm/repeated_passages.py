"""Remove passages that an earlier document holds already.

A byte goes if it lies in a string of ``MIN_BYTES`` bytes that also starts in a
document with a smaller id. Comparing every string of a corpus would move many times
its size, so strings are looked up by anchors first: of the places where a string of
``MIN_BYTES`` bytes can be told apart, the one whose next ``HEAD`` bytes have the
smallest hash. Equal strings have the same anchor, so no match is missed.

1. A string reaches at least ``SIDE`` bytes beyond its anchor's head on one side. Both
   sides of every anchor go to the buckets of their hashes, and an anchor is dropped if
   no other document shares either.
2. Around the anchors left, the strings themselves go to the buckets of their heads
   and are matched in full, by a 64-bit hash, against the smallest id that has them.
   Strings of a head with very many anchors go to the buckets of their own hashes.
3. Matched strings are cut out of their documents.

Tasks resolve repeats among their own documents before anything is shuffled and
send one row for each distinct side or string, so a passage in a third of all
documents arrives at its bucket once per task, not once per document.

Defined cases: null texts are empty; rows without an id count as the last ones;
rows that repeat an id do not cut each other; texts shorter than ``MIN_BYTES``
stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import release_memory, small_batches, stored

MIN_BYTES, HEAD = 50, 16
SPAN = MIN_BYTES - HEAD + 1
SIDE = (MIN_BYTES - HEAD) // 2
CHUNK, FLUSH, CROWD = 1 << 20, 12 << 20, 256
PLACE = np.uint64((1 << 21) - 1)
LOW = np.uint64((1 << 32) - 1)
UNNUMBERED = (1 << 63) - (1 << 20)  # rows without an id have places from here on, which all count as the same
SURE, TOLD, ASKED = 0, 1, 2  # a side known to be shared, one that needs no answer, and the first anchor number
BLOB = "bucket long, data binary"


def rolling_hash(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes that start at each place."""
    power, whole, done = text.astype(np.uint64) + np.uint64(1), None, 0
    width = 1
    while True:
        if size & width:
            whole = power if whole is None else _mixed(whole, power[done:])
            done += width
        width *= 2
        if width > size:
            return whole[:max(len(text) - size + 1, 0)]
        power = _mixed(power, power[width // 2:])


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left[:len(right)] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(31)
    out += right[:len(out)]
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor: first start, number of strings, anchor minus first start.

    ``text`` joins segments that end at ``ends``; strings do not cross them.
    """
    heads = rolling_hash(text, HEAD)
    least = heads & ~PLACE | np.arange(len(heads), dtype=np.uint64)
    width = 1
    while width * 2 <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (SPAN - width)], least[SPAN - width:])
    allowed = np.ones(len(least), bool)
    for end in ends[:-1]:
        allowed[max(end - MIN_BYTES + 1, 0):end] = False
    starts = np.flatnonzero(allowed)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    anchor = (least[starts] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)))
    return starts[first], np.diff(np.append(first, len(starts))), anchor[first] - starts[first]


def surroundings(text: np.ndarray, start: np.ndarray, count: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Three hashes per anchor: of its head, and of its head with the ``SIDE`` bytes ahead and
    behind, or 0 where none of its strings reaches so far."""
    at = start + lead
    halves = np.ascontiguousarray(text[at[:, None] + np.arange(HEAD)]).view(np.uint64)
    wide = np.append(rolling_hash(text, HEAD + SIDE), np.uint64(0)) | np.uint64(1)
    last = len(wide) - 1
    ahead = np.where(lead - count + 1 <= SIDE, wide[np.minimum(at, last)], np.uint64(0))
    behind = np.where(lead >= SIDE, wide[np.maximum(at - SIDE, 0)], np.uint64(0))
    return np.stack([_mixed(halves[:, 0], halves[:, 1]), ahead, behind], 1)


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and, in that order, the number of each row's class of equals.

    Sorts by the first word, then sorts again by the next one only where rows are still equal.
    """
    order = np.argsort(words[:, 0], kind="stable")
    group = np.cumsum(np.append(0, words[order[1:], 0] != words[order[:-1], 0])) if len(order) else order
    for column in range(1, words.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        if len(tied):
            inner = np.lexsort((words[order[tied], column], group[tied]))
            order[tied] = order[tied[inner]]
        step = (group[1:] != group[:-1]) | (words[order[1:], column] != words[order[:-1], column])
        group = np.cumsum(np.append(0, step)) if len(group) else group
    return order, group


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte numbers, compressed byte plane by byte plane."""
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(data: bytes, columns: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(c.T).view(np.int64).ravel() for c in raw]


def _segments(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (document, offset, bytes) of about ``CHUNK`` bytes; long texts overlap by a string less one byte."""
    group, size = [], 0
    for doc, text in enumerate(texts):
        for at in range(0, max(len(text) - MIN_BYTES + 1, 0), CHUNK // 2):
            group.append((doc, at, text[at:at + CHUNK // 2 + MIN_BYTES - 1]))
            size += len(group[-1][2])
            if size > CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def anchored_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of strings with one anchor: surroundings, document, and place (see ``_place``)."""
    words, docs, places = [np.zeros((0, 3), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for group in _segments(texts):
        text = np.frombuffer(b"".join(g[2] for g in group), np.uint8)
        ends = np.cumsum([len(g[2]) for g in group])
        start, count, lead = anchors(text, ends)
        own = np.searchsorted(ends, start, "right")
        shift = np.array([g[1] for g in group]) - ends + [len(g[2]) for g in group]
        words.append(surroundings(text, start, count, lead))
        docs.append(np.array([g[0] for g in group])[own])
        places.append(_place(start + shift[own], count, lead))
    return np.concatenate(words), np.concatenate(docs), np.concatenate(places)


def _place(start, count, lead):
    """First start, number of strings and anchor offset in one number."""
    return start << 16 | count << 8 | lead


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in groups of about ``FLUSH`` bytes of text, by ascending document order, texts as bytes."""
    held, size = [], 0
    for frame in frames:
        frame = frame.assign(text=[t.encode() for t in frame["text"]])
        sizes = frame["text"].map(len).cumsum()
        for _, part in frame.groupby((size + sizes) // FLUSH, sort=False):
            held.append(part)
            size += int(part["text"].map(len).sum())
            if size >= FLUSH:
                yield pd.concat(held).sort_values("place_of", ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held).sort_values("place_of", ignore_index=True)


def _dealt(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """One packed row for every bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for a, b in zip(edges, [*edges[1:], len(order)]):
        yield int(bucket[order[a]]), _pack(*(c[order[a:b]] for c in columns))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % buckets


def _told_apart(sides: np.ndarray, rank: np.ndarray, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether another document has each side too, and one place of each such class of equal sides.

    Classes with a side that is ``sure`` to be shared count as shared.
    """
    if not len(sides):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    order, group = multikey_sort(sides[:, None])
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ranks = np.minimum(rank[order], UNNUMBERED)
    differ = (np.minimum.reduceat(ranks, first) != np.maximum.reduceat(ranks, first)) | np.logical_or.reduceat(sure[order], first)
    shared = np.zeros(len(sides), bool)
    shared[order] = differ[group]
    return shared, order[first[differ]]


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(place_of, anchor) of the anchors, numbered within their text, that another document may share.

    The two sides of an anchor are looked up apart, each in the bucket of its own hash: an anchor
    that shares one side within its task may be what a document elsewhere shares the other with.
    Rows with anchor -1 hold the hash of a head that has over ``CROWD`` anchors in some batch.
    """
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batches(frames):
            words, doc, _ = anchored_suffixes(batch["text"].tolist())
            rank = batch["place_of"].to_numpy()[doc]
            number = np.arange(len(doc)) - np.searchsorted(doc, doc)
            sides = words[:, 1:].ravel()
            present = np.flatnonzero(sides)
            sides, anchor = sides[present], present // 2
            shared, one = _told_apart(sides, rank[anchor], np.zeros(len(sides), bool))
            known = np.zeros(len(doc), bool)
            known[anchor[shared]] = True
            alone = np.flatnonzero(~shared)
            asked = np.where(known[anchor[alone]], TOLD, number[anchor[alone]] + ASKED)
            chosen, asked = np.append(alone, one), np.append(asked, np.full(len(one), SURE))
            sent = sides[chosen]
            rows = list(_dealt(_bucket(sent, buckets), sent & LOW, rank[anchor[chosen]], asked))
            rows += _dealt(-1 - rank[known] % buckets, rank[known], number[known])
            heads, times = np.unique(words[:, 0], return_counts=True)
            crowded = heads[times > CROWD].view(np.int64)
            rows += _dealt(-1 - buckets - crowded % buckets, crowded)
            yield pd.DataFrame(rows, columns=["bucket", "data"])
            release_memory()

    def match(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        if key[0] < -buckets:
            return pd.DataFrame({"place_of": np.unique(np.concatenate([_unpack(b, 1)[0] for b in blobs["data"]])), "anchor": -1})
        if key[0] < 0:
            rank, number = (np.concatenate(c) for c in zip(*(_unpack(b, 2) for b in blobs["data"])))
            return pd.DataFrame({"place_of": rank, "anchor": number})
        sides, rank, asked = (np.concatenate(c) for c in zip(*(_unpack(b, 3) for b in blobs["data"])))
        found = _told_apart(sides, rank, asked == SURE)[0] & (asked >= ASKED)
        return pd.DataFrame({"place_of": rank[found], "anchor": asked[found] - ASKED})

    return docs.mapInPandas(send, BLOB).groupBy("bucket").applyInPandas(match, "place_of long, anchor long")


def _windows(text: bytes, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, run and place in the run of every string in the joined runs ``text``."""
    count = size - MIN_BYTES + 1
    owner = np.repeat(np.arange(len(size)), count)
    shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return rolling_hash(np.frombuffer(text, np.uint8), MIN_BYTES)[np.repeat(np.cumsum(size) - size, count) + shift], owner, shift


def _held_before(value: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Whether the same value comes with a smaller rank as well."""
    rank = np.minimum(rank, UNNUMBERED)
    order = np.argsort(value)
    first = np.flatnonzero(np.append(True, np.diff(value[order]) != 0))
    later = np.zeros(len(order), bool)
    later[order] = rank[order] > np.repeat(np.minimum.reduceat(rank[order], first), np.diff(np.append(first, len(order))))
    return later


def _spans(row: np.ndarray, rank: np.ndarray, start: np.ndarray, owner: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """(row, rank, start, end) of the strings at ``shift`` in their runs, neighbours as one."""
    new = np.append(True, (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1] + 1))[:len(owner)]
    old = np.append(new[1:], True)[:len(owner)]
    return np.stack([row[owner[new]], rank[owner[new]], start[owner[new]] + shift[new], start[owner[old]] + shift[old] + MIN_BYTES], 1)


def _spread(runs: list[tuple[int, int, int, bytes]], buckets: int) -> Iterator[tuple[np.ndarray, list[tuple[int, bytes]]]]:
    """Spans that runs (row, rank, start, bytes) repeat of each other, and their other strings by the buckets of their own hashes."""
    ends = np.cumsum([len(r[3]) for r in runs]) // CHUNK
    for part in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(ends)) + 1) if runs else ():
        own = [runs[i] for i in part]
        row, rank, start, size = np.array([(*r[:3], len(r[3])) for r in own], np.int64).T
        value, owner, shift = _windows(b"".join(r[3] for r in own), size)
        later = _held_before(value, rank[owner])
        value, asker, at = value[~later], owner[~later], shift[~later]
        yield (_spans(row, rank, start, owner[later], shift[later]),
               list(_dealt(buckets + _bucket(value, buckets), value, row[asker], rank[asker], start[asker] + at)))


def strings_by_bucket(docs: DataFrame, buckets: int, crowded: frozenset[int]) -> DataFrame:
    """Packed strings around shared anchors: below bucket 0 those that are repeats for sure, up to
    ``buckets`` whole runs by their heads, and beyond it the single strings of ``crowded`` heads.

    Where a common passage begins or ends, every document has a run of its own with the same head.
    Such runs are taken apart, so that each task sends a string once and no bucket needs them all.
    """
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batches(frames):
            seen, strings, sent, known, apart = {}, [], [], [], []
            words, doc, place_at = anchored_suffixes(batch["text"].tolist())
            edges = np.searchsorted(doc, np.arange(len(batch) + 1))
            for k, (row, rank, text, shared) in enumerate(zip(batch["row"], batch["place_of"], batch["text"], batch["anchors"])):
                own = edges[k] + np.unique(shared)
                own = own[own < edges[k + 1]]
                for head, place in zip(words[own, 0].tolist(), place_at[own].tolist()):
                    start = place >> 16
                    end = start + (place >> 8 & 255) + MIN_BYTES - 1
                    string = text[start:end]
                    if seen.setdefault(string, min(rank, UNNUMBERED)) < min(rank, UNNUMBERED):
                        known.append((row, rank, start, end))
                    elif head in crowded:
                        apart.append((row, rank, start, string))
                    else:
                        strings.append(string)
                        sent.append((head, row, rank, start))
            bucket = _bucket(np.array([s[0] for s in sent], np.uint64), buckets)
            order = np.argsort(bucket, kind="stable")
            edges = [*np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order)] if len(order) else [0]
            rows, spans = [], [np.array(known, np.int64).reshape(-1, 4)]
            for a, b in zip(edges, edges[1:]):
                own = order[a:b].tolist()
                meta = np.array([(*sent[i][1:], len(strings[i])) for i in own], np.int64)
                body = zstandard.ZstdCompressor(level=1).compress(b"".join(strings[i] for i in own))
                rows.append((int(bucket[own[0]]), _pack(*meta.T), body))
            for repeats, others in _spread(apart, buckets):
                spans.append(repeats)
                rows += ((k, data, b"") for k, data in others)
            spans = np.concatenate(spans)
            rows += ((k, data, b"") for k, data in _dealt(-1 - spans[:, 0] % buckets, *spans.T))
            yield pd.DataFrame(rows, columns=["bucket", "data", "strings"])
            release_memory()

    return docs.mapInPandas(send, f"{BLOB}, strings binary")


def repeated_spans(docs: DataFrame, buckets: int, crowded: frozenset[int]) -> DataFrame:
    """(row, place_of, start, end) of the byte ranges that documents with smaller ids hold already.

    ``docs`` has the numbers of its shared ``anchors`` beside row, place_of and text.
    """
    def match(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        columns = [np.concatenate(c) for c in zip(*(_unpack(b, 4) for b in blobs["data"]))]
        if key[0] < 0:
            found = np.stack(columns, 1)
        elif key[0] >= buckets:
            value, row, rank, start = columns
            later = _held_before(value, rank)
            found = np.stack([row[later], rank[later], start[later], start[later] + MIN_BYTES], 1)
        else:
            row, rank, start, size = columns
            value, owner, shift = _windows(b"".join(map(zstandard.ZstdDecompressor().decompress, blobs["strings"])), size)
            later = _held_before(value, rank[owner])
            found = _spans(row, rank, start, owner[later], shift[later])
        return pd.DataFrame(found, columns=["row", "place_of", "start", "end"])

    return strings_by_bucket(docs, buckets, crowded).groupBy("bucket").applyInPandas(match, "row long, place_of long, start long, end long")


def _cut_out(texts: pd.Series, row: pd.Series, rows_cut: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own, of, start, end in zip(texts, row, rows_cut, starts, ends):
        text, kept, at, removed, spans = text.encode(), [], 0, 0, 0
        mine = np.flatnonzero(np.asarray(of) == own) if of is not None else ()
        if len(mine):
            order = mine[np.argsort(start[mine], kind="stable")]
            start, reach = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            for a, b in zip(start[first].tolist(), reach[np.append(first[1:], len(order)) - 1].tolist()):
                kept.append(text[at:a])
                at, removed, spans = b, removed + b - a, spans + 1
        rows.append((len(text), removed, spans, b"".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` with a struct column ``cut``: n_bytes, n_removed, n_spans, kept (the remaining bytes).

    ``as_text`` turns ``kept`` into text, without characters of which a cut left only a part.
    """
    small_batches(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row, text = F.xxhash64(id_col, text_col), F.coalesce(text_col, F.lit(""))
    without_id = F.lit(UNNUMBERED) + F.pmod(row, F.lit((1 << 20) - 1))
    # the last value never applies, but tells Spark that no rank is null, so that both uses share one shuffle
    rank = F.coalesce(F.col(id_col).cast("long"), without_id, F.lit(UNNUMBERED))
    dealt = docs.withColumn("__rank", rank).repartition(parts, "__rank")
    slim = dealt.select(row.alias("row"), F.col("__rank").alias("place_of"), text.alias("text"))
    found = stored(shared_anchors(slim, 2 * parts), "shared-anchors")
    crowded = frozenset(r["place_of"] % (1 << 64) for r in found.where("anchor < 0").collect())
    anchors_of = found.where("anchor >= 0").groupBy("place_of").agg(F.collect_list("anchor").alias("anchors"))
    spans = repeated_spans(slim.join(anchors_of.hint("shuffle_hash"), "place_of"), 2 * parts, crowded)
    cuts = spans.groupBy(F.col("place_of").alias("__rank")).agg(*[F.collect_list(c).alias(f"__{c}") for c in ("row", "start", "end")])
    def finished(texts: pd.Series, row: pd.Series, rows_cut: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = _cut_out(texts, row, rows_cut, starts, ends)
        return found.assign(kept=[b.decode(errors="ignore") for b in found["kept"]]) if as_text else found

    cut_out = F.pandas_udf(finished, f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    return (dealt.join(cuts.hint("shuffle_hash"), "__rank", "left")
            .withColumn("cut", cut_out(text, row, "__row", "__start", "__end")).drop("__rank", "__row", "__start", "__end"))
