"""Identify the language of texts by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams (1 to 3 bytes of its letters),
weighted by TF-IDF and scaled to length one. Labelled vectors are clustered within
each language, and a text gets the language of the centroid with the highest
cosine. Short texts lie farther from any centroid than long ones, so the distance
beyond which a text is rejected is learned per size class from labelled texts and
random parts of them.

The classifier is fitted on a sample of at most about ``per_language`` labelled
rows for each language, chosen by a hash of their ids. Predictions read whole texts.

Defined cases: null texts and texts without letters are ``und`` with score 0 and
rejected; equal cosines go to the language first in order; with no labelled rows
every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import release_memory, small_batches

UNKNOWN = "und"
FEATURES = 1 << 13
SIZE_CLASSES = 32
ENOUGH = 20
#: ASCII bytes that are not letters become one separator; other bytes belong to letters.
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams over the lower-cased letters; None without any letter."""
    if not text or not (text.isalpha() or any(map(str.isalpha, text))):
        return None
    words = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    a = np.frombuffer(words, np.uint8).astype(np.uint32)
    two = a[:-1] * 257 + a[1:]
    three = two[:-1] * 263 + a[2:]
    mixed = [(x * np.uint32(2654435761) >> np.uint32(19)) for x in (a, two + np.uint32(1 << 20), three + np.uint32(1 << 28))]
    return np.bincount(np.concatenate(mixed), minlength=FEATURES)


def _size_class(total: int) -> int:
    return min(int(total).bit_length(), SIZE_CLASSES - 1)


@dataclass
class LanguageModel:
    """Languages of the centroids, their vectors, IDF weights, and the farthest accepted distance per size class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts).astype(np.float32) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is rejected, for each text."""
        counts = [ngram_counts(t) for t in texts]
        known = [i for i, c in enumerate(counts) if c is not None]
        out = [(UNKNOWN, 0.0, True)] * len(texts)
        if known and self.languages:
            cosine = self.vectors(np.stack([counts[i] for i in known])) @ self.centroids.T
            for i, best, score in zip(known, cosine.argmax(1), cosine.max(1)):
                far = 1 - score > self.limits[_size_class(counts[i].sum())]
                out[i] = (self.languages[best], float(min(max(score, 0.0), 1.0)), bool(far))
        return out


def cluster(vectors: np.ndarray, k: int, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Spherical k-means: up to ``k`` unit centroids."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in range(len(centres)) if (nearest == c).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def labelled_sample(docs: DataFrame, per_language: int, id_col: str, lang_col: str) -> DataFrame:
    """About ``per_language`` rows of every language, or all if there are fewer, by a hash of the id.

    The table that is broadcast has one row per language.
    """
    totals = docs.groupBy(lang_col).count().select(F.col(lang_col).alias("__lang"), F.col("count").alias("__rows"))
    share = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("sample")), 11) / float(1 << 53)
    return docs.join(F.broadcast(totals), docs[lang_col] == F.col("__lang")).where(share * F.col("__rows") < per_language)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 500, centroids: int = 4, slack: float = 0.5) -> LanguageModel:
    """Fit on rows with a language and letters.

    ``slack``: how far past the farthest labelled text of a size, as a share of the
    way to distance 1, a text may still lie.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (c := ngram_counts(t)) is None else np.stack([i := np.flatnonzero(c), c[i]]).ravel().astype(np.int32)
                          for t in texts])

    sample = labelled_sample(docs.where(F.col(lang_col).isNotNull()), per_language, id_col, lang_col)
    rows = sample.select(F.col(lang_col).alias("lang"), features(text_col).alias("f")).collect()
    rows = [r for r in rows if r["f"] is not None]  # here, as a filter would run the function twice
    rows.sort(key=lambda r: (r["lang"], r["f"]))
    present = sum((np.bincount(r["f"][:len(r["f"]) // 2], minlength=FEATURES) for r in rows), np.zeros(FEATURES, np.int64))
    idf = np.log((1 + len(rows)) / (1 + present)).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, FEATURES), np.float32), idf, np.ones(SIZE_CLASSES))
    samples = [(lang, [r["f"] for r in own]) for lang, own in groupby(rows, lambda r: r["lang"])]
    for lang, own in samples:
        found = cluster(model.vectors(_dense(own)), centroids)
        model.languages += [lang] * len(found)
        model.centroids = np.concatenate([model.centroids, found])
    if samples:
        measured = [distances_by_size(model, _dense(own)) for _, own in samples]
        farthest = farthest_by_size(np.max([m[0] for m in measured], 0), np.sum([m[1] for m in measured], 0))
        model.limits = farthest + slack * (1 - farthest)
    return model


def _dense(features: list[list[int]]) -> np.ndarray:
    """One row of counts for each text, given as its n-grams followed by their counts."""
    counts = np.zeros((len(features), FEATURES), np.int32)
    for row, f in zip(counts, features):
        row[f[:len(f) // 2]] = f[len(f) // 2:]
    return counts


def distances_by_size(model: LanguageModel, counts: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """For each size class, the largest distance to the nearest centroid and how many texts were measured.

    Short texts are rare among labelled ones, so every text is also measured with a random
    half of its n-grams, half of those, and so on.
    """
    rng, farthest, texts = np.random.default_rng(seed), np.zeros(SIZE_CLASSES), np.zeros(SIZE_CLASSES, int)
    while len(counts):
        sizes = [_size_class(n) for n in counts.sum(1)]
        np.maximum.at(farthest, sizes, 1 - (model.vectors(counts) @ model.centroids.T).max(1).astype(float))
        texts += np.bincount(sizes, minlength=SIZE_CLASSES)
        there = np.nonzero(counts)
        counts[there] = rng.binomial(counts[there], 0.5)
        counts = counts[counts.any(1)]
    return farthest, texts


def farthest_by_size(farthest: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The distances that texts of each size reach, from classes with at least ``ENOUGH`` measured texts.

    A class with fewer takes the distance of the next shorter one that has enough; where there
    is none, every distance is possible. Longer texts never reach farther than shorter ones.
    """
    reached, last = np.ones(SIZE_CLASSES), 1.0
    for size in range(SIZE_CLASSES):
        last = farthest[size] if texts[size] >= ENOUGH else last
        reached[size] = last
    return np.maximum.accumulate(reached[::-1])[::-1].clip(0, 1)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score (cosine) and rejected for a text column."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [p for at in range(0, len(texts), 256) for p in model.predict(texts.iloc[at:at + 256].tolist())]
        release_memory()
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return predict(text)
