"""Document quality by weak supervision over simple text rules.

Each rule looks at one statistic of a text and votes good, bad, or abstains. Strict
and loose rules look at the same faults and may disagree. No rule decides alone: expectation-maximisation over all documents' votes
estimates how each rule votes on good and on bad documents, and a document is
kept when its posterior probability of being good is at least one half.

Documents with the same votes share a posterior, so the model is fitted on the
counts of vote patterns (at most 3 to the number of rules), not on documents.

Defined cases: a null or empty text has no words, fails the length rule and is
not kept; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches, stored
from odlens.llm.words import words_of

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_ends long, n_capitals long"
WINDOW = 3


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:n] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + n] |= repeated
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The statistics that the rules use, in the order of ``STATS``."""
    if not text:
        return (0,) * 7
    words = words_of(text)
    seen: set[str] = set()
    duplicates = 0
    for line in text.split("\n"):
        if line in seen:
            duplicates += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), duplicates,
            repeated_words(words), sum(map(text.count, ".!?")), sum(map(text.count, ascii_uppercase)))


def stats_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=[c.split()[0] for c in STATS.split(", ")])


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Votes of the rules over the columns of ``STATS``."""
    words = F.greatest("n_words", F.lit(1))
    length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    repeats, lines = F.col("n_repeat_words") / words, F.col("n_dup_lines")
    chars = F.greatest("word_chars", F.lit(1))
    ends, share, capitals = F.col("n_ends") / words, F.col("n_symbols") / chars, F.col("n_capitals") / chars
    return {
        "word_length": _vote(length, (length >= 3) & (length <= 10), (length < 2.5) | (length > 14)),
        "symbols": _vote(symbols, symbols <= 0.02, symbols >= 0.1),
        "symbol_share": _vote(share, share <= 0.005, share >= 0.03),
        "repeats": _vote(repeats, repeats <= 0.1, repeats >= 0.3),
        "lines": _vote(lines, lines == 0, lines * 20 >= words),
        "sentences": _vote(ends, (ends >= 0.01) & (ends <= 0.3), (ends < 0.004) | (ends > 0.6)),
        "capitals": _vote(capitals, capitals <= 0.05, capitals >= 0.2),
        "usual_word_length": _vote(length, (length >= 4) & (length <= 6.5), (length < 4) | (length > 7)),
        "usual_sentences": _vote(ends, (ends >= 0.04) & (ends <= 0.16), (ends < 0.04) | (ends > 0.25)),
        "any_repeated_line": _vote(lines, lines == 0, lines > 0),
    }


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good for each vote pattern.

    ``votes`` (patterns x rules) holds -1, 0 and 1; ``counts`` says how many
    documents show each pattern. Two classes; given the class, rules vote
    independently. A bad document has some fault, seldom all of them, so the fit starts
    with every document bad that two rules call bad. An abstention says nothing, and
    every rule keeps voting good more often on good documents than on bad ones.
    """
    counts = counts.astype(float)
    good = np.where((votes < 0).sum(1) >= 2, 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        said = np.stack([(votes == v) for v in (-1, 0, 1)]).astype(float)
        rate = (np.einsum("cp,vpr->cvr", weight, said) + 0.5) / (weight.sum(1)[:, None, None] + 1.5)
        odds = np.log(rate[1] / rate[0])
        odds[0], odds[1], odds[2] = np.minimum(odds[0], 0), 0, np.maximum(odds[2], 0)
        logit = np.log(prior[1] / prior[0]) + np.einsum("vpr,vr->p", said, odds)
        new = 1 / (1 + np.exp(-logit.clip(-50, 50)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = 0.5) -> DataFrame:
    """Statistics, base check, posterior and verdict of every document."""
    small_batches(docs.sparkSession)
    spark = docs.sparkSession
    rules = rule_votes()
    stats = docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(stats_of, STATS)(text_col).alias("s")).select("doc_id", "s.*")
    voted = stored(stats.withColumn("votes", F.array(*[v.cast("int") for v in rules.values()])), "quality-votes")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([r["votes"] for r in patterns], int).reshape(len(patterns), len(rules))
    good = fit_label_model(votes, np.array([r["count"] for r in patterns]))
    posterior = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(patterns, good)],
                                      "votes array<int>, p_good double")
    return (voted.join(F.broadcast(posterior), "votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))
