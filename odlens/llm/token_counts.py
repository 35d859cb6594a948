"""Count unigram tokens per document with one forward pass per shared prefix.

A unigram tokenizer splits a word into the vocabulary pieces with the highest
total score. The best split of a prefix does not depend on what follows, so the
distinct words of a batch go into a trie and each trie node is scored once; a
word's token count is read at its last node. Sorted words visit the trie in
depth-first order, which needs only the path to the current word in memory.

Defined cases: null and empty texts have no tokens; a character that no piece
covers counts as one unknown token per UTF-8 byte; repeated rows count alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import small_batches
from odlens.llm.words import words_of

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 500_000


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary's pieces.

    The file orders pieces by how early they were merged, which follows their
    frequency; by Zipf's law the r-th piece gets a probability in proportion to 1/r.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens of the best split of each word; ties go to the split with fewer tokens."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    best, tokens, before, counts = [0.0], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, least = best[end - 1] + unknown * size, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] + 1 < least:
                        top, least = score, tokens[start] + 1
            best.append(top)
            tokens.append(least)
        counts[word], before = tokens[-1], word
    return counts


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of every whole text: (doc_id, n_words, n_tokens).

    ``vocabulary`` is the path of a SentencePiece model file on every machine.
    Each task keeps the counts of words it has seen and starts anew beyond
    ``KEPT_WORDS`` of them, which bounds its memory and changes no result.
    """
    small_batches(docs.sparkSession)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, known = piece_scores(vocabulary), {}
        for batch in batches:
            words, tokens = [], []
            for at in range(0, len(batch), 500):
                texts = [words_of(t) for t in batch.iloc[at:at + 500]]
                new = set().union(*texts) - known.keys()
                if len(known) + len(new) > KEPT_WORDS:
                    known, new = {}, set().union(*texts)
                counted = count_tokens((WORD_START + w.decode() for w in new), scores)
                known.update((w, counted[WORD_START + w.decode()]) for w in new)
                words += map(len, texts)
                tokens += (sum(map(known.__getitem__, t)) for t in texts)
            yield pd.DataFrame({"n_words": words, "n_tokens": tokens})

    counted = F.pandas_udf(count, "n_words long, n_tokens long")
    return docs.select(F.col(id_col).alias("doc_id"), counted(text_col).alias("c")).select("doc_id", "c.*")
