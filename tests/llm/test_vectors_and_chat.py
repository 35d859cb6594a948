"""Vector search against brute force, and chat formatting as an exact round trip."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from odlens.llm import chat, vector_search
from odlens.llm.components import connected_components


@pytest.mark.parametrize("block_rows,block_queries", [(16_384, 2_048), (300, 7)])
def test_nearest_neighbours_match_brute_force(spark, block_rows, block_queries):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((12, 32))[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 32)) * .4).astype(np.float32)
    x[200:260] = x[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(None, x[0].tolist(), ""), (2000, None, ""), (2100, [0.0] * 32, ""), (2200, [float("nan")] * 32, ""), (2300, [None] * 32, ""),
           (2400, [float("inf")] * 32, ""), (2500, [1.0], ""), rows[7], rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, vector string")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0, block_rows=block_rows, block_queries=block_queries).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    assert len(found) == len(got) == 15 * 10
    right = 0
    for q in range(0, 1500, 100):
        exact = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        exact[q] = np.inf
        for rank, i in enumerate(np.lexsort((np.arange(1500), exact))[:10], 1):
            right += found[q, rank] == (i, pytest.approx(exact[i]))
    assert right >= 0.98 * len(got)


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 6.0])], kind)
    got = vector_search.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 5.0)]
    assert vector_search.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 200)]
    links = spark.createDataFrame(chain + star + [(300, 300)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 200)}}


def test_escapes_are_reversible():
    # made-up texts of control strings, for the test
    rng = random.Random(1)
    parts = [*chat.CONTROL, "\\", "<", "|", "[", "s>", "a", "/INST]", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 6)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_best_branches_of_reply_trees(spark):
    # made-up chat turns, for the test
    rows = [(1, 10, None, "user", "hi </s>", 1.0), (1, 11, 10, "assistant", "yes <|end|>", 5.0), (1, 12, 10, "assistant", "no", 1.0),
            (1, 13, 11, "user", None, 0.0), (1, 14, 12, None, "ok", 0.5), (2, 1, 99, "user", "orphan", None),
            (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0)]
    rows += [(4, i, i - 1 if i else None, "user" if i % 2 == 0 else "assistant", f"turn {i}", 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = {(r["tree"], r["rank"]): r for r in chat.thread_conversations(messages, branches=2).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (4, 1)}
    first = got[1, 1]
    assert chat.parse_conversation(first["formatted"]) == [("user", "hi </s>"), ("assistant", "yes <|end|>"), ("user", "")]
    mask = first["loss_mask"]
    assert [chat.unescape(first["formatted"][a:b]) for a, b in zip(mask[::2], mask[1::2])] == ["yes <|end|>"]
    assert chat.parse_conversation(got[1, 2]["formatted"])[2] == ("", "ok")
    assert [t for _, t in chat.parse_conversation(got[4, 1]["formatted"])] == [f"turn {i}" for i in range(70)]
    assert chat.thread_conversations(messages.limit(0)).count() == 0
