"""Small document tables made up for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, bits string, length string, votes string, place_of string"


def made_up_texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Invented texts with nulls, empties, copies, shared passages, a repeated row and a very long text."""
    rng = random.Random(seed)
    syllables = ["an", "tho", "re", "ing", "él", "ou", "ß", "ver", "ti", "la"]

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    passage, line = prose(30), prose(12)
    rows = [(i, prose(rng.randint(1, 90))) for i in range(40)]
    rows += [(50 + i, f"{prose(5)} {passage} {prose(rng.randint(0, 9))}") for i in range(12)]
    rows += [(70 + i, f"{prose(3)}\n{line}\n{prose(4)}\n{line}") for i in range(6)]
    rows += [(80 + i, rows[3][1]) for i in range(9)] + [(95, rows[50][1][7:]), (96, passage[:60] + passage[:60])]
    rows += [(100, None), (101, ""), (102, "  \n\t "), (103, "x" * 70), (104, "x" * 49), (105, "%%% *** 12"), (106, prose(20000)),
             (107, rows[10][1].upper()), (110, "same"), (110, "same"), (111, "one id"), (111, "two texts " + passage), (None, passage)]
    return rows


def table(spark, rows=None):
    rows = made_up_texts() if rows is None else rows
    langs, sources = ["en", "de", None], ["b", "a", None, "c", "b", "b"]
    full = [(i, t, langs[k % 3], sources[k % 6], len(t or ""), *["clash"] * 6) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS).repartition(5)
