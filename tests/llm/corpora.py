"""Small invented corpora with the rows that go wrong: nulls, empties, repeats and clashes."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and river stone éclair naïve 数据 market token hour glass winter summer field".split()
# Columns that aren't asked for, named like ones that the operators make on their way.
EXTRA = "grp int, size string, row double, shard int, key string, score string"
EXTRA_ROW = (7, "x", 0.5, 3, None, "high")


def texts(seed: int = 1, rows: int = 60) -> list[tuple[int | None, str | None]]:
    """(id, text) with exact and near copies, shared lines and passages, and odd rows."""
    pick = random.Random(seed)
    sentence = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    notice, passage = "  All rights reserved \t", sentence(30)
    found: list[tuple[int | None, str | None]] = []
    for k in range(rows):
        kind = k % 6
        if kind == 1 and found:
            text = pick.choice(found)[1] or ""
        elif kind == 2 and found:
            words = (pick.choice(found)[1] or "a").split(" ")
            words[pick.randrange(len(words))] = "changed"
            text = " ".join(words)
        else:
            text = "\n".join(sentence(pick.randint(1, 40)) for _ in range(pick.randint(1, 4)))
        if kind == 3:
            text = f"{notice.upper() if k % 2 else notice}\n{text}"
        if kind == 4:
            text = f"{text} {passage} {sentence(3)}"
        found.append((k * 3, text))
    long_text = " ".join(f"w{k}" for k in range(20_000))
    return found + [found[7], found[7], (3, "another text of an id that is taken"), (None, found[8][1]), (None, None),
                    (1000, None), (1001, ""), (1002, " \n\t\n "), (1003, "word"), (1004, long_text), (1005, long_text + " end")]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, *EXTRA_ROW) for i, t in rows], f"doc_id bigint, text string, {EXTRA}")


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
