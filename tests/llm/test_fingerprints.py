"""Winnowed fingerprints: the promise on shared passages, and the rule of the least hash."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mfgflow.llm.fingerprints import add_fingerprints, as_text, fingerprint, likeness
from tests.llm.corpora import WORDS, documents, texts

GRAM, WINDOW = 3, 4


def _prints(spark, rows: list[str | None], **sizes) -> list:
    table = spark.createDataFrame(list(enumerate(rows)), "k int, text string")
    return [r.print for r in table.select("k", fingerprint("text", **sizes).alias("print")).orderBy("k").collect()]


def test_keeps_the_last_least_hash_of_every_window(spark):
    pick = random.Random(1)
    rows = [" ".join(pick.choice("abc") for _ in range(n)) for n in range(1, 60)]
    # With one hash a window, every hash is kept.
    everything = _prints(spark, rows, gram_words=GRAM, window=1)
    grams: dict[str, int] = {}
    for text, print_ in zip(rows, everything):
        words = text.split(" ")
        places = max(1, len(words) - GRAM + 1)
        assert set(print_.positions) == set(range(places))
        for place, value in zip(print_.positions, print_.hashes):
            assert grams.setdefault(" ".join(words[place:place + GRAM]), value) == value
    for text, print_ in zip(rows, _prints(spark, rows, gram_words=GRAM, window=WINDOW)):
        words = text.split(" ")
        values = [grams[" ".join(words[k:k + GRAM])] for k in range(max(1, len(words) - GRAM + 1))]
        windows = [range(k, min(k + WINDOW, len(values))) for k in range(max(1, len(values) - WINDOW + 1))]
        chosen = {min(w, key=lambda k: (values[k], -k)) for w in windows}
        assert dict(zip(print_.positions, print_.hashes)) == {k: values[k] for k in chosen}


def test_shared_passages_share_a_hash(spark):
    pick = random.Random(2)
    noise = lambda: " ".join(f"{pick.choice(WORDS)}{pick.randrange(10**6)}" for _ in range(pick.randint(0, 30)))
    rows = []
    for _ in range(60):
        passage = " ".join(pick.choice(WORDS) for _ in range(5 + 8 - 1))
        rows += [f"{noise()} {passage}\n{noise()}", f"{noise()}\t{passage.upper()} {noise()}"]
    prints = _prints(spark, rows)
    assert all(set(a.hashes) & set(b.hashes) for a, b in zip(prints[::2], prints[1::2]))


def test_odd_texts(spark):
    rows = documents(spark, texts())
    found = add_fingerprints(rows.withColumn("fingerprint", F.lit(1)))
    assert found.columns == [*rows.columns, "fingerprint"]
    got = found.select("text", as_text(F.col("fingerprint")).alias("print"), F.size("fingerprint.hashes").alias("n")).collect()
    assert len(got) == rows.count()
    by_text = {}
    for r in got:
        assert by_text.setdefault(r.text, r.print) == r.print
        assert (r.n == 0) == (not (r.text or "").strip())
    assert add_fingerprints(rows.limit(0)).collect() == []


def test_scripts_without_spaces(spark):
    story = "数据市场的价格每天都会变化而且没有人能够预测明天的情况"
    a, b = _prints(spark, [story, "今天的新闻" + story + "结束"])
    assert len(set(a.hashes) & set(b.hashes)) >= 3


@pytest.mark.parametrize("a,b,expected", [("", None, 1.0), ("one two", "", 0.0), ("One  two", "one two", 1.0)])
def test_likeness(spark, a, b, expected):
    pair = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] == expected
