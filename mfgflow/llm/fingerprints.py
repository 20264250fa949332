"""Document fingerprints by winnowing, in Spark SQL functions alone.

A text becomes the hashes of its word n-grams. Of each window of consecutive hashes the least
one is kept (the last, if several are least), with its position. Two texts that share a
passage of ``gram_words + window - 1`` words or more thus keep at least one hash in common,
and its positions tell where the passage is in each. Far fewer hashes are kept than there are
words: about two in each ``window + 1``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
# Thai, Lao, Burmese, Khmer, kana and Han letters: scripts without spaces, where each letter counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _least(marked: Column, window: int) -> Column:
    """The least number of every window, each once."""
    last = F.size(marked) - window
    return F.when(last <= 0, F.array(F.array_min(marked))).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.least(marked[i], marked[i + window - 1], *[marked[i + k] for k in range(1, window - 1)]))))


def fingerprint(text: Column | str, gram_words: int = 5, window: int = 8) -> Column:
    """The fingerprint of a text: ``hashes`` and, in a second array, their ``positions``.

    Words are what ASCII white space separates, in lower case, numbered from 0. A text of
    fewer than ``gram_words`` words has one hash, for all of them; a null text, or one without
    words, has none. A text's arrays take some 200 bytes for each of its words while a task
    works on it.
    """
    text = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    spaced = _given(text, lambda t: F.btrim(
        F.when(F.octet_length(t) == F.char_length(t), t).otherwise(F.regexp_replace(t, UNSPACED, " $0 ")), F.lit(BLANKS)))
    words = _given(spaced, lambda t: F.when(t == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(t, rf"[{BLANKS}]+"), lambda w: F.xxhash64(w))))

    def chosen(words: Column) -> Column:
        last = F.greatest(F.size(words) - gram_words, F.lit(0))

        def gram(i: Column) -> Column:
            return F.xxhash64(*[F.get(words, i + k) for k in range(gram_words)])
        # The hash's upper half, and below it the position, such that the last of equal hashes is least.
        marked = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(F.shiftright(gram(i), 33), 32) - i)
        places = F.when(F.size(words) == 0, F.array().cast("array<int>")).otherwise(
            F.transform(_given(marked, lambda m: _least(m, window)), lambda x: F.pmod(-x, F.lit(1 << 32)).cast("int")))
        return _given(places, lambda p: F.struct(F.transform(p, gram).alias("hashes"), p.alias("positions")))
    return _given(words, chosen)


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct hashes of two fingerprints that both have; 1 if neither has any."""
    both, either = F.size(F.array_intersect(a["hashes"], b["hashes"])), F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, 1.0).otherwise(both / either)


def as_text(print_: Column) -> Column:
    """A fingerprint as text: ``hash:position`` in order, separated by spaces."""
    return F.array_join(F.zip_with(print_["hashes"], print_["positions"],
                                   lambda h, p: F.concat(F.hex(h), F.lit(":"), p.cast("string"))), " ")


def add_fingerprints(docs: DataFrame, text_col: str = "text", gram_words: int = 5, window: int = 8) -> DataFrame:
    """Every row with the ``fingerprint`` of its text, which replaces a column of this name."""
    return docs.withColumn("fingerprint", fingerprint(F.col(f"`{text_col}`"), gram_words, window))
