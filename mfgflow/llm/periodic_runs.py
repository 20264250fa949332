"""Periodic run detection: stretches of a text in which the same words come again and again.

A run is a stretch of words that equals itself moved by its period, at least twice as long
as that period and not extendable. Boilerplate loops, broken crawls and degenerate model
output look like that, at periods from one word to thousands.

Runs with long periods are found by string synchronising sets. For every scale (a power of
two) a hash picks about one position in each stretch of that many words, by the words that
follow alone, so both copies of a repeated part pick the same positions. Two picked
positions with equal contexts propose their distance as a period, and only proposals are
extended word by word. Stretches with a period far below the scale have no picks. They are
already known: runs of up to seven words' period by comparing the text with itself, others
from smaller scales. They also propose periods of their own where two of them meet.

All documents of a batch are searched as one sequence, cut by words that occur once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
#: Periods up to this are found by comparing the sequence with itself.
SHORT_PERIOD = 7
#: Extensions compare blocks of up to 2 ** LEVELS words at once.
LEVELS = 12
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two hashes, in this order."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ h >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


class Blocks:
    """Hashes of all blocks of 1, 2, 4, ... words, and how far two places agree.

    Equal blocks have equal hashes. Unequal ones are taken for equal once in 2 ** 64 times.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [_mixed(words.astype(np.uint64), np.uint64(1))]
        while len(self.levels) <= LEVELS and 2 ** len(self.levels) <= len(words):
            half, size = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(_mixed(half[:-size], half[size:]))

    def of(self, size: int) -> np.ndarray:
        """Hashes of the blocks of ``size`` words, a power of two."""
        level = size.bit_length() - 1
        if level < len(self.levels):
            return self.levels[level]
        half = self.of(size // 2)
        return _mixed(half[:-(size // 2)], half[size // 2:])

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on (``back``: before them), where a < b."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, hashes = 2 ** level, self.levels[level]
            todo = np.arange(len(a))
            while len(todo):
                x, y = ((a[todo] - found[todo] - size, b[todo] - found[todo] - size) if back
                        else (a[todo] + found[todo], b[todo] + found[todo]))
                inside = (x >= 0) & (y < len(hashes))
                todo, x, y = todo[inside], x[inside], y[inside]
                todo = todo[hashes[x] == hashes[y]]
                found[todo] += size
                if level < len(self.levels) - 1:
                    break  # below the largest blocks, each size fits once at most
        return found

    def runs_at(self, place: np.ndarray, period: np.ndarray) -> Runs:
        """The runs of these periods around these places, where there are any."""
        start = place - self.agree(place, place + period, back=True)
        end = place + period + self.agree(place, place + period)
        is_run = end - start >= 2 * period
        return start[is_run], end[is_run], period[is_run]


def _primitive(found: list[Runs]) -> Runs:
    """Each stretch once, with its smallest period."""
    start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[first], end[first], period[first]


def _short_runs(words: np.ndarray) -> Runs:
    found = []
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.flatnonzero(words[:-period] == words[period:])
        breaks = np.flatnonzero(np.diff(same) != 1)
        start = same[np.append(0, breaks + 1)] if len(same) else same
        end = same[np.append(breaks, len(same) - 1)] + 1 + period if len(same) else same
        is_run = end - start >= 2 * period
        found.append((start[is_run], end[is_run], np.full(int(is_run.sum()), period)))
    return _primitive(found)


def _inside(runs: Runs, scale: int, places: int) -> np.ndarray:
    """Whether the block of ``scale`` words at each place has a period of a third of it or less."""
    start, end, period = runs
    low = (3 * period <= scale) & (end - start >= scale)
    change = np.bincount(start[low], minlength=places + 1)[:places + 1] - np.bincount(
        end[low] - scale + 1, minlength=places + 1)[:places + 1]
    return np.cumsum(change)[:places] > 0


def _picked(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set: places whose own block, or the one after it, has the least hash around."""
    last = np.uint64(2**64 - 1)
    hashes = np.where(periodic, last, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((hashes[:len(least)] == least) | (hashes[scale:scale + len(least)] == least)) & (least != last))


def _equal_contexts(place: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, 4 to 8 times the scale, of picks with equal contexts."""
    order = np.argsort(context, kind="stable")
    place, context = place[order], context[order]
    places, periods, step = [], [], 1
    # Equal contexts that are not periodic are over a third of the scale apart, so few are this near.
    near = np.arange(len(place))
    while len(near := near[near + step < len(place)]):
        distance = place[near + step] - place[near]
        near, distance = (x[(context[near + step] == context[near]) & (distance < 8 * scale)] for x in (near, distance))
        places.append(place[near[distance >= 4 * scale]])
        periods.append(distance[distance >= 4 * scale])
        step += 1
    return np.concatenate(places or [place[:0]]), np.concatenate(periods or [place[:0]])


def _meeting_runs(blocks: Blocks, runs: Runs, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, 4 to 8 times the scale, proposed by runs of one short period that meet."""
    start, end, period = (x[(3 * runs[2] <= scale) & (runs[1] - runs[0] >= 4 * scale)] for x in runs)
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    meet = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]) & (start[1:] > start[:-1]))
    # Where the second run's first words stand in the first run gives the periods, up to multiples.
    pair = np.repeat(meet, period[meet])
    shift = period[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(period[meet]) - period[meet], period[meet])
    fits = blocks.agree(start[pair + 1] - shift, start[pair + 1]) >= period[pair]
    pair, shift = pair[fits], shift[fits]
    steps = np.arange(8 * scale // max(1, int(period.min(initial=8 * scale))) + 1)
    proposed = shift[:, None] + steps * period[pair][:, None]
    row, column = np.nonzero((proposed >= 4 * scale) & (proposed < 8 * scale))
    proposed = proposed[row, column]
    return np.maximum(start[pair[row]], start[pair[row] + 1] - proposed), proposed


def find_runs(words: np.ndarray, sizes: np.ndarray) -> Runs:
    """All runs of documents whose numbered words stand one after the other.

    ``sizes`` has each document's number of words. Returns starts, ends and smallest periods
    of the stretches that have at least two periods, by start.
    """
    after = np.cumsum(sizes)
    cuts = np.arange(len(sizes) + 1) + int(words.max(initial=0)) + 1
    sequence = np.insert(words, np.append(0, after), cuts)
    blocks, runs = Blocks(sequence), _short_runs(sequence)
    # Each document with the cut behind it; the first cut stands alone.
    document = np.repeat(np.arange(-1, len(sizes)), np.append(1, sizes + 1))
    scale = 2
    while 8 * scale <= sizes.max(initial=0):
        room = np.flatnonzero(np.append(0, sizes)[document + 1] >= 8 * scale)
        hashes = blocks.of(scale)
        room = room[room < len(hashes)]
        chosen = room[_picked(hashes[room], _inside(runs, scale, len(hashes))[room], scale)]
        contexts = blocks.of(2 * scale)
        chosen = chosen[chosen < len(contexts)]
        proposals = _equal_contexts(chosen, contexts[chosen], scale)
        runs = _primitive([runs, blocks.runs_at(*proposals)])
        runs = _primitive([runs, blocks.runs_at(*_meeting_runs(blocks, runs, scale))])
        scale *= 2
    start, end, period = runs
    cuts_before = document[start] + 1
    return start - cuts_before, end - cuts_before, period


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and how many each text has."""
    parts = pc.split_pattern_regex(texts.fill_null(""), BLANKS)
    words, row = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(row[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _search(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """Runs and collapsed text of each of these texts."""
    words, sizes = _words(texts)
    first = np.append(0, np.cumsum(sizes))
    start, end, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
    long_enough = end - start >= min_words
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    document = np.searchsorted(first, start, "right") - 1
    order = np.lexsort((period, start))
    spans = pa.StructArray.from_arrays([pa.array(x[order]) for x in (start - first[document], end - start, period)],
                                       ["start", "length", "period"])
    bounds = np.append(0, np.cumsum(np.bincount(document, minlength=len(sizes))))
    repeated = np.cumsum(np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1))
    kept = repeated[:-1] == 0
    kept_bounds = np.append(0, np.cumsum(kept))[first]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), collapsed]


def _searcher(min_words: int, chunk_bytes: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
            chunk = np.cumsum(sizes) // chunk_bytes
            starts = np.flatnonzero(np.append(True, np.diff(chunk) != 0)) if len(chunk) else []
            for start, end in zip(starts, [*starts[1:], len(chunk)]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["rest"], *_search(part["text"], min_words)],
                                                 ["rest", "runs", "collapsed"])
    return search


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12,
                  chunk_bytes: int = 2 << 20) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    Words are what ASCII white space separates. ``runs`` lists the start (counted in words
    from 0), length and smallest period of each run of at least two periods and ``min_words``
    words, by start, then period. ``collapsed`` has the words that no run holds after its first
    period, joined by one space. Both replace columns of these names; all other columns and
    all rows stay, repeated ones too. A null text, or one without words, has no runs and
    collapses to an empty text.

    Each row is searched alone, whole, and without a shuffle. A task holds the words of
    ``chunk_bytes`` of text, or of the longest text, with some hundred bytes for each.
    """
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"), F.col(f"`{text_col}`").alias("text"))
    rest = packed.schema["rest"].dataType.simpleString()
    found = packed.mapInArrow(_searcher(min_words, chunk_bytes), f"rest {rest}, "
                              "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.select(*[F.col(f"rest.`{c}`") for c in others], "runs", "collapsed")
