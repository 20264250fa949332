"""Suffix-array dedup: remove long passages that an earlier document has already.

A passage repeats if its window of a fixed number of bytes does. Windows, the prefixes of
all suffixes, are ordered by a radix sort that goes no deeper than the window: equal
groups at the end are exactly the repeated windows. Each pass orders by one digit, the
most significant first, and drops the groups that lie within one document:

1. by the window's anchor, the 20 bytes in it with the least hash. Neighbouring windows
   mostly share their anchor, so a whole run of them is one record;
2. by the content of the run. Documents that repeat a run of an earlier one are settled;
3. by the windows themselves, only for runs that share their anchor with other runs, as
   at the ends of a repeated passage.

Records travel to the shards of their anchors in long arrays. Only what repeats comes back
to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.arrays import deal_lists, flat_lists
from mfgflow.llm.storage import corpus, group_count, group_of, save

GRAM = 20
_FACTORS = np.random.default_rng(5).integers(1 << 62, (1 << 64) - 1, 40, np.uint64) | np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)  # the bits of a key that hold a place in the text
_PIECE = 1 << 23  # windows looked at together; places must fit


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _FACTORS[-1]
    return x ^ x >> np.uint64(29)


class Runs:
    """The windows of a text as runs that share their anchor.

    ``anchors`` and ``runs`` are hashes of each run's anchor and of all its bytes;
    ``first`` and ``last`` are the places at which its first and last window start.
    """

    def __init__(self, text: bytes, window: int) -> None:
        self.window, size = window, len(text)
        self.anchors = self.runs = np.zeros(0, np.uint64)
        self.first = self.last = np.zeros(0, np.int64)
        if size < window:
            return
        # The eight bytes from each place on, as one number.
        self.words = np.array(np.ndarray((size - 7,), "<u8", text, 0, (1,)))
        pieces = [self._piece(a, min(a + _PIECE, size - window + 1)) for a in range(0, size - window + 1, _PIECE)]
        self.anchors, self.first, self.last = map(np.concatenate, zip(*pieces))
        self.runs = _mix(self.windows(self.first) * _FACTORS[-2] + self.windows(self.last) * _FACTORS[-3]
                         + (self.last - self.first).astype(np.uint64))

    def _piece(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = self.window - GRAM + 1
        words = self.words[start:end + self.window - 8]
        grams = len(words) - GRAM + 8
        hashes = _mix(words[:grams] * _FACTORS[0] + words[8:8 + grams] * _FACTORS[1]
                      + words[GRAM - 8:GRAM - 8 + grams] * _FACTORS[2])
        least = hashes & ~_PLACE | np.arange(grams, dtype=np.uint64)
        done = 1
        while done < width:
            step = min(done, width - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        places = (least & _PLACE).astype(np.int64)
        cuts = np.flatnonzero(places[1:] != places[:-1]) + 1
        first = np.concatenate([[0], cuts])
        return hashes[places[first]], start + first, start + np.append(cuts, len(places)) - 1

    def windows(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the windows that start at the places."""
        total = np.zeros(len(places), np.uint64)
        for k, at in enumerate([*range(0, self.window - 8, 8), self.window - 8]):
            total += self.words[places + at] * _FACTORS[3 + k]
        return _mix(total)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _runs_by_anchor(window: int, shards: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Runs(text.as_py() or b"", window) for text in batch.column(2)]
            doc = np.repeat(np.arange(len(found)), [len(r.runs) for r in found])
            anchors = np.concatenate([np.zeros(0, np.uint64), *(r.anchors for r in found)])
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            # A shard gets the ids of the documents it has records of, and those name them by their place.
            pairs, place = np.unique(shard * max(1, len(found)) + doc, return_inverse=True)
            of_shard, doc = np.divmod(pairs, max(1, len(found)))
            rows = deal_lists(
                "shard", shard.astype(np.int32), anchors=(anchors >> np.uint64(32)).astype(np.uint32).view(np.int32),
                runs=_signed(np.concatenate([np.zeros(0, np.uint64), *(r.runs for r in found)])),
                doc=(place - np.searchsorted(of_shard, shard)).astype(np.int32))
            ids, groups = (batch.column(c).to_numpy(zero_copy_only=False)[doc] for c in (1, 0))
            names = deal_lists("shard", of_shard.astype(np.int32), ids=ids, grps=groups)
            yield from rows.append_column("ids", names["ids"]).append_column("grps", names["grps"]).to_batches()
    return scan


def _first_of(order_keys: tuple[np.ndarray, ...], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order that groups equal keys; for each record in it the number of its group, and
    for each group its smallest and largest document."""
    order = np.lexsort(order_keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in order_keys], axis=0)
    starts = np.flatnonzero(new)
    return order, np.cumsum(new) - 1, np.minimum.reduceat(docs[order], starts), np.maximum.reduceat(docs[order], starts)


def _answer(grps: np.ndarray, hashes: np.ndarray, first: np.ndarray, open_: np.ndarray) -> pa.Table:
    """Answers for groups of documents, each hash once a group."""
    order = np.lexsort((hashes, grps))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (grps[order][1:] != grps[order][:-1])
    keep = order[new]
    return deal_lists("grp", grps[keep], hashes=hashes[keep], first=first[keep], open=open_[keep])


def _sort_runs(shard: pa.Table) -> pa.Table:
    anchors, row = flat_lists(shard["anchors"])
    runs, doc = flat_lists(shard["runs"])[0], flat_lists(shard["doc"])[0]
    sizes = np.diff(shard["ids"].combine_chunks().offsets.to_numpy())
    at = (np.cumsum(sizes) - sizes)[row] + doc
    docs, grps = flat_lists(shard["ids"])[0][at], flat_lists(shard["grps"])[0][at]
    if not len(docs):
        return _answer(grps, runs, docs, np.zeros(0, bool))
    order, group, least, most = _first_of((anchors,), docs)
    left = order[(least < most)[group]]
    if not len(left):
        return _answer(grps[left], runs[left], docs[left], np.zeros(0, bool))
    anchors, runs, docs, grps = anchors[left], runs[left], docs[left], grps[left]
    order, group, least, _ = _first_of((runs, anchors), docs)
    anchors, runs, docs, grps = anchors[order], runs[order], docs[order], grps[order]
    # Anchors with several runs: windows of one run may also be in another.
    of_run = anchors[np.flatnonzero(np.diff(group, prepend=-1))]
    several = np.zeros(len(of_run), bool)
    several[1:] |= of_run[1:] == of_run[:-1]
    several[:-1] |= of_run[1:] == of_run[:-1]
    first, open_ = least[group], several[group]
    tell = (docs > first) | open_
    return _answer(grps[tell], runs[tell], first[tell], open_[tell])


class _Answers:
    """Looks up what the shards said about a group's hashes."""

    def __init__(self, table: pa.Table) -> None:
        hashes = flat_lists(table["hashes"])[0]
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], 0)
        self.first = np.append(flat_lists(table["first"])[0][order], np.iinfo(np.int64).max)
        self.open = np.append(flat_lists(table["open"])[0][order], False).astype(bool)

    def __call__(self, hashes: np.ndarray, doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of a document's hashes an earlier one has, and which are still open."""
        at = np.searchsorted(self.hashes[:-1], _signed(hashes))
        known = self.hashes[at] == _signed(hashes)
        return known & (self.first[at] < doc), known & (self.first[at] == doc) & self.open[at]


def _open_places(runs: Runs, open_: np.ndarray) -> np.ndarray:
    """Places of all windows of the open runs."""
    sizes = (runs.last - runs.first + 1)[open_]
    return np.repeat(runs.first[open_] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _open_windows(window: int, shards: int):
    def scan(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known = _Answers(answers)
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for doc, text in zip(docs["id"], docs["text"]) if len(known.hashes) > 1 else ():
            runs = Runs(text.as_py() or b"", window)
            if doc.is_valid and len(runs.runs):
                found = np.unique(runs.windows(_open_places(runs, known(runs.runs, doc.as_py())[1])))
                hashes.append(found)
                ids.append(np.full(len(found), doc.as_py()))
        hashes, ids = np.concatenate(hashes), np.concatenate(ids)
        rows = deal_lists("shard", (hashes % np.uint64(shards)).astype(np.int32), hashes=_signed(hashes), docs=ids)
        grp = docs["grp"][0].as_py() if len(docs) else 0
        return rows.append_column("grp", pa.array(np.full(len(rows), grp), pa.int32()))
    return scan


def _sort_windows(shard: pa.Table) -> pa.Table:
    hashes, row = flat_lists(shard["hashes"])
    docs, grps = flat_lists(shard["docs"])[0], shard["grp"].combine_chunks().to_numpy()[row]
    order, group, least, _ = _first_of((hashes,), docs)
    tell = docs[order] > least[group]
    return _answer(grps[order][tell], hashes[order][tell], least[group][tell], np.zeros(tell.sum(), bool))


def _cut(window: int):
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        whole, single = (_Answers(answers.filter(pa.compute.equal(answers["digit"], d))) for d in (2, 3))
        kept, removed, spans = [], [], []
        for doc, text in zip(docs["id"], docs["text"]):
            text = text.as_py() or b""
            change = np.zeros(len(text) + 1, np.int32)
            if doc.is_valid and len(text) >= window and len(whole.hashes) > 1:
                runs = Runs(text, window)
                repeated, open_ = whole(runs.runs, doc.as_py())
                places = _open_places(runs, open_)
                places = places[single(runs.windows(places), doc.as_py())[0]]
                np.add.at(change, np.concatenate([runs.first[repeated], places]), 1)
                np.add.at(change, np.concatenate([runs.last[repeated], places]) + window, -1)
            covered = np.cumsum(change)[:-1] > 0
            removed.append(int(covered.sum()))
            spans.append(int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum()))
            kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes() if removed[-1] else text)
        return pa.table({"id": docs["id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(
            [len(t.as_py() or b"") for t in docs["text"]], pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64())})
    return cut


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                          group_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: its id, ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are bytes in UTF-8. Every byte is removed that lies in a string of ``window``
    bytes (28 to 250) which also starts in a document with a smaller id; ``kept`` are the
    other bytes, joined, and spans the unbroken stretches removed. Strings are judged on
    the input, so a removed passage still counts for later documents. Null and empty texts
    have no bytes. Rows that share an id are no earlier than each other; rows without an id
    keep all bytes and are nobody's earlier document. Ids are long integers; other columns
    are left out.
    """
    groups = group_count(docs, text_col, group_bytes)
    rows = docs.select(group_of(F.col(id_col).cast("long"), groups).alias("grp"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    answer = "grp int, hashes array<bigint>, first array<bigint>, open array<boolean>"
    runs = save(rows.where("id IS NOT NULL").mapInArrow(
        _runs_by_anchor(window, groups),
        "shard int, anchors array<int>, runs array<bigint>, doc array<int>, ids array<bigint>, grps array<int>")
        .groupBy("shard").applyInArrow(_sort_runs, answer))
    windows = save(rows.groupBy("grp").cogroup(runs.groupBy("grp")).applyInArrow(
        _open_windows(window, groups), "shard int, hashes array<bigint>, docs array<bigint>, grp int")
        .groupBy("shard").applyInArrow(_sort_windows, answer))
    answers = runs.withColumn("digit", F.lit(2)).union(windows.withColumn("digit", F.lit(3)))
    return rows.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(
        _cut(window), "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("id", id_col)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and passages removed per document of the corpus, and a digest of the rest."""
    return remove_repeated_spans(corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
