"""Line dedup: drop lines that many documents share, such as notices and menus.

Documents are dealt into groups of a few megabytes. Each group sends every distinct line
key once, with the number of its documents that hold it, to the shard that owns the key;
a line on a third of all pages thus costs one entry per group, not one per page. A shard
indexes its distinct keys with a minimal perfect hash, keeps one small fingerprint and
one count per key in plain arrays, and answers the groups by probing these arrays. The
groups then drop the lines; no line text is ever joined or shuffled on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.arrays import deal_lists, flat_lists
from mfgflow.llm.storage import corpus, group_count, group_of, save


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1 without storing them.

    Keys that are alone in their slot of a table settle there; the rest go on to the next,
    smaller table. A key's number is the count of settled slots before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            self.levels.append((alone, settled + np.cumsum(alone) - 1))
            settled += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 2**64 - 1)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; any key that was not indexed may get any number, or 0."""
        numbers, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            hit = alone[slots]
            numbers[left[hit]] = rank[slots[hit]]
            left = left[~hit]
        return numbers


def _line_keys(text: bytes | None) -> list[int]:
    """A 64-bit key per line: ends stripped, A-Z lower-cased; 0 for a blank line."""
    return [xxhash.xxh64_intdigest(key) or 1 if (key := line.strip().lower()) else 0
            for line in (text or b"").split(b"\n")]


def _batches_to_keys(batches):
    for batch in batches:
        keys = [np.unique(np.array(_line_keys(text.as_py()), np.uint64)).view(np.int64)
                for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))],
            ["grp", "doc", "lines"])


def _count_in_group(shards: int):
    def count(group: pa.Table) -> pa.Table:
        lines, row = flat_lists(group["lines"])
        # A document that was loaded twice counts once.
        doc = group["doc"].combine_chunks().fill_null(0).to_numpy()[row]
        pairs = np.unique(np.column_stack([lines, doc])[lines != 0], axis=0)
        lines, docs = np.unique(pairs[:, 0], return_counts=True)
        shard = (lines.view(np.uint64) % np.uint64(shards)).astype(np.int32)
        dealt = deal_lists("shard", shard, lines=lines, docs=docs)
        group_column = pa.array(np.full(len(dealt), group["grp"][0].as_py()), pa.int32())
        return dealt.add_column(1, "grp", group_column)
    return count


def _answer_groups(min_docs: int):
    def answer(shard: pa.Table) -> pa.Table:
        lines, row = flat_lists(shard["lines"])
        lines, docs = lines.view(np.uint64), flat_lists(shard["docs"])[0]
        distinct = np.unique(lines)
        index = PerfectHash(distinct)
        prints = np.zeros(len(distinct), np.uint8)
        prints[index(distinct)] = distinct >> np.uint64(56)
        place = index(lines)
        counts = np.minimum(np.bincount(place, docs, len(distinct)), min_docs).astype(np.uint32)
        common = (counts[place] >= min_docs) & (prints[place] == lines >> np.uint64(56))
        kept = [lines[common & (row == r)].view(np.int64) for r in np.unique(row[common])]
        return pa.table({"grp": shard["grp"].combine_chunks().take(pa.array(np.unique(row[common]))),
                         "lines": pa.array(kept, pa.list_(pa.int64()))})
    return answer


def _drop_lines(docs: pa.Table, answers: pa.Table) -> pa.Table:
    common = set(flat_lists(answers["lines"])[0].view(np.uint64).tolist())
    texts, n_lines, n_dropped = [], [], []
    for text in docs["text"]:
        text = text.as_py() or b""
        lines = text.split(b"\n")
        kept = [x for x, key in zip(lines, _line_keys(text)) if key not in common] if common else lines
        texts.append(b"\n".join(kept))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    return pa.table({"rest": docs["rest"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                     "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, group_bytes: int = 4 << 20) -> DataFrame:
    """Documents without the lines whose key at least ``min_docs`` documents hold.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case; blank lines always stay. Returns every row with its columns, the new text and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of these names. A null
    or empty text is one blank line and comes back empty. Rows with the same id are one
    document when lines are counted, and so are all rows without an id.
    """
    groups = group_count(docs, text_col, group_bytes)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    dealt = docs.select(group_of(F.col(id_col), groups).alias("grp"), F.xxhash64(id_col).alias("doc"),
                        F.col(text_col).cast("binary").alias("text"), F.struct(*others).alias("rest"))
    answers = save(
        dealt.select("grp", "doc", "text")
        .mapInArrow(_batches_to_keys, "grp int, doc bigint, lines array<bigint>")
        .groupBy("grp").applyInArrow(_count_in_group(groups),
                                     "shard int, grp int, lines array<bigint>, docs array<bigint>")
        .groupBy("shard").applyInArrow(_answer_groups(min_docs), "grp int, lines array<bigint>"))
    rest = dealt.schema["rest"].dataType.simpleString()
    edited = (dealt.select("grp", "text", "rest").groupBy("grp").cogroup(answers.groupBy("grp"))
              .applyInArrow(_drop_lines, f"rest {rest}, text string, n_lines bigint, n_dropped bigint"))
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return edited.select(*columns, "n_lines", "n_dropped")


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what is left, per document of the corpus."""
    return drop_common_lines(corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
