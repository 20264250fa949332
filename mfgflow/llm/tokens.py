"""Byte-level BPE encoding and decoding, each distinct word encoded once.

Texts are split into words by the vocabulary's pattern and kept, in chunks of a few
megabytes, as a list of the chunk's distinct words and the order in which they occur. The
distinct words of all chunks meet in shards, where each is encoded once; the token ids go
back to the chunks and take their places there. Decoding looks the ids up in the table of
the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus, group_count, save

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END = b"\xff"  # ends a word in a list; UTF-8 text never holds this byte


def vocabulary_path() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


def _pack(numbers, level: int = 12) -> bytes:
    """Numbers below 2^32, compressed. The first byte says how wide they are; the bytes of
    wide numbers are stored low ones first, then the next, and so on."""
    numbers = np.asarray(numbers, np.uint32)
    width = 1 if (most := numbers.max(initial=0)) < 1 << 8 else 2 if most < 1 << 16 else 4
    data = numbers.astype(f"u{width}") if width < 4 else numbers.view(np.uint8).reshape(-1, 4).T
    return bytes([width]) + zstandard.compress(data.tobytes(), level)


def _unpack(packed: bytes) -> np.ndarray:
    data, width = zstandard.decompress(packed[1:]), packed[0]
    if width < 4:
        return np.frombuffer(data, f"u{width}").astype(np.int32)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


class WordNumbers:
    """Numbers a chunk's distinct words as they come up, and texts by their words' numbers.

    A word never reaches across a space that stands between two other characters, so the
    text between such spaces is split into words only the first time that it occurs.
    """

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.order = array("I")
        self._find = regex.compile(PATTERN).findall
        self._after_space: dict[str, tuple[int, ...]] = {}

    def _number(self, text: str) -> tuple[int, ...]:
        numbers = self.numbers
        return tuple([numbers.setdefault(word, len(numbers)) for word in self._find(text)])

    def add(self, text: str) -> int:
        """Append a text's words; returns how many they are."""
        before, known = len(self.order), self._after_space
        first, *parts = text.split(" ")
        plain = first and not first[-1].isspace()
        for part in set(parts).difference(known) if plain else ():
            if (name := part.rstrip(".,;:!?")).isascii() and name.isalpha():  # most are, and need no pattern
                pieces = (" " + name, part[len(name):]) if len(name) < len(part) else (" " + name,)
                known[part] = tuple([self.numbers.setdefault(word, len(self.numbers)) for word in pieces])
                continue
            if not part or part[0].isspace() or part[-1].isspace():
                plain = False
                break
            known[part] = self._number(" " + part)
        if plain:
            self.order.extend(self._number(first))
            self.order.extend(chain.from_iterable(map(known.__getitem__, parts)))
        else:
            self.order.extend(self._number(text))
        return len(self.order) - before


def _split_into_chunks(shards: int, chunk_bytes: int, schema: pa.Schema):
    def chunk(ids: list, sizes: list[int], found: WordNumbers) -> pa.RecordBatch:
        # A word's number is that of its first place, counted over new words only, so that
        # place can hold a 0.
        order = np.frombuffer(found.order, np.uint32) if found.order else np.zeros(0, np.uint32)
        first = np.full(len(found.numbers), len(order), np.int64)
        np.minimum.at(first, order, np.arange(len(order)))
        numbers = np.argsort(first)[:np.count_nonzero(first < len(order))]
        renumbered = np.zeros(len(found.numbers), np.uint32)
        renumbered[numbers] = np.arange(1, len(numbers) + 1, dtype=np.uint32)
        places = renumbered[order]
        places[first[numbers]] = 0
        names = np.array([*found.numbers, ""], object)[:-1]
        words = [word.encode() for word in names[numbers]]
        home = [xxhash.xxh32_intdigest(word) % shards for word in words]
        lists: list[list[bytes]] = [[] for _ in range(shards)]
        for word, shard in zip(words, home):
            lists[shard].append(word)
        packed = [zstandard.compress(END.join(w), 6) if w else None for w in lists]
        row = {"chunk": uuid.uuid4().int >> 65, "ids": ids, "sizes": _pack(sizes), "order": _pack(places, 6),
               "home": _pack(home), "words": packed}
        return pa.RecordBatch.from_pylist([row], schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found, held = [], [], WordNumbers(), 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc.as_py())
                sizes.append(found.add(text))
                held += len(text)
                if held >= chunk_bytes:
                    yield chunk(ids, sizes, found)
                    ids, sizes, found, held = [], [], WordNumbers(), 0
        if ids:
            yield chunk(ids, sizes, found)

    return split


def _encode_words(path: str | None):
    def encode(shard: pa.Table) -> pa.Table:
        encode_word = _encoding(path or vocabulary_path())._encode_single_piece
        known: dict[bytes, list[int]] = {}
        sizes, tokens = [], []
        for words in shard["words"]:
            found = []
            for word in zstandard.decompress(words.as_py()).split(END):
                if (ids := known.get(word)) is None:
                    ids = known[word] = encode_word(word)
                found.append(ids)
            sizes.append(_pack([len(ids) for ids in found]))
            tokens.append(_pack([i for ids in found for i in ids]))
        return pa.table({"chunk": shard["chunk"], "shard": shard["shard"],
                         "sizes": pa.array(sizes, pa.binary()), "tokens": pa.array(tokens, pa.binary())})
    return encode


def _place_tokens(chunks: pa.Table, replies: pa.Table) -> pa.Table:
    if not chunks.num_rows:
        return pa.table({"id": chunks["ids"].combine_chunks().flatten(), "tokens": pa.array([], pa.list_(pa.int32()))})
    row = {name: chunks[name][0].as_py() for name in ("sizes", "order", "home")}
    home, order, doc_sizes = _unpack(row["home"]), _unpack(row["order"]), _unpack(row["sizes"])
    order = np.where(order == 0, np.cumsum(order == 0, dtype=np.int32), order) - 1
    word_sizes, starts, tokens, held = np.zeros(len(home), np.int32), np.zeros(len(home), np.int32), [], 0
    for shard, sizes, ids in zip(replies["shard"], replies["sizes"], replies["tokens"]):
        at = home == shard.as_py()
        sizes = _unpack(sizes.as_py())
        word_sizes[at], starts[at] = sizes, held + np.cumsum(sizes, dtype=np.int32) - sizes
        tokens.append(_unpack(ids.as_py()))
        held += len(tokens[-1])
    sizes = word_sizes[order]
    ends = np.cumsum(sizes, dtype=np.int32)
    take = np.repeat(starts[order] - (ends - sizes), sizes)
    take += np.arange(len(take), dtype=np.int32)
    placed = np.concatenate([*tokens, np.zeros(0, np.int32)])[take]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(doc_sizes, dtype=np.int64)])]
    return pa.table({"id": chunks["ids"].combine_chunks().flatten(),
                     "tokens": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(placed, pa.int32()))})


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, chunk_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: its id and ``tokens``, the ids of the text's tokens.

    ``vocabulary`` is the path of a file of token ranks that every executor can open, by
    default the multilingual one. Special tokens in a text are plain text. A null or empty
    text has no tokens; null and repeated ids keep their rows, other columns are left out.
    """
    shards = group_count(docs, text_col, chunk_bytes)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    arrow_id = rows.select("id").limit(0).toArrow().schema.field("id").type
    fields = [("chunk", pa.int64()), ("ids", pa.list_(arrow_id)), ("sizes", pa.binary()), ("order", pa.binary()),
              ("home", pa.binary()), ("words", pa.list_(pa.binary()))]
    chunks = save(rows.mapInArrow(
        _split_into_chunks(shards, chunk_bytes, pa.schema(fields)),
        f"chunk bigint, ids array<{id_type}>, sizes binary, order binary, home binary, words array<binary>"))
    replies = save(
        chunks.select("chunk", F.posexplode("words").alias("shard", "words")).where("words IS NOT NULL")
        .groupBy("shard").applyInArrow(_encode_words(vocabulary), "chunk bigint, shard int, sizes binary, tokens binary"))
    return (chunks.drop("words").groupBy("chunk").cogroup(replies.groupBy("chunk"))
            .applyInArrow(_place_tokens, f"id {id_type}, tokens array<int>").withColumnRenamed("id", id_col))


def decode_tokens(encoded: DataFrame, tokens_col: str = "tokens", vocabulary: str | None = None) -> DataFrame:
    """All rows and columns, and ``decoded``: the bytes of the tokens, joined.

    ``decoded`` replaces a column of that name; null tokens decode to no bytes.
    """
    others = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(vocabulary or vocabulary_path())
        table = np.empty(max(ranks.values()) + 1, object)
        table[list(ranks.values())] = list(ranks)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts = [b"".join(table[ids.values.to_numpy()]) if ids.is_valid else b"" for ids in part.column(tokens_col)]
                yield pa.RecordBatch.from_arrays([*part.select(others).columns, pa.array(texts, pa.binary())],
                                                 [*others, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*others).schema)
    return encoded.select(*others).mapInArrow(decode, f"{columns}, decoded binary")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes per document of the corpus."""
    return decode_tokens(encode_texts(corpus(spark, data_dir, "documents"))).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
