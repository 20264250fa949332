"""Secret scans: one deterministic automaton finds where any rule's matches start.

Each rule is a regular expression for the head of a secret and a class of characters for
its body. The rules are compiled together, read from right to left, into one automaton by
subset construction and minimisation. A single pass over a text's bytes from the end to
the start then marks each byte at which a match of a rule begins. From the marks, matches
are taken leftmost first and without overlap within a rule, as far as the body goes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus


class Rule(NamedTuple):
    """A kind of secret: the head's pattern, the body's characters and its least length.

    ``scan_least`` is the least body length that starts a match at all; matches with a
    body shorter than ``least`` are dropped after they have used up their characters.
    """

    kind: str
    head: str
    body: str
    least: int
    scan_least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24, 24),
)
# Tokens whose issuer marks them with a fixed prefix.
PREFIX_RULES = (
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
)


class _Graph:
    """A non-deterministic automaton over bytes that reads patterns from right to left."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, items, at: int, fold: bool = False) -> int:
        """Append a parsed pattern behind state ``at``; returns the state after it."""
        for kind, value in reversed(list(items)):
            at = self._item(kind, value, at, fold)
        return at

    def _item(self, kind, value, at: int, fold: bool) -> int:
        if kind is op.BRANCH:
            end = self.state()
            for branch in value[1]:
                self.empty[self.add(branch, at, fold)].append(end)
            return end
        if kind is op.SUBPATTERN:
            return self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
        if kind is op.MAX_REPEAT:
            least, most, inner = value
            for _ in range(least):
                at = self.add(inner, at, fold)
            if most is op.MAXREPEAT:
                self.empty[at].append(loop := self.state())
                self.empty[self.add(inner, loop, fold)].append(loop)
                return loop
            end = self.state()
            for _ in range(most - least):
                self.empty[at].append(end)
                at = self.add(inner, at, fold)
            self.empty[at].append(end)
            return end
        chars: set[int] = set()
        for k, v in value if kind is op.IN else [(kind, value)]:
            if k not in (op.LITERAL, op.RANGE):
                raise ValueError(f"patterns can't use {k}")
            chars.update([v] if k is op.LITERAL else range(v[0], v[1] + 1))
        if fold:
            chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
        end = self.state()
        self.moves[at].append((frozenset(chars), end))
        return end

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def compile_rules(rules: tuple[Rule, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (state x byte) and a bit mask per state of the rules that start there.

    State 0 is where a scan from the end of a text begins.
    """
    graph = _Graph()
    start = graph.state()
    final = {}
    for bit, rule in enumerate(rules):
        pattern = f"{rule.head}{rule.body}{{{rule.scan_least}}}"
        first = graph.state()
        graph.empty[start].append(first)
        final[graph.add(_parser.parse(pattern), first)] = 1 << bit
    begin = graph.closure([start])
    number, todo, rows, masks = {begin: 0}, [begin], [], []
    while todo:
        current = todo.pop(0)
        masks.append(sum(final.get(s, 0) for s in current))
        moves = [m for s in current for m in graph.moves[s]]
        row = []
        seen: dict[frozenset[int], int] = {}
        for byte in range(256):
            to = frozenset(t for chars, t in moves if byte in chars)
            if to not in seen:
                target = graph.closure(to | {start})
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
                seen[to] = number[target]
            row.append(seen[to])
        rows.append(row)
    return _minimise(np.array(rows), np.array(masks))


def _minimise(table: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart."""
    block, count = np.unique(masks, return_inverse=True)[1], 0
    while block.max() + 1 != count:
        count = block.max() + 1
        block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1]
    order = np.unique(block, return_index=True)[1]
    order = order[np.argsort(order)]  # the start stays state 0
    rank = np.empty(count, int)
    rank[block[order]] = np.arange(count)
    return rank[block[table[order]]], masks[order]


def make_scanner(rules: tuple[Rule, ...]) -> Callable[[bytes], list[tuple[str, int, int]]]:
    """A function from a text's bytes to its (kind, start, end) in bytes, by start and rule."""
    table, masks = compile_rules(rules)
    # A row lists the row to go to for each byte, so that a step is one look-up. For the
    # first pass, a row at which something starts leads only to itself.
    steps: list[list] = [[] for _ in masks]
    for row, to in zip(steps, table):
        row.extend(steps[t] for t in to)
    mask_of = {id(row): int(mask) for row, mask in zip(steps, masks)}
    stop: list = []
    stop.extend([stop] * 256)
    quick: list[list] = [stop if mask else [] for mask in masks]
    for row, to in zip(quick, table):
        if row is not stop:
            row.extend(quick[t] for t in to)
    heads = [re.compile(rule.head.encode()) for rule in rules]
    bodies = [re.compile(rule.body.encode() + b"+") for rule in rules]

    def scan(data: bytes) -> list[tuple[str, int, int]]:
        row = quick[0]
        for byte in reversed(data):
            row = row[byte]
        if row is not stop:
            return []
        starts: list[tuple[int, int]] = []
        row, at = steps[0], len(data)
        for byte in reversed(data):
            row = row[byte]
            at -= 1
            if mask := mask_of[id(row)]:
                starts.append((at, mask))
        found, free = [], [0] * len(rules)
        for at, mask in reversed(starts):
            for k, rule in enumerate(rules):
                if mask >> k & 1 and at >= free[k]:
                    body = heads[k].match(data, at).end()
                    free[k] = bodies[k].match(data, body).end()
                    if free[k] - body >= rule.least:
                        found.append((rule.kind, at, free[k]))
        return found

    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end).

    Offsets count code points, the end is exclusive; spans are ordered by start, then by
    the order of the rules. A null or empty text has no spans. Every row is scanned on
    its own, so null ids and repeated rows each keep their row; other columns are left out.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = make_scanner(rules)
        for batch in batches:
            spans = []
            for text in batch.column(1):
                data = text.as_py() or b""
                found = scan(data)
                if found and not data.isascii():
                    found = [(k, a := len(data[:s].decode()), a + e - s) for k, s, e in found]
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(scan_batches, schema).withColumnRenamed("id", id_col)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document of the corpus: counts per base kind and the spans found."""
    found = find_secrets(corpus(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", of_kind("assign").alias("n_assign"),
                        of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
