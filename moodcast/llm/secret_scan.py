"""Credentials in texts, found by one automaton for all rules.

All rules run in a single pass over the bytes of a text, which most texts
leave without a match. For a rule that does match, small automata of its own
find where: one reports an end, one reads backwards to the start and one reads
forwards to the full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.arrow import text_slices
from moodcast.llm.automaton import Automaton


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose last part, ``value``, has at
    least ``least`` characters. ``lead`` is what comes before the value."""

    kind: str
    lead: str
    value: str
    least: int

    @property
    def pattern(self) -> str:
        return f"{self.lead}{self.value}"


# Rules read ASCII only. A match of one must not begin before, and end after,
# another match of the same rule; all of these keep to that.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", r"", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"", r"[0-9a-f]{32,}", 32),
    Rule("github", r"", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", r"", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", r"", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = Automaton([r.pattern for r in rules], anywhere=True, first_only=True)
        self.one = [Automaton([r.pattern], anywhere=True) for r in rules]
        self.back = [Automaton([r.pattern], backwards=True) for r in rules]
        self.ahead = [Automaton([r.pattern]) for r in rules]
        self.lead = [Automaton([r.lead]) for r in rules]

    def present(self, data: bytes) -> list[int]:
        """Numbers of the rules that match anywhere in ``data``, from one pass over it."""
        table, accepting, state, found = self.all.table, self.all.accepting, self.all.start, set()
        for byte in data:
            state = table[state + byte]
            if state >= accepting:
                found |= self.all.ends[state]
        return sorted(found)

    def matches(self, data: bytes, rule: int) -> Iterator[tuple[int, int]]:
        """(start, end) in bytes of the rule's matches, leftmost and longest, not overlapping."""
        one, done = self.one[rule], 0
        table, accepting, state = one.table, one.accepting, one.start
        for at, byte in enumerate(data, 1):
            state = table[state + byte]
            if state < accepting or at <= done:
                continue
            if length := self.back[rule].longest(data[done:at][::-1]):
                start, step = at - length, 256
                # Read ahead in growing steps, as matches are short and texts may be long.
                while (full := self.ahead[rule].longest(data[start:start + step])) == step:
                    step *= 4
                done = start + full
                yield start, done

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes of all matches whose value is long enough."""
        return sorted((start, rule, end) for rule in self.present(data) for start, end in self.matches(data, rule)
                      if end - start - self.lead[rule].longest(data[start:end]) >= self.rules[rule].least)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """As byte_spans, in code points."""
        data = text.encode()
        found = self.byte_spans(data)
        if len(data) == len(text) or not found:
            return found
        places, chars, before = {}, 0, 0
        for at in sorted({x for start, _, end in found for x in (start, end)}):
            chars += len(data[before:at].decode())
            places[at], before = chars, at
        return [(places[start], rule, places[end]) for start, rule, end in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """``key`` and secrets of every row of ``docs``.

    ``secrets`` is an array of (kind, start, end), in code points with the end
    exclusive, by start and then in the order of ``rules``. Whole texts are
    scanned; null and empty ones give an empty array.
    """
    kinds = [r.kind for r in rules]
    compiled = docs.sparkSession.sparkContext.broadcast(Scanner(rules))  # as large as the rules make it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = compiled.value
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches):
            found = [[{"kind": kinds[r], "start": s, "end": e} for s, r, e in scanner.spans(t or "")]
                     for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], ["key", "secrets"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), "text")
            .mapInArrow(run, f"key {kind}, secrets array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("key", key))
