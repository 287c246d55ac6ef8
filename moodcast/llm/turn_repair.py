"""Repair of chat conversations whose turns were lost, emptied, cut off, repeated or mislabelled.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turns. It is reached by the cheapest edits of the rows in order:

    K  keep a row                  0
    R  make it user or assistant   3
    D  delete it                   4   the only way for blank and repeated rows
    I  insert an empty turn        3
    a row whose text is cut off    3   more, unless it is deleted

Of equally cheap repairs the one whose letters come first in the alphabet counts.
Both aims are one integer: the cost in its high digits, and below them the letters
as octal digits from the left, zeros at the end. The least integer over all ways
through the conversation is the answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\f\v"
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3
IMPOSSIBLE = 1 << 60

# What a repaired conversation may hold last, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEW_ROLE = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}


class Repair(NamedTuple):
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    turns: list[tuple[str, str]]


def faults(rows: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    found, seen = [], set()
    for row in rows:
        text = row[1].strip(SPACE)
        found.append("blank" if not text else "duplicate" if row in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return found


def cheapest_edits(rows: Sequence[tuple[str, str]], fault: Sequence[str | None]) -> tuple[int, str]:
    """The cost and the letters of the best repair of ``rows``."""
    digits = 3 * (len(rows) + 1)  # no repair inserts more than two turns in one place
    low = 3 * digits

    def edit(letter: str, rest: int, extra: int = 0) -> int:
        """``rest`` with one edit before it: its letters move one digit down."""
        return ((rest >> low) + COSTS[letter] + extra) << low | LETTERS[letter] << low - 3 | (rest & (1 << low) - 1) >> 3

    def with_inserts(best: list[int]) -> list[int]:
        user, assistant = min(best[USER], edit("I", best[ASSISTANT])), min(best[ASSISTANT], edit("I", best[USER]))
        return [min(best[START], edit("I", user)), min(best[SYSTEM], edit("I", user)), user, assistant]

    never = IMPOSSIBLE << low
    best = with_inserts([0, never, never, 0])  # of what follows the last row, by what came before
    for (role, _), why in zip(reversed(rows), reversed(fault)):
        after = [edit("D", rest) for rest in best]
        if why not in ("blank", "duplicate"):
            extra = CUT_OFF if why else 0
            for state, new in NEW_ROLE.items():
                after[state] = min(after[state], edit("R", best[NEXT[state, new[0]]], extra))
                kept = NEXT.get((state, role[:1]))
                if kept is not None:
                    after[state] = min(after[state], edit("K", best[kept], extra))
        best = with_inserts(after)
    letters = f"{best[START] & (1 << low) - 1:0{digits}o}".rstrip("0")
    return best[START] >> low, letters.translate({ord(str(n)): letter for letter, n in LETTERS.items()})


def apply_edits(rows: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits ``audit`` make of ``rows``."""
    turns, state, left = [], START, iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            turns.append((role if letter == "K" else NEW_ROLE[state], text))
            state = NEXT[state, turns[-1][0][:1]]
    return turns


def repair(rows: Sequence[tuple[int | None, str, str]]) -> Repair:
    """Faults and best repair of one conversation's (turn, role, text) rows in order."""
    numbers = {turn for turn, *_ in rows if turn is not None}
    said = [(role, text) for _, role, text in rows]
    fault = faults(said)
    cost, audit = cheapest_edits(said, fault)
    pairs = (a[:1] + b[:1] for (a, _), (b, _) in zip(said, said[1:]))
    return Repair(max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, fault.count("blank"), fault.count("duplicate"),
                  fault.count("truncated"), sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, apply_edits(said, audit))


REPAIR = ("struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, "
          "turns: array<struct<role: string, text: string>>>")


def _repairs(conversations: pa.Array) -> pa.Array:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(turn)]
    found = [repair([(r["turn"], r["role"], r["text"]) for r in rows])._asdict() for rows in conversations.to_pylist()]
    for one in found:
        one["turns"] = [{"role": role, "text": text} for role, text in one["turns"]]
    return pa.array(found, pa.struct(list(zip(Repair._fields, kinds))))


def repair_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id and the fields of Repair.

    Rows are taken in order of turn (null first), then role and text. Null
    roles and texts count as one space. A role stands for user, assistant or
    system by its first letter; any other role, or an empty one, has to be
    changed or deleted. ``gaps`` counts the numbers missing between the first
    and the last turn. Conversations of ``known`` (conv_id) that have no turns
    left are returned as well, empty. Rows without a conv_id are one
    conversation. A conversation is one value of the result, so one task
    repairs it as a whole.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).alias("row"))
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct().withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    mended = F.arrow_udf(_repairs, REPAIR)
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
            .select("conv_id", mended("rows").alias("repair")).select("conv_id", "repair.*"))


def repair_digests(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults, cost and edits of every conversation, with a digest of its repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return (repair_conversations(turns, known).withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("turns"))
