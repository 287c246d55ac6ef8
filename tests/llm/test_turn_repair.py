"""Repair of conversations against a search over all edits; the turns are made up."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from moodcast.llm.turn_repair import apply_edits, cheapest_edits, faults, repair


def searched(rows, fault):
    """The least (cost, letters) over every sequence of edits, by best-first search."""
    queue = [(0, "", 0, "")]  # cost, letters, rows used, initials
    while queue:
        cost, letters, used, initials = heapq.heappop(queue)
        if used == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters
        ways = [(3, "I", 0, "u"), (3, "I", 0, "a")]
        if used < len(rows):
            ways.append((4, "D", 1, ""))
            if fault[used] not in ("blank", "duplicate"):
                extra = 3 if fault[used] else 0
                ways += [(extra, "K", 1, rows[used][0][:1] or "-"), (3 + extra, "R", 1, "u"), (3 + extra, "R", 1, "a")]
        for more, letter, step, initial in ways:
            if re.fullmatch("s?(ua)*u?", initials + initial):
                heapq.heappush(queue, (cost + more, letters + letter, used + step, initials + initial))


def test_no_repair_is_cheaper_or_earlier_in_the_alphabet():
    said = ["Fine.", "Cut off", " \t", "Fine!"]
    roles = ["system", "user", "assistant", "tool"]
    few = [rows for n in range(4) for rows in itertools.product(itertools.product(roles, said[:3]), repeat=n)]
    rng = random.Random(4)
    more = [[(rng.choice(roles[:3] + [""]), rng.choice(said) + rng.choice(["", "", "?"])) for _ in range(rng.randrange(4, 8))] for _ in range(150)]
    for rows in [*few, *more]:
        fault = faults(rows)
        cost, audit = cheapest_edits(rows, fault)
        assert (cost, audit) == searched(rows, fault), rows
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits(rows, audit)))


def test_faults_and_counts():
    got = repair([(None, "user", "Hello."), (2, "user", "Hello."), (2, "assistant", "\n"), (5, "assistant", "Bye")])
    assert got == (2, 1, 1, 1, 2, 11, "KDDK", [("user", "Hello."), ("assistant", "Bye")])
    assert repair([]) == (0, 0, 0, 0, 0, 0, "", [])


def test_a_long_conversation():
    rows = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 100]
    got = repair(rows)
    assert got.gaps == 29 and got.cost == 3 * 30
    assert len(got.turns) == 3000 and got.audit.count("I") == 30


def test_conversations(spark):
    from moodcast.llm.turn_repair import repair_digests

    rows = [(1, 1, "assistant", "Yes.", 0), (1, 0, "user", "Well?", 0), (2, 0, None, None, 0), (None, None, "user", "Alone.", 0), (1, None, "system", "Be kind.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    known = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in repair_digests(turns, known).collect()}
    import hashlib

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Well?\nassistant:Yes.")), 2: (0, 1, 0, 4, "D", digest("")),
                   3: (0, 0, 0, 0, "", digest("")), None: (0, 0, 0, 3, "KI", digest("user:Alone.\nassistant:"))}
    assert repair_digests(turns.limit(0)).count() == 0
