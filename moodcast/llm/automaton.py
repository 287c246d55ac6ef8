"""Deterministic byte automata for sets of regular expressions.

Expressions become one nondeterministic automaton; subset construction makes
it deterministic and partition refinement minimal. The result is a plain array
of transitions, so a scan looks up one number per byte, however many
expressions it serves.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as parser

import numpy as np

ALL_BYTES = (1 << 256) - 1  # byte sets are 256-bit masks


def _byte_set(items: list, ignore_case: bool) -> int:
    found, negated = 0, False
    for op, value in items:
        if op is ops.NEGATE:
            negated = True
        elif op is ops.LITERAL:
            found |= 1 << value
        elif op is ops.RANGE:
            found |= sum(1 << b for b in range(value[0], value[1] + 1))
        else:
            raise ValueError(f"no automaton for {op}")
    if ignore_case:
        for upper, lower in zip(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)):
            if found >> upper & 1 or found >> lower & 1:
                found |= 1 << upper | 1 << lower
    return ALL_BYTES & ~found if negated else found


class _Nfa:
    """States with byte transitions and empty ones."""

    def __init__(self):
        self.moves: list[list[tuple[int, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, tree, start: int, ignore_case: bool, backwards: bool) -> int:
        """Append a parsed expression at ``start``; returns the state after it."""
        for op, value in reversed(list(tree)) if backwards else tree:
            if op is ops.LITERAL or op is ops.IN:
                end = self.state()
                self.moves[start].append((_byte_set([(op, value)] if op is ops.LITERAL else value, ignore_case), end))
            elif op is ops.SUBPATTERN:
                _, flags, _, inner = value
                end = self.add(inner, start, ignore_case or bool(flags & re.IGNORECASE), backwards)
            elif op is ops.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.empty[self.add(option, start, ignore_case, backwards)].append(end)
            elif op is ops.MAX_REPEAT:
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, ignore_case, backwards)
                if most is ops.MAXREPEAT:
                    loop = self.state()
                    self.empty[end].append(loop)
                    self.empty[self.add(inner, loop, ignore_case, backwards)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.empty[end].append(last)
                        end = self.add(inner, end, ignore_case, backwards)
                    self.empty[end].append(last)
                    end = last
            else:
                raise ValueError(f"no automaton for {op}")
            start = end
        return start

    def closed(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class Automaton:
    """One automaton for several expressions over ASCII.

    ``table[state + byte]`` is the next state; states are multiples of 256,
    state ``start`` begins. States from ``accepting`` on end a match, of the
    expressions in ``ends[state]``; ``dead`` can no longer match (None if
    every state can). With ``anywhere``, matches may begin at any byte. With
    ``backwards``, texts are read from their last byte to their first. With
    ``first_only``, an expression is only followed up to the end of its first
    match: that keeps states few where many expressions end in repeats.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False, first_only: bool = False):
        nfa = _Nfa()
        root = nfa.state()
        final, owned = {}, {}
        for number, pattern in enumerate(patterns):
            begin = nfa.state()
            nfa.empty[root].append(begin)
            final[nfa.add(parser.parse(pattern), begin, False, backwards)] = number
            if first_only:
                owned[number] = frozenset(range(begin, len(nfa.moves)))
        table, ends = self._subsets(nfa, root, final, owned, anywhere)
        self._number(*self._minimal(table, ends))

    @staticmethod
    def _subsets(nfa: _Nfa, root: int, final: dict[int, int], owned: dict[int, frozenset[int]], anywhere: bool):
        """Subset construction over classes of bytes that no expression tells apart."""
        sets = list(dict.fromkeys(m for moves in nfa.moves for m, _ in moves))
        class_of = np.unique([[s >> b & 1 for s in sets] for b in range(256)], axis=0, return_inverse=True)[1].ravel()
        sample = [int(np.flatnonzero(class_of == c)[0]) for c in range(class_of.max() + 1)]
        first = nfa.closed([root])
        number, queue, table = {first: 0}, [first], []
        for states in queue:  # grows while it is read
            row = []
            for byte in sample:
                reached = {t for s in states for mask, t in nfa.moves[s] if mask >> byte & 1}
                target = nfa.closed(reached | ({root} if anywhere else set()))
                for end in [s for s in target if s in final and owned]:
                    target = (target - owned[final[end]]) | {end}
                if target not in number:
                    number[target] = len(queue)
                    queue.append(target)
                row.append(number[target])
            table.append(row)
        ends = [frozenset(final[s] for s in states if s in final) for states in queue]
        return np.array(table)[:, class_of], ends

    @staticmethod
    def _minimal(table: np.ndarray, ends: list[frozenset[int]]):
        """Merge states that no text tells apart, refining from what they accept."""
        kinds = {e: i for i, e in enumerate(dict.fromkeys(ends))}
        block = np.array([kinds[e] for e in ends])
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        keep = np.unique(block, return_index=True)[1]
        return block[table[keep]], [ends[k] for k in keep], int(block[0])

    def _number(self, table: np.ndarray, ends: list[frozenset[int]], start: int) -> None:
        """Accepting states get the highest numbers, so one comparison finds them."""
        order = sorted(range(len(ends)), key=lambda s: bool(ends[s]))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.table = (place[table[order]] * 256).ravel().tolist()
        self.start = int(place[start]) * 256
        self.accepting = sum(not e for e in ends) * 256
        self.ends = {int(place[s]) * 256: e for s, e in enumerate(ends) if e}
        self.dead = next((int(place[s]) * 256 for s, e in enumerate(ends) if not e and (table[s] == s).all()), None)

    def longest(self, data: bytes) -> int:
        """Length of the longest match that begins at the first byte read; 0 if none."""
        state, table, found = self.start, self.table, 0
        for length, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= self.accepting:
                found = length
            elif state == self.dead:
                break
        return found
