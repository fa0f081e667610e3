"""Regular expressions compiled into one deterministic automaton over bytes.

``compile_patterns`` turns each pattern into a nondeterministic automaton, joins them, makes
the result deterministic by subset construction, merges equivalent states, and lays the
transitions out as one flat array: ``table[state + byte]`` is the next state.

Patterns may use literals, ``.``, classes, escaped characters, ``\\xNN``, groups, ``|`` and the
quantifiers ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

ANY = (1 << 256) - 1


class _Parser:
    """Recursive descent over one pattern; nodes are tuples, byte sets are 256-bit masks."""

    def __init__(self, pattern: str, ignore_case: bool) -> None:
        self.rest = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|.", pattern, re.S)[::-1]
        self.ignore_case = ignore_case

    def peek(self) -> str:
        return self.rest[-1] if self.rest else ""

    def either(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.rest.pop()
            options.append(self.sequence())
        return ("either", options) if len(options) > 1 else options[0]

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated())
        return ("sequence", parts)

    def repeated(self) -> tuple:
        node = self.atom()
        while (mark := self.peek()) in ("?", "*", "+") or len(mark) > 1 and mark[0] == "{":
            self.rest.pop()
            if mark[0] == "{":
                low, comma, high = mark[1:-1].partition(",")
                most = (int(high) if high else None) if comma else int(low)
                node = ("repeat", node, int(low), most)
            else:
                node = ("repeat", node, int(mark == "+"), 1 if mark == "?" else None)
        return node

    def atom(self) -> tuple:
        token = self.rest.pop()
        if token == "(":
            node = self.either()
            self.rest.pop()
            return node
        if token == "[":
            return ("bytes", self.members())
        return ("bytes", ANY if token == "." else self.mask(self.value(token)))

    def members(self) -> int:
        inverted = self.peek() == "^"
        if inverted:
            self.rest.pop()
        found, first = 0, True
        while first or self.peek() != "]":
            low, first = self.value(self.rest.pop()), False
            high = low
            if self.peek() == "-" and self.rest[-2] != "]":
                self.rest.pop()
                high = self.value(self.rest.pop())
            for byte in range(low, high + 1):
                found |= self.mask(byte)
        self.rest.pop()
        return ANY & ~found if inverted else found

    @staticmethod
    def value(token: str) -> int:
        return int(token[2:], 16) if token.startswith("\\x") and len(token) == 4 else ord(token[-1])

    def mask(self, byte: int) -> int:
        character = chr(byte)
        if self.ignore_case and character.isascii() and character.isalpha():
            return 1 << ord(character.lower()) | 1 << ord(character.upper())
        return 1 << byte


def _shortest(node: tuple) -> tuple:
    """The pattern without optional repetitions at its end: it is complete as soon as the original can be."""
    kind = node[0]
    if kind == "sequence" and node[1]:
        *earlier, last = node[1]
        return _shortest((kind, earlier)) if last[0] == "repeat" and not last[2] else (kind, [*earlier, _shortest(last)])
    if kind == "either":
        return (kind, [_shortest(x) for x in node[1]])
    return (kind, node[1], node[2], node[2]) if kind == "repeat" and node[2] else node


class _Steps:
    """A nondeterministic automaton: free steps, and steps that take a byte of a set."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.taking: list[list[tuple[int, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.taking.append([])
        return len(self.free) - 1

    def add(self, node: tuple, begin: int, backwards: bool) -> int:
        """Attach ``node`` after state ``begin``; returns the state behind it."""
        kind = node[0]
        if kind == "bytes":
            end = self.state()
            self.taking[begin].append((node[1], end))
            return end
        if kind == "sequence":
            for part in node[1][::-1] if backwards else node[1]:
                begin = self.add(part, begin, backwards)
            return begin
        end = self.state()
        if kind == "either":
            for option in node[1]:
                inner = self.state()
                self.free[begin].append(inner)
                self.free[self.add(option, inner, backwards)].append(end)
            return end
        _, inner_node, low, high = node
        for _ in range(low):
            begin = self.add(inner_node, begin, backwards)
        if high is None:
            loop = self.state()
            self.free[begin].append(loop)
            self.free[self.add(inner_node, loop, backwards)].append(loop)
            self.free[loop].append(end)
            return end
        self.free[begin].append(end)
        for _ in range(high - low):
            begin = self.add(inner_node, begin, backwards)
            self.free[begin].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass
class Automaton:
    """``table[state + byte]`` is the next state; states are multiples of 256.

    States from ``accepting`` on end a match: ``ends[state // 256]`` holds one bit for each
    pattern.  A state from which no match can be reached any more is ``dead`` (-1: there is none).
    """

    table: list[int]
    start: int
    accepting: int
    ends: list[int]
    dead: int

    def farthest(self, data: bytes, begin: int, stop: int, step: int = 1) -> int:
        """The farthest place at which a match from ``begin`` towards ``stop`` ends; -1: none."""
        table, state, found = self.table, self.start, -1
        at = begin
        while at != stop:
            state = table[state + data[at if step > 0 else at - 1]]
            at += step
            if state >= self.accepting:
                found = at
            elif state == self.dead:
                break
        return found


def compile_patterns(patterns: list[str], anywhere: bool, ignore_case: list[bool], backwards: bool = False) -> Automaton:
    """One automaton for all patterns.

    ``anywhere`` lets matches begin at every byte and reports each where it is first complete;
    otherwise matches begin at the first byte only and are followed to all their ends.  With
    ``backwards`` the automaton reads matches from their last byte to their first.
    """
    steps = _Steps()
    root = steps.state()
    last = {}
    for k, (pattern, folded) in enumerate(zip(patterns, ignore_case, strict=True)):
        begin = steps.state()
        steps.free[root].append(begin)
        node = _Parser(pattern, folded).either()
        last[steps.add(_shortest(node) if anywhere else node, begin, backwards)] = 1 << k
    if anywhere:
        steps.taking[root].append((ANY, root))

    masks = sorted({mask for each in steps.taking for mask, _ in each})
    groups: dict[tuple[bool, ...], int] = {}  # bytes that no set tells apart share a column
    column = [groups.setdefault(tuple(bool(m >> b & 1) for m in masks), len(groups)) for b in range(256)]
    sample = [column.index(c) for c in range(len(groups))]

    subsets = {steps.closure({root}): 0}
    todo, rows, ends = list(subsets), [], []
    for subset in todo:  # grows while it is read
        ends.append(sum({last[x] for x in subset if x in last}))
        row = []
        for byte in sample:
            reached = steps.closure({to for x in subset for mask, to in steps.taking[x] if mask >> byte & 1})
            if reached not in subsets:
                subsets[reached] = len(subsets)
                todo.append(reached)
            row.append(subsets[reached])
        rows.append(row)

    moves = np.array(rows)
    block = np.unique(np.array(ends), return_inverse=True)[1]
    while True:  # split blocks until all states of a block go to the same blocks
        finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    one_of = np.unique(finer, return_index=True)[1]
    order = sorted(range(len(one_of)), key=lambda b: (ends[one_of[b]] > 0, b))  # accepting states last
    number = np.empty(len(order), int)
    number[order] = np.arange(len(order))
    kept = [int(one_of[b]) for b in order]
    small = number[finer[moves[kept]]]
    table = (small[:, column] * 256).ravel().tolist()
    final = [ends[x] for x in kept]
    idle = [s for s in range(len(kept)) if not final[s] and (small[s] == s).all()]
    accepting = next((s for s, e in enumerate(final) if e), len(final))
    return Automaton(table, int(number[finer[0]]) * 256, accepting * 256, final, idle[0] * 256 if idle else -1)
