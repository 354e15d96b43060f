"""Regular expressions as one minimal deterministic automaton over bytes.

Supported: literals, ``\\xHH`` and other escaped characters, ``[...]`` classes with
ranges, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``, ``{n,}``, ``{n,m}``.  The
patterns are compiled by subset construction and made minimal by partition
refinement.  Bytes that no pattern tells apart share a column of the table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\[(?:\\.|[^\]])+\]|.", re.DOTALL)
MEMBER = re.compile(r"(\\x[0-9A-Fa-f]{2}|\\.|.)(?:-(\\x[0-9A-Fa-f]{2}|\\.|[^\]]))?", re.DOTALL)


class Fragments:
    """A nondeterministic automaton that grows by one pattern after another."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, pattern: str, ignore_case: bool = False) -> tuple[int, int]:
        """First and last state of a pattern."""
        tokens = TOKEN.findall(pattern)
        ends, rest = self._choice(tokens, 0, ignore_case)
        if rest != len(tokens):
            raise ValueError(f"unbalanced ) in {pattern!r}")
        return ends

    def _choice(self, tokens: list[str], at: int, ignore_case: bool) -> tuple[tuple[int, int], int]:
        first, last = self.state(), self.state()
        while True:
            (start, end), at = self._sequence(tokens, at, ignore_case)
            self.free[first].append(start)
            self.free[end].append(last)
            if at == len(tokens) or tokens[at] != "|":
                return (first, last), at
            at += 1

    def _sequence(self, tokens: list[str], at: int, ignore_case: bool) -> tuple[tuple[int, int], int]:
        first = last = self.state()
        while at < len(tokens) and tokens[at] not in ("|", ")"):
            begin = at
            _, at = self._atom(tokens, at, ignore_case)
            least, most = 1, 1
            if at < len(tokens) and (found := re.fullmatch(r"([?*+])|\{(\d+)(,?)(\d*)\}", tokens[at])):
                sign, low, comma, high = found.groups()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(
                    sign, (int(low or 0), int(high) if high else None if comma else int(low or 0)))
                at += 1
            for copy in range(max(least, most or 1, 1)):
                (start, end), _ = self._atom(tokens, begin, ignore_case)
                self.free[last].append(start)
                after = self.state()
                self.free[end].append(after)
                if copy >= least:
                    self.free[last].append(after)
                if most is None and copy == max(least, 1) - 1:
                    self.free[end].append(start)
                last = after
        return (first, last), at

    def _atom(self, tokens: list[str], at: int, ignore_case: bool) -> tuple[tuple[int, int], int]:
        if tokens[at] == "(":
            ends, at = self._choice(tokens, at + 1, ignore_case)
            if at == len(tokens):
                raise ValueError("missing )")
            return ends, at + 1
        first, last = self.state(), self.state()
        self.steps[first].append((byte_set(tokens[at], ignore_case), last))
        return (first, last), at + 1


def byte_set(token: str, ignore_case: bool) -> frozenset[int]:
    """The bytes that a literal or a class stands for."""
    code = lambda c: int(c[2:], 16) if re.fullmatch(r"\\x..", c) else ord(c[-1])
    if len(token) > 2 and token[0] == "[":
        found = {b for low, high in MEMBER.findall(token[1:-1]) for b in range(code(low), code(high or low) + 1)}
    else:
        found = {code(token)}
    if ignore_case:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128}
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """State 0 is the start; ``accepts[s]`` has bit i set where pattern i ends.

    ``table[s * n_classes + class_of[byte]]`` is the next state.  In an anchored
    automaton ``dead`` is the state that nothing leads out of, else -1.
    """

    class_of: np.ndarray
    n_classes: int
    table: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], anchored: bool) -> Automaton:
    """One automaton for ``(pattern, ignore_case)`` pairs; unanchored, matches may start anywhere."""
    nfa = Fragments()
    ends = [nfa.add(pattern, ignore_case) for pattern, ignore_case in patterns]
    starts = [first for first, _ in ends]

    signature: dict[int, list[int]] = {b: [] for b in range(256)}
    for i, allowed in enumerate(dict.fromkeys(s for steps in nfa.steps for s, _ in steps)):
        for b in allowed:
            signature[b].append(i)
    kinds = {kind: i for i, kind in enumerate(dict.fromkeys(map(tuple, signature.values())))}
    class_of = np.array([kinds[tuple(signature[b])] for b in range(256)], np.uint8)
    example = {int(class_of[b]): b for b in range(256)}

    def closure(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if nfa.steps[s] or s in finals)

    finals = {last: i for i, (_, last) in enumerate(ends)}
    number, todo, rows = {closure(set(starts)): 0}, [closure(set(starts))], []
    for states in todo:
        row = []
        for kind in range(len(kinds)):
            after = {to for s in states for allowed, to in nfa.steps[s] if example[kind] in allowed}
            after = closure(after if anchored else after | set(starts))
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        rows.append(row)
    moves = np.array(rows)
    accepts = np.array([sum(1 << finals[s] for s in states & finals.keys()) for states in todo])

    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = list(dict.fromkeys(group.tolist()))  # the start's group comes first
    rank = np.argsort(order)
    first = np.array([np.flatnonzero(group == g)[0] for g in order])
    table = rank[group[moves[first]]]
    stuck = np.flatnonzero((table == np.arange(len(table))[:, None]).all(1) & (accepts[first] == 0))
    return Automaton(class_of, len(kinds), table.astype(np.int32).ravel(), accepts[first],
                     int(stuck[0]) if anchored and len(stuck) else -1)
