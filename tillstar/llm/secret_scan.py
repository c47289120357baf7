"""Find secrets in texts with one automaton for all rules.

A rule's match is a head followed by a run of certain characters, such as
``password=`` and what is assigned.  Each rule's regular expression becomes a
deterministic automaton by subset construction; those of all rules are combined
and minimised to one table of transitions, which reads every byte once.  It
tells where runs begin and end; a second small automaton reads a found head
backwards to its beginning.

Expressions know literals, ``\\`` before a literal, classes like ``[a-f_]``,
groups, ``|``, ``?``, ``*`` and ``+``, all over ASCII characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Rule:
    """Secrets of one kind: ``head``, then ``least`` or more characters of
    ``run``.  Matches are found from left to right and don't overlap; one whose
    run is too short isn't reported, but what it covers isn't searched again.
    Of several heads, the one that ends first counts, from its earliest
    beginning."""

    kind: str
    head: str
    run: str
    least: int
    either_case: bool = False


BASE_RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?", "[A-Za-z0-9+/_.=-]", 6, either_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
# Tokens that services hand out, known by their first characters.
SERVICE_RULES = (
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
)
RULES = BASE_RULES + SERVICE_RULES

END = 256  # read after the last byte; no expression matches it


class Expression:
    """A regular expression as a graph: ``edges`` lead from a state over a set
    of bytes, or freely over None, to another one."""

    def __init__(self, pattern: str, either_case: bool = False):
        self.pattern, self.either_case, self.at = pattern, either_case, 0
        self.edges: list[tuple[int, frozenset | None, int]] = []
        self.states = 0
        self.start, self.end = self._choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at:]!r} in {pattern!r}")

    def new(self) -> int:
        self.states += 1
        return self.states - 1

    def join(self, a: int, over: frozenset | None, b: int) -> None:
        self.edges.append((a, over, b))

    def _next(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def _choice(self) -> tuple[int, int]:
        start, end = self.new(), self.new()
        while True:
            a, b = self._sequence()
            self.join(start, None, a)
            self.join(b, None, end)
            if self._next() != "|":
                return start, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        start = end = self.new()
        while self._next() not in ("", "|", ")"):
            a, b = self._one()
            times = self._next()
            if times and times in "?*+":
                self.at += 1
                before, after = self.new(), self.new()
                self.join(before, None, a)
                self.join(b, None, after)
                if times != "+":
                    self.join(before, None, after)
                if times != "?":
                    self.join(b, None, a)
                a, b = before, after
            self.join(end, None, a)
            end = b
        return start, end

    def _one(self) -> tuple[int, int]:
        if self._next() == "(":
            self.at += 1
            inner = self._choice()
            if self._next() != ")":
                raise ValueError(f"missing ) in {self.pattern!r}")
            self.at += 1
            return inner
        a, b = self.new(), self.new()
        self.join(a, self._bytes(), b)
        return a, b

    def _literal(self) -> str:
        self.at += self._next() == "\\"
        self.at += 1
        return self.pattern[self.at - 1]

    def _bytes(self) -> frozenset:
        chars = set()
        if self._next() == "[":
            self.at += 1
            while self._next() != "]":
                first = last = self._literal()
                if self._next() == "-" and self.pattern[self.at + 1] != "]":
                    self.at += 1
                    last = self._literal()
                chars |= set(map(chr, range(ord(first), ord(last) + 1)))
            self.at += 1
        else:
            chars.add(self._literal())
        if self.either_case:
            chars |= {c.lower() for c in chars} | {c.upper() for c in chars}
        return frozenset(map(ord, chars))


def _mover(edges: list[tuple[int, frozenset | None, int]]) -> tuple[Callable, Callable]:
    """Functions that add what can be reached freely, and that follow a byte."""
    free, over = defaultdict(list), defaultdict(list)
    for a, chars, b in edges:
        if chars is None:
            free[a].append(b)
        else:
            over[a].append((chars, b))

    def reach(states: set) -> frozenset:
        found, new = set(states), list(states)
        while new:
            more = [b for b in free[new.pop()] if b not in found]
            found.update(more)
            new += more
        return frozenset(found)

    def move(states: frozenset, byte: int) -> frozenset:
        return reach({b for a in states for chars, b in over[a] if byte in chars})

    return reach, move


@dataclass
class Automaton:
    """Transitions of each state for each byte and END, and what it reports."""

    table: np.ndarray
    reports: list

    @classmethod
    def of(cls, start: Hashable, step: Callable, report: Callable, alike: np.ndarray) -> Automaton:
        """All states reachable from ``start``; equal ones are merged.  Bytes
        that ``alike`` gives one number have equal transitions."""
        _, examples = np.unique(alike, return_index=True)
        numbers, states, table = {start: 0}, [start], []
        for state in states:
            row = []
            for byte in examples:
                after = step(state, int(byte))
                if after not in numbers:
                    numbers[after] = len(states)
                    states.append(after)
                row.append(numbers[after])
            table.append(row)
        table = np.array(table)
        reports = [report(s) for s in states]
        # Split groups of states until those of a group go to equal groups.
        known = {r: k for k, r in enumerate(dict.fromkeys(reports))}
        group, count = np.array([known[r] for r in reports]), 0
        while group.max() + 1 > count:
            count = group.max() + 1
            _, first, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            group = group.ravel()
        # The start gets number 0.
        swap = np.arange(len(first))
        swap[[0, group[0]]] = swap[[group[0], 0]]
        order = first[swap]
        return cls(swap[group[table[order]]][:, alike], [reports[k] for k in order])


def _alike(sets: list[frozenset]) -> np.ndarray:
    """Numbers for bytes and END, equal for those that no set tells apart."""
    held = np.array([[b in s for s in sets] for b in range(END + 1)])
    return np.unique(held, axis=0, return_inverse=True)[1].ravel()


BEGINS, ENDS = "begins", "ends"


def _one_rule(rule: Rule) -> tuple[Automaton, Automaton | None]:
    """Of a rule, the automaton that finds its runs and the one that reads its
    head backwards."""
    head = Expression(rule.head, rule.either_case)
    run = Expression(rule.run).edges[0][1]
    alike = _alike([run, *(chars for _, chars, _ in head.edges if chars)])
    backwards = None
    if rule.head:
        reach, move = _mover([(b, chars, a) for a, chars, b in head.edges])
        backwards = Automaton.of(reach({head.end}), move, lambda s: (bool(s), head.start in s), alike)
    # Runs without a head are everywhere: only those long enough count as begun.
    last = head.end
    for _ in range(1 if rule.head else rule.least):
        head.join(last, run, done := head.new())
        last = done
    reach, move = _mover(head.edges)
    begin = reach({head.start})

    def step(state: tuple[frozenset, str | None], byte: int) -> tuple[frozenset, str | None]:
        live, report = state[0], None
        if done in live:
            if byte in run:
                return live, None
            live, report = begin, ENDS
        live = move(live, byte) | begin
        return (frozenset([done]), BEGINS) if done in live else (live, report)

    return Automaton.of((begin, None), step, lambda s: s[1], alike), backwards


class Scanner:
    """All rules as one automaton."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        singles = [_one_rule(r) for r in rules]
        tables = [a.table.tolist() for a, _ in singles]
        alike = np.unique(np.concatenate([a.table for a, _ in singles]).T, axis=0, return_inverse=True)[1].ravel()
        whole = Automaton.of(
            (0,) * len(rules), lambda states, byte: tuple(t[s][byte] for t, s in zip(tables, states)),
            lambda states: tuple((k, r) for k, (s, (a, _)) in enumerate(zip(states, singles)) if (r := a.reports[s])), alike)
        # Each state is the list of the states after it, then what it reports.
        self.states: list[list] = [[] for _ in whole.reports]
        for state, after, report in zip(self.states, whole.table.tolist(), whole.reports):
            state += [self.states[a] for a in after]
            state.append(report)
        self.backwards = [b and (b.table.tolist(), b.reports) for _, b in singles]

    def _head(self, rule: int, raw: bytes, end: int, least: int) -> int:
        """Where the longest head that ends at ``end`` begins."""
        table, reports = self.backwards[rule]
        state, begin = 0, end
        for at in range(end - 1, least - 1, -1):
            state = table[state][raw[at]]
            alive, whole = reports[state]
            if not alive:
                break
            if whole:
                begin = at
        return begin

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end of each secret in code points, by start and then
        in the order of the rules."""
        raw = (text or "").encode()
        found = []
        runs, free = [0] * len(self.rules), [0] * len(self.rules)
        state = self.states[0]
        for at, byte in enumerate(chain(raw, (END,))):
            state = state[byte]
            if state[-1]:
                for k, report in state[-1]:
                    rule = self.rules[k]
                    if report == BEGINS:
                        runs[k] = at if rule.head else at + 1 - rule.least
                        continue
                    if at - runs[k] >= rule.least:
                        found.append((self._head(k, raw, runs[k], free[k]) if rule.head else runs[k], k, at))
                    free[k] = at
        if len(raw) == len(text or ""):
            return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]
        places, chars, last = {}, 0, 0
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            chars += len(raw[last:place].decode())
            places[place], last = chars, place
        return [(self.rules[k].kind, places[start], places[end]) for start, k, end in sorted(found)]


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner of these rules, built once in each Python process."""
    return Scanner(rules)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))


def find_secrets(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind``, ``start`` and ``end`` (exclusive, in code points) of each
    secret of a text, ordered by start and then as the rules are; null and
    empty texts have none.  Spans of different rules may overlap."""

    def find(texts: pa.Array) -> pa.Array:
        scan = scanner(rules)
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in scan.find(t.as_py())] for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, SPANS)(text)
