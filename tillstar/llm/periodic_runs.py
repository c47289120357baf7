"""Find stretches of a text that repeat a few words over and over.

A suffix tree of the words (built by Ukkonen's algorithm) tells how far two
places agree to the right, that of the reversed words how far to the left.  A
run repeats its smallest rotation, a Lyndon word, and each place has at most
two such words that can be the root of a run: from the place to the next
smaller suffix, with the words ordered one way or the other.  Every candidate
is extended in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# A run has at least so many words and repeats its root at least so many times.
WORDS, TIMES = 6, 4


class SuffixTree:
    """The suffix tree of a list of numbers above 0, ended by 0."""

    def __init__(self, text: list[int]):
        self.text = text = [*text, 0]
        n = len(text)
        # The edge to a node holds text[start:end]; node 0 is the root.
        start, end, link, after = [0], [0], [0], [{}]
        node = edge = length = rest = 0
        for at, word in enumerate(text):
            rest += 1
            last = 0
            while rest:
                if not length:
                    edge = at
                child = after[node].get(text[edge])
                if child is None:
                    after[node][text[edge]] = len(start)
                    start.append(at)
                    end.append(n)
                    link.append(0)
                    after.append(None)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    size = min(end[child], at + 1) - start[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if text[start[child] + length] == word:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    # The edge splits: the rest of it and the new leaf part here.
                    middle, leaf = len(start), len(start) + 1
                    begin = start[child]
                    start += [begin, at]
                    end += [begin + length, n]
                    link += [0, 0]
                    start[child] = begin + length
                    after += [{text[start[child]]: child, word: leaf}, None]
                    after[node][text[begin]] = middle
                    if last:
                        link[last] = middle
                    last = middle
                rest -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - rest + 1
        self.start, self.end, self.after = start, end, after

    def leaves(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of a tour through the tree, and the depth
        at which the tour turned between each and the one before.  Shorter
        texts come before longer ones that begin with them."""
        start, end, after, n = self.start, self.end, self.after, len(self.text)
        order, turns = [], []
        turn = 0
        open_nodes = [(0, 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            if node < 0:  # back at a node from one of its children
                turn = min(turn, depth)
                continue
            if after[node] is None:
                order.append(n - depth - end[node] + start[node])
                turns.append(turn)
                turn = n
                continue
            depth += end[node] - start[node]
            words = sorted(after[node], reverse=not descending)
            if descending and words[0] == 0:
                words = [*words[1:], 0]
            for word in words:  # the last one is visited first
                open_nodes += [(-1, depth), (after[node][word], depth)]
        return np.array(order), np.array(turns)


class CommonPrefixes:
    """How far the suffixes at two places agree: the least depth of the tour
    between their leaves, found in constant time from a table of minima."""

    def __init__(self, order: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [turns.astype(np.int32)]
        while (step := 1 << len(self.minima) - 1) * 2 <= len(order):
            below = self.minima[-1]
            self.minima.append(np.minimum(below[:-step], below[step:]))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different places."""
        a, b = self.rank[a], self.rank[b]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.log2(b - a).astype(np.int64)
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][a[at]], self.minima[k][b[at] - (1 << k)])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, where the next one with a lower rank begins."""
    out, waiting = np.zeros(len(rank), np.int64), []
    for at, r in enumerate(rank.tolist()):
        while waiting and waiting[-1][0] > r:
            out[waiting.pop()[1]] = at
        waiting.append((r, at))
    return out


def _runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs of a list of numbers from 0 on."""
    n = len(words)
    words = (words + 1).tolist()
    tree = SuffixTree(words)
    order, turns = tree.leaves()
    right = CommonPrefixes(order, turns)
    other = np.empty(n + 1, np.int64)
    other[tree.leaves(descending=True)[0]] = np.arange(n + 1)
    del tree
    left = CommonPrefixes(*SuffixTree(words[::-1]).leaves())
    places = np.arange(n)
    found = []
    for rank in (right.rank, other):
        after = _next_smaller(rank)[:n]
        more = right.between(places, after)
        # Place i is place n - i of the reversed words, read to the left.
        less = left.between(n - places, n - after)
        found.append(np.stack([places - less, after + more - places + less, after - places], axis=1))
    found = np.concatenate(found)
    return np.unique(found[found[:, 1] >= np.maximum(WORDS, TIMES * found[:, 2])], axis=0)


def _may_repeat(words: np.ndarray) -> list[np.ndarray]:
    """The stretches of places that can hold runs.  All words of a run occur
    TIMES times in it, so one that occurs less often between two others of its
    kind parts what lies around it."""
    places, stretch = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(places):
        _, number, count = np.unique(stretch * len(words) + words[places], return_inverse=True, return_counts=True)
        enough = count[number] >= TIMES
        before, places = len(places), places[enough]
        stretch = np.cumsum(np.diff(places, prepend=-2) > 1)
        long = np.bincount(stretch)[stretch] >= WORDS if len(places) else enough[:0]
        places, stretch = places[long], stretch[long]
        # Parting further saves little when most places stay.
        if len(places) > 0.9 * before:
            break
    return np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []


def runs(words: list) -> np.ndarray:
    """Start, length and period of every run of ``words``, by start and then
    period.  A run has WORDS words or more, repeats its root TIMES times or
    more, and neither neighbouring word continues it."""
    numbers: dict = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    for places in _may_repeat(coded):
        found.append(_runs(np.unique(coded[places], return_inverse=True)[1]) + [places[0], 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


RUNS = StructType([StructField("runs", ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))),
                   StructField("collapsed", StringType())])


@F.arrow_udf(RUNS)
def _periodic(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        found = runs(words)
        # Dropped words: +1 where a run's second root begins, -1 after the run.
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change)[:-1] == 0
        rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in found.tolist()],
                     "collapsed": b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode()})
    return pa.array(rows, pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                                     ("collapsed", pa.string())]))


def periodic_runs(text: str | Column) -> Column:
    """A text's ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and then period) and the text ``collapsed``: of each run only the
    first root is kept, and words are joined by single spaces.  Words are
    separated by ASCII white space.  Null and empty texts have no runs."""
    return _periodic(text)


def strongest(runs: str | Column) -> Column:
    """The run that repeats its root most often; of equal ones the first, then
    that with the shorter period.  Null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs

    def more(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] > b["length"] * a["period"]

    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))
