"""Fingerprints by Order MinHash, whose likeness follows edit distance.

A text is taken as its k-grams, numbered by occurrence so that repeats count.
Each of SKETCHES permutations selects the TUPLE smallest; kept in the order
in which they stand in the text, they are hashed to one coordinate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

GRAM = 5
TUPLE = 2
SKETCHES = 48
_ODD = (np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
    np.uint32)[:, None] | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint32(16)) * np.uint32(0x7FEB352D)
    x = (x ^ x >> np.uint32(15)) * np.uint32(0x846CA68B)
    return x ^ x >> np.uint32(16)


def fingerprint(text: str | None) -> str:
    """The signature as SKETCHES times eight hexadecimal digits.  A text
    shorter than a k-gram is one k-gram; null counts as empty."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    size = min(GRAM, len(chars))
    grams = np.zeros(len(chars) - size + 1, np.uint32)
    for k in range(size):
        grams = _mix(grams + chars[k:k + len(grams)]) + np.uint32(k + 1)
    # Number equal grams from left to right.
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    index = np.arange(len(grams))
    first = np.append(True, ranked[1:] != ranked[:-1])
    number = np.empty(len(grams), np.uint32)
    number[order] = index - np.maximum.accumulate(np.where(first, index, 0))
    keys = _mix(grams + number * np.uint32(0x9E3779B1))
    places = _smallest(keys)
    places.sort(axis=1)
    coordinates = np.zeros(SKETCHES, np.uint32)
    for k in range(places.shape[1]):
        coordinates = _mix(coordinates * np.uint32(31) + keys[places[:, k]] + np.uint32(k))
    return coordinates.astype(">u4").tobytes().hex()


def _smallest(keys: np.ndarray) -> np.ndarray:
    """For each permutation, the places of the smallest keys."""
    count = min(TUPLE, len(keys))
    best = np.empty((SKETCHES, 0), np.int64)
    rows = np.arange(SKETCHES)[:, None]
    for start in range(0, len(keys), 8192):
        ranks = keys[None, start:start + 8192] * _ODD
        found = []
        for _ in range(min(count, ranks.shape[1])):
            at = ranks.argmin(axis=1)[:, None]
            found.append(at + start)
            ranks[rows, at] = np.iinfo(np.uint32).max
        best = np.concatenate([best, *found], axis=1)
        if best.shape[1] > count:
            order = np.argsort(keys[best] * _ODD, axis=1, kind="stable")[:, :count]
            best = np.take_along_axis(best, order, axis=1)
    return best


@F.arrow_udf(StringType())
def order_minhash(text: pa.Array) -> pa.Array:
    """The Order MinHash fingerprint of a text column."""
    return pa.array([fingerprint(t.as_py()) for t in text], pa.string())


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of coordinates, 0 to 1, on which two fingerprints agree."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), F.lit(0), lambda n, k: n + F.when(
        F.substring(a, k * 8 + 1, 8) == F.substring(b, k * 8 + 1, 8), 1).otherwise(0))
    return same / F.lit(float(SKETCHES))
