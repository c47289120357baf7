"""Reorder texts for learning to fill in the middle.

A text is cut into prefix, middle and suffix, and the middle is put last, so
that a model learns to write it from what surrounds it.  One match of the
library ``regex`` keeps the end of every repetition of its unit, which gives
the number of units and the offsets of both cuts at once.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = "(?s:.)"
# Of a hundred texts, so many are reordered; of a hundred of these, so many
# begin with the suffix.
REORDERED, SUFFIX_FIRST = 90, 20

CUT = StructType([StructField("n", LongType()), StructField("form", StringType()),
                  StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                  StructField("output", StringType())])


@cache
def _units(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*+")


def cut(text: str | None, draws: list[int], unit: str = CODE_POINT) -> dict:
    """One text's reordered form; ``draws`` are four random whole numbers, two
    for the cuts, one for whether and one for how the text is reordered."""
    text = text or ""
    whole = _units(unit).fullmatch(text)
    if not whole:
        raise ValueError(f"{unit} repeated doesn't match the whole text")
    ends = whole.ends(1)
    n = len(ends)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= REORDERED:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, second = (ends[k - 1] if k else 0 for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    suffix_first = draws[3] % 100 < SUFFIX_FIRST
    return {"n": n, "form": "spm" if suffix_first else "psm", "prefix_chars": first, "middle_chars": second - first,
            "output": suffix + prefix + middle if suffix_first else prefix + suffix + middle}


def fill_in_middle(text: str | Column, key: str | Column, seed: int = 1, unit: str = CODE_POINT) -> Column:
    """A text's number of units ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``key``, a row's id, and ``seed`` decide the cuts and the form, so every
    run gives the same; rows without a key share their draws.  ``form`` is
    ``psm`` or ``spm`` by the order of the parts, or ``plain`` for a text left
    as it is: an empty or null one, one that holds a mark of the parts, and one
    in ten of the others.  Repeated, ``unit`` has to match every whole text.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])

    def reorder(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), d.as_py(), unit) for t, d in zip(texts, draws)],
                        pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                                   ("middle_chars", pa.int64()), ("output", pa.string())]))

    reorder.__annotations__ = {"texts": pa.Array, "draws": pa.Array, "return": pa.Array}
    return F.arrow_udf(reorder, CUT)(text, draws)


def restored(output: str | Column, form: str | Column) -> Column:
    """The text from which ``output`` was made."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
