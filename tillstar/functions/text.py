"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_skip_nulls(*parts: ColumnOrName | str) -> Column:
    """Concatenate, treating NULL parts as empty text.

    ``concat_skip_nulls("first_name", F.lit(" "), "last_name")`` gives
    ``'Bo '`` for a NULL last name and ``' '`` when both names are NULL,
    unlike ``concat`` (NULL) or ``concat_ws(" ", ...)`` (drops the space).
    """
    return F.concat_ws("", *[_col(p) for p in parts])


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    return concat_skip_nulls(first, F.lit(" "), last)
