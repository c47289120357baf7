"""Sort keys with the NULL placement of the published results.

NULL sorts as the largest value: last when ascending, first when
descending.  Spark's plain ``asc``/``desc`` place NULL the other way, so
every sort in the library states its placement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def up(name: str | Column) -> Column:
    """Ascending, NULL last."""
    return F.asc_nulls_last(name) if isinstance(name, str) else name.asc_nulls_last()


def down(name: str | Column) -> Column:
    """Descending, NULL first."""
    return F.desc_nulls_first(name) if isinstance(name, str) else name.desc_nulls_first()
