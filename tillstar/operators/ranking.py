"""Top-n selections, over a whole result or within each group.

``top_n`` sorts with a limit, which Spark plans as ``TakeOrderedAndProject``:
every task keeps only its best ``n`` rows and one task merges them, so no
full sort or shuffle of the input happens.  Positions are numbered on the
``n`` surviving rows only.

``top_n_per_group`` filters ``row_number() <= n`` over a window partitioned
by the group.  Spark inserts a partial ``WindowGroupLimit`` before the
window's shuffle, so each task forwards at most ``n`` rows per group and a
group holding a third of all rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (which must fully order the rows),
    optionally numbered 1..n in ``rank_col``, returned in that order."""
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    # At most n rows reach this single-partition window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")) \
        .orderBy(F.col(rank_col))


def top_n_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int,
                    rank_col: str) -> DataFrame:
    """The first ``n`` rows of each ``partition`` group by ``order``,
    numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("bigint")))
