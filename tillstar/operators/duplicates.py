"""Repeated rows and repeated keys.

Both work by grouping on the full row, which Spark pre-aggregates on the
map side: a row repeated a billion times still reaches its reducer as one
partial count per task.  NULL equals NULL in grouping, so rows that differ
only by being NULL in the same columns count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each distinct row once, with the number of its copies.

    Most rows have no copy, so a task that groups what it reads of large files
    would hold all their rows.  They are dealt into parts of even size first;
    the copies of a frequent row may lie in several parts.
    """
    part = "_part"
    while part in df.columns:
        part += "_"
    even = df.withColumn(part, F.hash(*df.columns)).hint("rebalance", part)
    return even.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def repeated_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each distinct row that occurs at least twice, with its number of copies."""
    return counted_rows(df, copies_col).where(F.col(copies_col) >= 2)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys on two or more rows: ``key_value, row_count,
    distinct_rows`` (distinct full rows among them; 1 means pure copies)."""
    rows = (df.where(F.col(key).isNotNull())
              .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (rows.groupBy(F.col(key).alias("key_value"))
                .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("row_count") >= 2))
