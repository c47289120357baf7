"""Series over periods: running totals and comparisons with earlier periods.

These operators work on already aggregated period rows (one row per month
or year, or per entity and year), so each window partition is bounded by
the number of periods, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: str, order: str, out: str,
                  partition: list | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows by
    ``order`` (within ``partition`` if given).  NULL values add nothing."""
    w = Window.orderBy(order) if not partition else Window.partitionBy(*partition).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def previous_row(df: DataFrame, value: str, partition: list[str], order: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order`` within the
    partition (periods without a row are skipped), NULL for the first."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(out, F.lag(value).over(w))


def partition_mean(df: DataFrame, value: str, partition: list[str], out: str) -> DataFrame:
    """Add ``out``: the mean of ``value`` over the whole partition."""
    return df.withColumn(out, F.avg(value).over(Window.partitionBy(*partition)))


def same_period_earlier(df: DataFrame, period: str, value: str, months_back: int,
                        out: str) -> DataFrame:
    """Add ``out``: ``value`` of the period exactly ``months_back`` months
    earlier when that period has a row, else NULL.

    ``period`` holds month starts and is unique.  A self-join on the shifted
    month, so a missing earlier month gives NULL instead of the previous row.
    """
    earlier = df.select(F.add_months(F.col(period), months_back).alias("_period"),
                        F.col(value).alias(out))
    return df.join(earlier, df[period] == earlier["_period"], "left").drop("_period")
