"""Positions and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import fresh_dir


def with_running_total(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (1, 2, ...), ``running`` (the sum of ``value`` up to and
    with the row) and ``whole`` (the sum over all rows), all long.

    ``order`` must fully order the rows.  They are divided into ranges of that
    order and written so, since a second evaluation might divide them elsewhere.
    Each range is then numbered by itself, on top of what the ranges before it
    hold; those are a row for each range.
    """
    path = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.schema(f"{_ddl(df)}, _range int").parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    ranges = (ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), none).alias("_rows_before"),
                      F.coalesce(F.sum("_sum").over(earlier), none).alias("_sum_before"),
                      F.coalesce(F.sum("_sum").over(Window.partitionBy()), none).alias("whole")))
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_row", F.row_number().over(within)).withColumn("_so_far", F.sum(value).over(so_far))
            .join(F.broadcast(ranges), "_range")
            .select(*df.columns, (F.col("_rows_before") + F.col("_row")).alias("position"),
                    (F.col("_sum_before") + F.coalesce("_so_far", none)).alias("running"), "whole"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
