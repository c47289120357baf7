"""Part-to-whole shares on aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numbers import percent_text


def with_share(df: DataFrame, part: str, whole_out: str, percent_out: str,
               within: list[str] | None = None) -> DataFrame:
    """Add the total of ``part`` (over all rows, or within ``within``
    groups) as ``whole_out`` and the exact text percentage as ``percent_out``.

    Input rows are already aggregated (one per category, country, ...), so
    the window holds one row per group member.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return (df.withColumn(whole_out, F.sum(part).over(w))
              .withColumn(percent_out, percent_text(F.col(part), F.col(whole_out))))
