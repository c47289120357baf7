"""Measures of the order lines grouped by attributes of a dimension.

The published analyses left-join the fact to a dimension and group by the
dimension's columns.  Written literally, that shuffles every fact row for
the join and again for the grouping, and a customer holding a third of all
lines puts a third of the data into one join task.

:func:`measure_by_dimension` computes the same result by first reducing the
fact to one row per fact key (plus optional fact-side grouping columns such
as the order year), with map-side partial aggregation, and only then
joining those per-key rows to the dimension and regrouping.  The join then
works on key-sized inputs, so no key is hot in it, and the shuffle of the
fact carries partial aggregates instead of lines.

The answer is unchanged because every measure decomposes: a sum, count,
minimum or maximum per key merges into the group's value, and the left
join multiplies a key's partial sums by the number of dimension rows with
that key exactly as it would multiply the lines.  Fact keys that match no
dimension row (and NULL keys) keep NULL dimension columns and so merge into
one NULL group.  Distinct counts of the fact key itself are exact as well,
since per-key rows carry the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """One output measure.

    ``kind`` is ``sum``, ``count`` (non-NULL values), ``min``, ``max`` or
    ``keys`` (number of distinct non-NULL fact keys in the group).
    """

    name: str
    kind: str
    column: str | None = None


def _partial(m: Measure, i: int) -> Column:
    col = F.col(m.column) if m.column else None
    if m.kind == "sum":
        return F.sum(col).alias(f"_p{i}")
    if m.kind == "count":
        return F.count(col).alias(f"_p{i}")
    if m.kind == "min":
        return F.min(col).alias(f"_p{i}")
    if m.kind == "max":
        return F.max(col).alias(f"_p{i}")
    raise ValueError(f"unknown measure kind {m.kind!r}")


def _merge(m: Measure, i: int) -> Column:
    p = F.col(f"_p{i}")
    if m.kind in ("sum", "count"):
        return F.sum(p).alias(m.name)
    if m.kind == "min":
        return F.min(p).alias(m.name)
    if m.kind == "max":
        return F.max(p).alias(m.name)
    if m.kind == "keys":
        return F.count_distinct(F.col("_fk")).alias(m.name)
    raise ValueError(f"unknown measure kind {m.kind!r}")


def per_key(fact: DataFrame, key: str, measures: list[Measure],
            fact_groups: tuple[str, ...] = ()) -> DataFrame:
    """Partial aggregates per fact key (``_fk``) and fact-side groups."""
    partials = [_partial(m, i) for i, m in enumerate(measures) if m.kind != "keys"]
    grouped = fact.groupBy(F.col(key).alias("_fk"), *[F.col(g) for g in fact_groups])
    if partials:
        return grouped.agg(*partials)
    return grouped.agg(F.count(F.lit(1)).alias("_rows"))


def measure_by_dimension(fact: DataFrame, dim: DataFrame, key: str,
                         groups: list[str], measures: list[Measure],
                         fact_groups: tuple[str, ...] = (),
                         dim_key: str | None = None) -> DataFrame:
    """Measures of ``fact`` per dimension-side ``groups`` (and ``fact_groups``).

    Semantics equal ``fact LEFT JOIN dim ON fact.key = dim.key GROUP BY
    dim.groups, fact_groups``: repeated dimension keys count a line once per
    matching row and unmatched lines form the all-NULL group.  A group
    column named like the key is the dimension's key (NULL when unmatched).
    Output columns: ``groups``, ``fact_groups``, then the measures in order.
    """
    dim_key = dim_key or key
    keyed = per_key(fact, key, measures, fact_groups)
    attrs = dim.select(F.col(dim_key).alias("_dk"), *[F.col(g) for g in groups])
    joined = keyed.join(attrs, keyed["_fk"] == attrs["_dk"], "left")
    merged = [_merge(m, i) for i, m in enumerate(measures)]
    return joined.groupBy(*groups, *fact_groups).agg(*merged)
