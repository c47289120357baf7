"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared folder: later steps start from it,
    also when executors are lost."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each end of an
    edge (``a`` long, ``b`` long).

    Large-star and small-star steps take turns: each hangs a node's neighbours
    on the smallest of them, first the larger neighbours, then the smaller
    ones.  Edges never grow in number, and when they no longer change, every
    node hangs on the smallest id of its component.

    A node on which many hang has as many edges.  They are joined by a second
    key as well, ``-a``: so the edges are shuffled for the join alone, and
    adaptive execution can split those of one node over several tasks.
    """
    def with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
        return edges.withColumn("k", -F.col("a")).join(least.withColumn("k", -F.col("a")), ["a", "k"])

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "edges")
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        hung = with_least(both, least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        hung = (with_least(hung, least).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least).distinct())
        edges = written(hung, "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
