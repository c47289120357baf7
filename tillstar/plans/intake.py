"""What each delivered sales file brings, judged by what was known on its arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.deliveries import of_kind, valid_rows
from tillstar.sources.warehouse import Warehouse, open_warehouse

DELIVERY = ["file_name", "received_at"]


def known_keys(dimension: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Each key of a dimension table or of its valid delivered lines, once:
    the key, ``stored`` (the table has it) and ``since`` (its first delivery)."""
    key = dimension.columns[0]
    stored = dimension.select(key, F.lit(True).alias("stored"), F.lit(None).cast("timestamp").alias("since"))
    delivered = valid_rows(lines, kind).select(key, F.lit(False), "received_at")
    return stored.union(delivered).where(F.col(key).isNotNull()).groupBy(key).agg(
        F.bool_or("stored").alias("stored"), F.min("since").alias("since"))


def acceptance(warehouse: Warehouse) -> DataFrame:
    """One row for each sales file and time of arrival: ``data_lines``,
    ``valid_lines`` and, over the valid lines, ``total_sales``,
    ``first_order_date``, ``last_order_date``, ``unknown_customer_lines`` and
    ``unknown_product_lines``.

    A key is unknown if neither the dimension table has it nor a valid line
    delivered by then.  Files that arrive later change nothing.  The lines are
    reduced to one row for each file, customer and product before keys are
    looked up, so a customer with very many lines is no hot key.
    """
    lines = warehouse.inbound
    sales = of_kind(lines, "sales")
    found = (valid_rows(lines, "sales").groupBy(*DELIVERY, "customer_key", "product_key")
             .agg(F.count("*").alias("n"), F.sum("sales_amount").alias("sales"),
                  F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    for kind, dimension in (("customer", warehouse.customers), ("product", warehouse.products)):
        key = f"{kind}_key"
        known = F.col("stored") | F.coalesce(F.col("since") <= F.col("received_at"), F.lit(False))
        found = (found.join(known_keys(dimension, lines, f"{kind}s"), key, "left")
                 .withColumn(f"unknown_{kind}", F.col(key).isNotNull() & ~F.coalesce(known, F.lit(False)))
                 .drop("stored", "since"))
    none = F.lit(0).cast("long")
    valid = found.groupBy(*DELIVERY).agg(
        F.sum("n").alias("valid_lines"), F.sum("sales").alias("total_sales"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        *[F.sum(F.when(F.col(f"unknown_{kind}"), F.col("n")).otherwise(none)).alias(f"unknown_{kind}_lines")
          for kind in ("customer", "product")])
    files = sales.groupBy(*DELIVERY).agg(F.count_if(F.col("line_no") != 1).alias("data_lines"))
    return files.join(valid, DELIVERY, "left").select(
        *DELIVERY, "data_lines", F.coalesce("valid_lines", none).alias("valid_lines"), "total_sales",
        "first_order_date", "last_order_date",
        *[F.coalesce(c, none).alias(c) for c in ("unknown_customer_lines", "unknown_product_lines")])


def delivery_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to accept each delivered sales file (see :func:`acceptance`)."""
    return acceptance(open_warehouse(spark, data_dir))
