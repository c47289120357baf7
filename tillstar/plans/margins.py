"""Order lines at the product cost in force when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import utc_date
from tillstar.sources.deliveries import valid_rows
from tillstar.sources.warehouse import open_warehouse

BEGINNING, END = "0001-01-01", "9999-12-31"


def cost_periods(products: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_key``, ``unit_cost`` and the dates from ``first_day`` up to, but
    without, ``next_day`` between which that cost held.

    The product table's cost holds from the beginning (NULL if it has several)
    until the day on which another one is delivered; of several deliveries on
    one UTC day the last one counts.
    """
    first = (products.where("product_key is not null").groupBy("product_key")
             .agg(F.when(F.min("cost") == F.max("cost"), F.min("cost")).alias("unit_cost"))
             .select("product_key", "unit_cost", F.lit(BEGINNING).cast("date").alias("first_day")))
    delivered = (valid_rows(lines, "products").where("product_key is not null")
                 .groupBy("product_key", utc_date("received_at").alias("first_day"))
                 .agg(F.max_by(F.struct("cost"), F.struct("received_at", "file_name", "line_no")).alias("last"))
                 .select("product_key", F.col("last.cost").alias("unit_cost"), "first_day"))
    following = F.lead("first_day", 1, None).over(Window.partitionBy("product_key").orderBy("first_day"))
    return first.union(delivered).withColumn("next_day", F.coalesce(following, F.lit(END).cast("date")))


def order_line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the cost of its product on the order date and the
    gross margin at that cost; both are NULL where a value is missing.

    Periods of a product don't overlap, so each line meets one of them at most.
    Lines of a product that sells a lot join in several tasks, since adaptive
    execution splits them.
    """
    wh = open_warehouse(spark, data_dir)
    sales = wh.sales
    costs = cost_periods(wh.products, wh.inbound).withColumnRenamed("product_key", "costed")
    held = (F.col("product_key") == F.col("costed")) & (F.col("order_date") >= F.col("first_day")) & (
        F.col("order_date") < F.col("next_day"))
    margin = F.col("sales_amount").cast("bigint") - F.col("quantity").cast("bigint") * F.col("unit_cost")
    return sales.join(costs, held, "left").select(*sales.columns, "unit_cost", margin.alias("margin"))
