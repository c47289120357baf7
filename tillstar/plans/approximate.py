"""Approximate distinct counts and quantiles for very large tables.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna
summaries (``percentile_approx``) merge partially on the map side, so a
group holding a third of all rows still ships only a fixed-size sketch per
task.  With the settings below the distinct estimates have about 1%
standard error and the quantiles lie within a hundredth of a percent of
the group size in rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start, order_year
from tillstar.sources.warehouse import open_warehouse

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer ids per country (NULL country becomes
    ``Unknown`` before grouping); the set of countries is exact."""
    customers = open_warehouse(spark, data_dir).customers
    return (customers.groupBy(F.coalesce("country", F.lit("Unknown")).alias("country"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("total_customers_estimate")))


def approx_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly revenue and estimated distinct buying customer keys."""
    sales = open_warehouse(spark, data_dir).sales.where(F.col("order_date").isNotNull())
    return (sales.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double")
                 .alias("buyers_estimate")))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of an order's earliest date: the number of orders and the
    approximate median, 90th and 99th percentile of order revenue."""
    sales = open_warehouse(spark, data_dir).sales
    orders = (sales.where(F.col("order_number").isNotNull())
              .groupBy("order_number")
              .agg(F.sum("sales_amount").alias("revenue"), F.min("order_date").alias("order_date"))
              .where(F.col("revenue").isNotNull() & F.col("order_date").isNotNull()))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.groupBy(order_year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
            .select("order_year", "order_count",
                    *[F.col("_q")[i].cast("bigint").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))
