"""End-to-end runs of the two analysis scripts.

Each run stores every result set of its script as Parquet and returns one row
per result set: its position in the script, its name, its number of rows and
where it lies.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import explore, parts, rankings, reports, segments, trends, warehouse
from tillstar.session import fresh_dir

Step = tuple[str, Callable[[SparkSession, str], DataFrame]]

EXPLORATION_STEPS: list[Step] = [
    ("table_listing", warehouse.folder_listing),
    ("column_inventory", warehouse.column_inventory),
    ("distinct_countries", explore.distinct_countries),
    ("product_hierarchy", explore.product_hierarchy),
    ("order_date_range", explore.order_date_range),
    ("customer_age_range", explore.customer_age_range),
    ("total_sales", explore.total_sales),
    ("items_sold", explore.items_sold),
    ("avg_selling_price", explore.avg_selling_price),
    ("order_counts", explore.order_counts),
    ("product_count", explore.product_count),
    ("customer_count", explore.customer_count),
    ("ordering_customer_count", explore.ordering_customer_count),
    ("key_metrics", explore.key_metrics),
    ("customers_by_country", explore.customers_by_country),
    ("customers_by_gender", explore.customers_by_gender),
    ("products_by_category", explore.products_by_category),
    ("avg_cost_by_category", explore.avg_cost_by_category),
    ("revenue_by_category", explore.revenue_by_category),
    ("revenue_by_customer", explore.revenue_by_customer),
    ("items_by_country", explore.items_by_country),
    ("top_products", rankings.top_products),
    ("top_products_ranked", rankings.top_products_ranked),
    ("bottom_products", rankings.bottom_products),
    ("bottom_products_ranked", rankings.bottom_products_ranked),
    ("top_customers_ranked", rankings.top_customers_ranked),
]

ANALYSIS_STEPS: list[Step] = [
    ("sales_by_year", trends.sales_by_year),
    ("sales_by_month", trends.sales_by_month),
    ("running_sales", trends.running_sales),
    ("product_yearly_performance", trends.product_yearly_performance),
    ("category_share", parts.category_share),
    ("product_cost_segments", segments.product_cost_segments),
    ("customer_segments", segments.customer_segments),
    ("report_customers", reports.report_customers),
    ("report_products", reports.report_products),
]


def run_steps(spark: SparkSession, data_dir: str, steps: list[Step],
              out_dir: str | None = None) -> DataFrame:
    """Store every step's result set as Parquet in ``out_dir/<result_set>``
    and return ``step, result_set, row_count, path``.

    ``out_dir`` must not hold such results yet; by default it is a new folder
    in the shared folder.
    """
    out_dir = out_dir or fresh_dir(spark, "script-run")
    counted = []
    for i, (name, fn) in enumerate(steps):
        path = os.path.join(out_dir, name)
        fn(spark, data_dir).write.mode("errorifexists").parquet(path)
        counted.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i + 1).cast("bigint").alias("step"), F.lit(name).alias("result_set"), "row_count",
            F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, counted)


def exploration_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploration script end to end: table listing, column profile,
    dimension and date exploration, measures, magnitude and rankings."""
    return run_steps(spark, data_dir, EXPLORATION_STEPS, out_dir)


def advanced_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis script end to end: trends, running totals, yearly
    performance, part-to-whole, segmentation and both reports."""
    return run_steps(spark, data_dir, ANALYSIS_STEPS, out_dir)
