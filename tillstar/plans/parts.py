"""Part-to-whole analyses: each member's share of revenue as text.

Shares are computed exactly on integer sums (see
``tillstar.functions.numbers.percent_text``).  All order lines count,
dated or not; unmatched lines fall in the dimension's NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.operators.share import with_share
from tillstar.sources.warehouse import open_warehouse


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product category's revenue, the grand total and its share."""
    wh = open_warehouse(spark, data_dir)
    by_category = measure_by_dimension(wh.sales, wh.products, "product_key", ["category"],
                                       [Measure("category_sales", "sum", "sales_amount")])
    return with_share(by_category, "category_sales", "total_sales", "percent_sales") \
        .select("category", "category_sales", "total_sales", "percent_sales")


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer country's revenue, the grand total and its share."""
    wh = open_warehouse(spark, data_dir)
    by_country = measure_by_dimension(wh.sales, wh.customers, "customer_key", ["country"],
                                      [Measure("country_sales", "sum", "sales_amount")])
    return with_share(by_country, "country_sales", "total_sales", "percent_sales") \
        .select("country", "country_sales", "total_sales", "percent_sales")


def subcategory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subcategory's share of its category's revenue."""
    wh = open_warehouse(spark, data_dir)
    by_sub = measure_by_dimension(wh.sales, wh.products, "product_key", ["category", "subcategory"],
                                  [Measure("subcategory_sales", "sum", "sales_amount")])
    return with_share(by_sub, "subcategory_sales", "category_sales", "percent_of_category",
                      within=["category"]) \
        .select("category", "subcategory", "subcategory_sales", "category_sales", "percent_of_category")


def _percent_sql(part: str, whole: str) -> str:
    # Exact hundredths, halves away from zero, for non-negative parts.
    return (f"concat_ws('', CASE WHEN {whole} <> 0 THEN "
            f"CAST((CAST({part} AS HUGEINT) * 20000 + {whole}) // (2 * {whole}) // 100 AS VARCHAR) || '.' || "
            f"lpad(CAST((CAST({part} AS HUGEINT) * 20000 + {whole}) // (2 * {whole}) % 100 AS VARCHAR), 2, '0') "
            f"END, '%')")


CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS category_sales
           FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1),
t AS (SELECT category, category_sales, CAST(sum(category_sales) OVER () AS BIGINT) AS total_sales FROM c)
SELECT category, category_sales, total_sales, {_percent_sql('category_sales', 'total_sales')} AS percent_sales
FROM t
"""

COUNTRY_SHARE_SQL = f"""
WITH c AS (SELECT d.country, CAST(sum(f.sales_amount) AS BIGINT) AS country_sales
           FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key GROUP BY 1),
t AS (SELECT country, country_sales, CAST(sum(country_sales) OVER () AS BIGINT) AS total_sales FROM c)
SELECT country, country_sales, total_sales, {_percent_sql('country_sales', 'total_sales')} AS percent_sales
FROM t
"""

SUBCATEGORY_SHARE_SQL = f"""
WITH s AS (SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS subcategory_sales
           FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT category, subcategory, subcategory_sales,
             CAST(sum(subcategory_sales) OVER (PARTITION BY category) AS BIGINT) AS category_sales FROM s)
SELECT category, subcategory, subcategory_sales, category_sales,
       {_percent_sql('subcategory_sales', 'category_sales')} AS percent_of_category
FROM t
"""
