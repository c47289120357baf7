"""Segmentation: products by cost band, customers by spending segment and
by age group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import as_of_date, completed_months, completed_years
from tillstar.functions.labels import age_group, cost_range, customer_segment
from tillstar.functions.ordering import down
from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.sources.warehouse import open_warehouse


def product_cost_segments(spark: SparkSession, data_dir: str,
                          bounds: tuple[int, int, int] = (100, 500, 1000)) -> DataFrame:
    """Catalog rows per cost band (NULL cost in the top band), largest first."""
    products = open_warehouse(spark, data_dir).products
    return (products.groupBy(cost_range("cost", bounds).alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(down("total_products")))


PRODUCT_COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(product_key) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""


def customer_segments(spark: SparkSession, data_dir: str, min_months: int = 12,
                      vip_spend: int = 5000) -> DataFrame:
    """Customers per spending segment as the analysis defines them: spend
    over all lines (undated too) and lifespan in completed months between
    the first and last dated order.  The unmatched group is classified but
    not counted, so a segment can show 0.  Largest first."""
    wh = open_warehouse(spark, data_dir)
    per_customer = measure_by_dimension(
        wh.sales, wh.customers, "customer_key", ["customer_key"],
        [Measure("total_spending", "sum", "sales_amount"),
         Measure("first_order", "min", "order_date"),
         Measure("last_order", "max", "order_date")])
    lifespan = completed_months("first_order", "last_order")
    return (per_customer
            .groupBy(customer_segment(lifespan, "total_spending", min_months, vip_spend)
                     .alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(down("total_customers")))


def _completed_months_sql(a: str, b: str) -> str:
    return (f"((year({b}) - year({a})) * 12 + month({b}) - month({a}) "
            f"- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


def _completed_years_sql(a: str, b: str) -> str:
    return (f"(year({b}) - year({a}) - CASE WHEN month({b}) < month({a}) OR "
            f"(month({b}) = month({a}) AND day({b}) < day({a})) THEN 1 ELSE 0 END)")


CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS total_spending,
         {_completed_months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM s GROUP BY 1 ORDER BY 2 DESC
"""


def customers_by_age_group(spark: SparkSession, data_dir: str,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """Customer rows with a key per age band on ``as_of`` (NULL birthdate
    in the top band)."""
    customers = open_warehouse(spark, data_dir).customers
    age = completed_years("birthdate", as_of_date(as_of))
    return (customers.groupBy(age_group(age).alias("age_group"))
            .agg(F.count("customer_key").alias("total_customers")))


CUSTOMERS_BY_AGE_GROUP_SQL = f"""
WITH a AS (SELECT customer_key, {_completed_years_sql('birthdate', 'current_date')} AS age FROM dim_customers)
SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and Above' END AS age_group,
       count(customer_key) AS total_customers
FROM a GROUP BY 1
"""
