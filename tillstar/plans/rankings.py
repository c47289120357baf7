"""Rankings of products and customers by revenue.

Products are ranked by name, so keys that share a name merge, and the
ranking starts from the order lines, so a product that never sold cannot
appear.  Every ranking has a full tie-break: revenue (NULL as the largest
value), then the grouping columns ascending with NULL last.  ``n`` is the
number of rows kept; ranks are positions 1..n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.ordering import down, up
from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.operators.ranking import top_n, top_n_per_group
from tillstar.sources.warehouse import open_warehouse


def _revenue_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = open_warehouse(spark, data_dir)
    return measure_by_dimension(wh.sales, wh.products, "product_key", ["product_name"],
                                [Measure("total_revenue", "sum", "sales_amount")])


def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue."""
    return top_n(_revenue_by_name(spark, data_dir),
                 [down("total_revenue"), up("product_name")], n)


def top_products_ranked(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``top_products`` with positions in ``rank_product``."""
    return top_n(_revenue_by_name(spark, data_dir),
                 [down("total_revenue"), up("product_name")], n, "rank_product")


def bottom_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue (NULL revenue
    sorts last)."""
    return top_n(_revenue_by_name(spark, data_dir),
                 [up("total_revenue"), up("product_name")], n)


def bottom_products_ranked(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``bottom_products`` with positions; 1 is the lowest revenue."""
    return top_n(_revenue_by_name(spark, data_dir),
                 [up("total_revenue"), up("product_name")], n, "rank_product")


def top_customers_ranked(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customer-side (key, first, last name)
    groups with positions in ``rank``; unmatched lines form one group."""
    wh = open_warehouse(spark, data_dir)
    spend = measure_by_dimension(wh.sales, wh.customers, "customer_key",
                                 ["customer_key", "first_name", "last_name"],
                                 [Measure("total_sales", "sum", "sales_amount")])
    return top_n(spend, [down("total_sales"), up("customer_key"), up("first_name"), up("last_name")],
                 n, "rank")


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue product names within each category."""
    wh = open_warehouse(spark, data_dir)
    revenue = measure_by_dimension(wh.sales, wh.products, "product_key",
                                   ["category", "product_name"],
                                   [Measure("total_revenue", "sum", "sales_amount")])
    return top_n_per_group(revenue, ["category"], [down("total_revenue"), up("product_name")],
                           n, "rank_product")


def top_customers_per_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-spending customers within each customer country."""
    wh = open_warehouse(spark, data_dir)
    spend = measure_by_dimension(wh.sales, wh.customers, "customer_key",
                                 ["country", "customer_key", "first_name", "last_name"],
                                 [Measure("total_sales", "sum", "sales_amount")])
    return top_n_per_group(spend, ["country"],
                           [down("total_sales"), up("customer_key"), up("first_name"), up("last_name")],
                           n, "rank")


_NAME_REVENUE = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({_NAME_REVENUE})
ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

TOP_PRODUCTS_RANKED_SQL = f"""
SELECT product_name, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST)
            AS BIGINT) AS rank_product
FROM ({_NAME_REVENUE}) QUALIFY rank_product <= 5
"""

BOTTOM_PRODUCTS_SQL = f"""
SELECT * FROM ({_NAME_REVENUE})
ORDER BY total_revenue ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 5
"""

BOTTOM_PRODUCTS_RANKED_SQL = f"""
SELECT product_name, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue ASC NULLS LAST, product_name ASC NULLS LAST)
            AS BIGINT) AS rank_product
FROM ({_NAME_REVENUE}) QUALIFY rank_product <= 5
"""

TOP_CUSTOMERS_RANKED_SQL = """
SELECT customer_key, first_name, last_name, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, customer_key ASC NULLS LAST,
                                        first_name ASC NULLS LAST, last_name ASC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
      GROUP BY c.customer_key, c.first_name, c.last_name)
QUALIFY rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product_name, total_revenue,
       CAST(row_number() OVER (PARTITION BY category
                               ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST)
            AS BIGINT) AS rank_product
FROM (SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY p.category, p.product_name)
QUALIFY rank_product <= 3
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, customer_key, first_name, last_name, total_sales,
       CAST(row_number() OVER (PARTITION BY country
                               ORDER BY total_sales DESC NULLS FIRST, customer_key ASC NULLS LAST,
                                        first_name ASC NULLS LAST, last_name ASC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT c.country, c.customer_key, c.first_name, c.last_name,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
      GROUP BY c.country, c.customer_key, c.first_name, c.last_name)
QUALIFY rank <= 3
"""
