"""Customer and product reports, their summaries and their publication.

Each report has one row per dimension-side entity that has a dated sale,
plus one row for all lines whose key matches no dimension row.  Results
depend on a reporting date ``as_of`` (default: today, UTC) for ages and
recency.  The published reports keep their original definitions, including
the product report counting order lines as orders and the misspelled top
tier label; the ``*_corrected`` variants fix those and add the measures the
reports promise but omit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.labels import HIGH_PERFORMER, HIGH_PERFORMER_CORRECTED
from tillstar.sources.warehouse import open_warehouse, table_path

UTC_TODAY = "date_from_unix_date(CAST(unix_seconds(current_timestamp()) DIV 86400 AS INT))"


def _date_sql(as_of: dt.date | str | None) -> str:
    """``as_of`` in SQL; None is the UTC date on which a query or view is read."""
    return UTC_TODAY if as_of is None else f"DATE'{as_of}'"


def _months_sql(start: str, end: str) -> str:
    return f"CAST((year({end}) - year({start})) * 12 + month({end}) - month({start}) AS BIGINT)"


# Both reports reduce the dated lines to one row for each key and each value
# that is counted, before they look up which keys the dimension has.  The lines
# of all other keys share the key NULL, where their values are counted once.
# The lines are first dealt into parts of even size: a task that groups what it
# reads of large files would hold nearly as many groups as the files have lines.

def customer_report_sql(sales: str, customers: str, as_of: dt.date | str | None = None,
                        min_months: int = 12, vip_spend: int = 5000, corrected: bool = False) -> str:
    """The customer report over two relations named in SQL (see
    :func:`report_customers`)."""
    on = _date_sql(as_of)
    return f"""
WITH lines AS (SELECT /*+ REBALANCE(order_date) */ * FROM {sales} WHERE order_date IS NOT NULL),
known AS (SELECT DISTINCT customer_key AS buyer FROM {customers}),
orders AS (
  SELECT customer_key, order_number, min(order_date) AS first_order, max(order_date) AS last_order,
         sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
  FROM lines GROUP BY customer_key, order_number),
by_order AS (
  SELECT buyer, count(DISTINCT order_number) AS total_orders, min(first_order) AS first_order, max(last_order) AS last_order,
         sum(total_sales) AS total_sales, sum(total_quantity) AS total_quantity
  FROM orders LEFT JOIN known ON customer_key = buyer GROUP BY buyer),
by_product AS (
  SELECT buyer AS product_buyer, count(DISTINCT product_key) AS total_products
  FROM (SELECT DISTINCT customer_key, product_key FROM lines) LEFT JOIN known ON customer_key = buyer GROUP BY buyer),
people AS (
  SELECT by_order.*, total_products, customer_key, customer_number, concat_ws('', first_name, ' ', last_name) AS customer_name,
         CAST(year({on}) - year(birthdate) - CASE WHEN month({on}) < month(birthdate)
              OR month({on}) = month(birthdate) AND day({on}) < day(birthdate) THEN 1 ELSE 0 END AS BIGINT) AS age
  FROM by_order JOIN by_product ON buyer <=> product_buyer LEFT JOIN {customers} ON buyer = customer_key),
entities AS (
  SELECT customer_key, customer_number, customer_name, age, min(first_order) AS first_order, max(last_order) AS last_order,
         max(total_orders) AS total_orders, sum(total_sales) AS total_sales, max(total_products) AS total_products,
         sum(total_quantity) AS total_quantity, {_months_sql("min(first_order)", "max(last_order)")} AS lifespan_months
  FROM people GROUP BY customer_key, customer_number, customer_name, age)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' ELSE '50 and Above' END AS age_group,
       CASE WHEN lifespan_months >= {min_months} AND total_sales > {vip_spend} THEN 'VIP'
            WHEN lifespan_months >= {min_months} AND total_sales <= {vip_spend} THEN 'Regular' ELSE 'New' END AS customer_segment,
       first_order, last_order,
       {_months_sql("last_order", on)} - CASE WHEN day({on}) < day(last_order) THEN 1 ELSE 0 END AS recency,
       total_orders, total_sales, total_products, lifespan_months,
       CASE WHEN total_orders > 0 THEN total_sales DIV total_orders END AS avg_order_value,
       CASE WHEN lifespan_months = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan_months END AS avg_monthly_value
       {", total_quantity" if corrected else ""}
FROM entities"""


def product_report_sql(sales: str, products: str, as_of: dt.date | str | None = None,
                       high: int = 50000, mid: int = 10000, corrected: bool = False) -> str:
    """The product report over two relations named in SQL (see
    :func:`report_products`)."""
    distinct_orders = """
  JOIN (SELECT product AS ordered_product, count(DISTINCT order_number) AS total_orders
        FROM (SELECT DISTINCT product_key, order_number FROM lines) LEFT JOIN known ON product_key = product
        GROUP BY product) ON product <=> ordered_product""" if corrected else ""
    return f"""
WITH lines AS (SELECT /*+ REBALANCE(order_date) */ * FROM {sales} WHERE order_date IS NOT NULL),
known AS (SELECT DISTINCT product_key AS product FROM {products}),
buyers AS (
  SELECT product_key, customer_key, count(order_number) AS order_lines, min(order_date) AS first_order,
         max(order_date) AS last_order, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
  FROM lines GROUP BY product_key, customer_key),
by_buyer AS (
  SELECT product, count(DISTINCT customer_key) AS total_unique_customers, sum(order_lines) AS order_lines,
         min(first_order) AS first_order, max(last_order) AS last_order,
         sum(total_sales) AS total_sales, sum(total_quantity) AS total_quantity
  FROM buyers LEFT JOIN known ON product_key = product GROUP BY product),
entities AS (
  SELECT product_key, product_name, category, subcategory, cost,
         {"max(total_orders)" if corrected else "sum(order_lines)"} AS total_orders, sum(total_sales) AS total_sales,
         sum(total_quantity) AS total_quantity, max(total_unique_customers) AS total_unique_customers,
         min(first_order) AS first_order, max(last_order) AS last_order,
         {_months_sql("min(first_order)", "max(last_order)")} AS lifespan_months
  FROM by_buyer {distinct_orders} LEFT JOIN {products} ON product = product_key
  GROUP BY product_key, product_name, category, subcategory, cost)
SELECT product_key, product_name, category, subcategory, cost, total_orders, total_sales,
       CASE WHEN total_sales > {high} THEN '{HIGH_PERFORMER_CORRECTED if corrected else HIGH_PERFORMER}'
            WHEN total_sales >= {mid} THEN 'Mid-Performer' ELSE 'Low-Performer' END AS product_segment,
       total_quantity, total_unique_customers, first_order, last_order,
       {_months_sql("last_order", _date_sql(as_of))} AS recency_months,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales DIV total_orders END AS avg_order_revenue,
       CASE WHEN lifespan_months = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan_months END AS avg_monthly_revenue
       {", lifespan_months" if corrected else ""}
FROM entities"""


def customer_report(sales: DataFrame, customers: DataFrame, *args, **options) -> DataFrame:
    """The customer report over DataFrames; the other arguments are those of
    :func:`customer_report_sql`."""
    return sales.sparkSession.sql(customer_report_sql("{sales}", "{customers}", *args, **options), sales=sales, customers=customers)


def product_report(sales: DataFrame, products: DataFrame, *args, **options) -> DataFrame:
    """The product report over DataFrames; the other arguments are those of
    :func:`product_report_sql`."""
    return sales.sparkSession.sql(product_report_sql("{sales}", "{products}", *args, **options), sales=sales, products=products)


def report_customers(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                     min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Customer report: one row per buying customer with profile, age group,
    segment, recency, order and value measures.

    Dated lines only.  ``total_orders`` counts distinct orders,
    ``lifespan_months`` counts calendar months from first to last order,
    ``recency`` completed months from the last order to ``as_of``,
    ``avg_order_value`` truncates (NULL without orders) and
    ``avg_monthly_value`` is the revenue itself when the lifespan is 0.
    """
    wh = open_warehouse(spark, data_dir)
    return customer_report(wh.sales, wh.customers, as_of, min_months, vip_spend)


def report_customers_corrected(spark: SparkSession, data_dir: str,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Customer report with the promised total quantity appended."""
    wh = open_warehouse(spark, data_dir)
    return customer_report(wh.sales, wh.customers, as_of, corrected=True)


def report_products(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                    high: int = 50000, mid: int = 10000) -> DataFrame:
    """Product report: one row per sold product with attributes, revenue
    tier, reach, recency and revenue rates.

    Dated lines only.  As published, ``total_orders`` counts order lines,
    the top tier is labelled ``High-Perfomer`` and ``recency_months``
    counts calendar months to ``as_of``.
    """
    wh = open_warehouse(spark, data_dir)
    return product_report(wh.sales, wh.products, as_of, high, mid)


def report_products_corrected(spark: SparkSession, data_dir: str,
                              as_of: dt.date | str | None = None) -> DataFrame:
    """Product report counting distinct orders, with the tier label spelled
    correctly and the lifespan appended."""
    wh = open_warehouse(spark, data_dir)
    return product_report(wh.sales, wh.products, as_of, corrected=True)


def customer_segment_summary(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Customers and revenue per (segment, age group) of the customer report;
    the unmatched row adds revenue but no customer."""
    report = report_customers(spark, data_dir, as_of)
    return (report.groupBy("customer_segment", "age_group")
            .agg(F.count("customer_key").alias("total_customers"),
                 F.sum("total_sales").alias("total_sales")))


def product_segment_summary(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Products and revenue per revenue tier of the product report."""
    report = report_products(spark, data_dir, as_of)
    return (report.groupBy("product_segment")
            .agg(F.count("product_key").alias("total_products"),
                 F.sum("total_sales").alias("total_sales")))


def customer_lifetime_value(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue per month of lifespan of each customer, and what it comes to in
    a year; one row per row of the customer report."""
    return report_customers(spark, data_dir, as_of).select(
        "customer_key", "customer_number", "customer_name", "age", "total_sales", "lifespan_months", "avg_monthly_value",
        (12 * F.col("avg_monthly_value")).alias("projected_yearly_value"))


def publish_reports(spark: SparkSession, data_dir: str,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Publish both reports as session views and read the customer view back.

    The views ``report_customers`` and ``report_products`` are stored as SQL
    over the folder's tables, so every read sees the tables as they are then.
    """
    sales, customers, products = (f"parquet.`{table_path(data_dir, name)}`"
                                  for name in (schemas.SALES, schemas.CUSTOMERS, schemas.PRODUCTS))
    for name, query in (("report_customers", customer_report_sql(sales, customers, as_of)),
                        ("report_products", product_report_sql(sales, products, as_of))):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table("report_customers")


_CUSTOMER_BASE = """
SELECT c.customer_key, c.customer_number, concat_ws('', c.first_name, ' ', c.last_name) AS customer_name,
       CAST({age} AS BIGINT) AS age,
       count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.product_key) AS total_products, min(f.order_date) AS first_order,
       max(f.order_date) AS last_order, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def _customer_report_sql(extra: str = "") -> str:
    age = ("year(current_date) - year(c.birthdate) - CASE WHEN month(current_date) < month(c.birthdate) OR "
           "(month(current_date) = month(c.birthdate) AND day(current_date) < day(c.birthdate)) THEN 1 ELSE 0 END")
    return f"""
WITH b AS ({_CUSTOMER_BASE.format(age=age)}),
m AS (SELECT *, CAST((year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order)
                     AS BIGINT) AS lifespan_months FROM b)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and Above' END AS age_group,
       CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       first_order, last_order,
       CAST((year(current_date) - year(last_order)) * 12 + month(current_date) - month(last_order)
            - CASE WHEN day(current_date) < day(last_order) THEN 1 ELSE 0 END AS BIGINT) AS recency,
       total_orders, total_sales, total_products, lifespan_months,
       CAST(CASE WHEN total_orders = 0 THEN NULL
                 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
       CASE WHEN lifespan_months = 0 THEN total_sales::DOUBLE
            ELSE total_sales / lifespan_months END AS avg_monthly_value{extra}
FROM m
"""


REPORT_CUSTOMERS_SQL = _customer_report_sql()
REPORT_CUSTOMERS_CORRECTED_SQL = _customer_report_sql(", total_quantity")
PUBLISH_REPORTS_SQL = REPORT_CUSTOMERS_SQL


def _product_report_sql(corrected: bool) -> str:
    orders = "count(DISTINCT f.order_number)" if corrected else "count(f.order_number)"
    top = "High-Performer" if corrected else "High-Perfomer"
    extra = ", lifespan_months" if corrected else ""
    return f"""
WITH b AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         {orders} AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT f.customer_key) AS total_unique_customers,
         min(f.order_date) AS first_order, max(f.order_date) AS last_order
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
m AS (SELECT *, CAST((year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order)
                     AS BIGINT) AS lifespan_months FROM b)
SELECT product_key, product_name, category, subcategory, cost, total_orders, total_sales,
       CASE WHEN total_sales > 50000 THEN '{top}' WHEN total_sales >= 10000 THEN 'Mid-Performer'
            ELSE 'Low-Performer' END AS product_segment,
       total_quantity, total_unique_customers, first_order, last_order,
       CAST((year(current_date) - year(last_order)) * 12 + month(current_date) - month(last_order)
            AS BIGINT) AS recency_months,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT)
           AS avg_order_revenue,
       CASE WHEN lifespan_months = 0 THEN total_sales::DOUBLE
            ELSE total_sales / lifespan_months END AS avg_monthly_revenue{extra}
FROM m
"""


REPORT_PRODUCTS_SQL = _product_report_sql(False)
REPORT_PRODUCTS_CORRECTED_SQL = _product_report_sql(True)

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, age_group, count(customer_key) AS total_customers,
       CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM ({REPORT_CUSTOMERS_SQL}) GROUP BY 1, 2
"""

PRODUCT_SEGMENT_SUMMARY_SQL = f"""
SELECT product_segment, count(product_key) AS total_products, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM ({REPORT_PRODUCTS_SQL}) GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_key, customer_number, customer_name, age, total_sales, lifespan_months, avg_monthly_value,
       12 * avg_monthly_value AS projected_yearly_value
FROM ({REPORT_CUSTOMERS_SQL})
"""
