"""Exploration of the warehouse: dimensions, dates and headline measures.

Each query takes the Spark session and the warehouse folder and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same result as SQL over
tables named like the warehouse tables; the tests compare both.

One-row measures use a global aggregate, which returns exactly one row even
for an empty input (counts 0, sums and means NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import as_of_date, completed_years
from tillstar.functions.numbers import rounded_mean
from tillstar.functions.ordering import down, up
from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.sources.warehouse import open_warehouse


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer countries, NULL included, compared exactly."""
    return open_warehouse(spark, data_dir).customers.select("country").distinct()


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, subcategory, product_name) triples, sorted
    ascending in code-point order with NULL after every value."""
    return (open_warehouse(spark, data_dir).products
            .select("category", "subcategory", "product_name").distinct()
            .orderBy(up("category"), up("subcategory"), up("product_name")))


PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS LAST, subcategory NULLS LAST, product_name NULLS LAST
"""


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date and the completed years between them."""
    sales = open_warehouse(spark, data_dir).sales
    span = sales.agg(F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date"))
    return span.select("first_order_date", "last_order_date",
                       completed_years("first_order_date", "last_order_date").alias("order_range_years"))


ORDER_DATE_RANGE_SQL = """
SELECT first_order_date, last_order_date,
       CAST(year(last_order_date) - year(first_order_date)
            - CASE WHEN month(last_order_date) < month(first_order_date)
                     OR (month(last_order_date) = month(first_order_date)
                         AND day(last_order_date) < day(first_order_date)) THEN 1 ELSE 0 END
            AS BIGINT) AS order_range_years
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales)
"""


def customer_age_range(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Oldest and youngest birthdates with the age in completed years on
    ``as_of`` (default: today, UTC)."""
    customers = open_warehouse(spark, data_dir).customers
    on = as_of_date(as_of)
    span = customers.agg(F.min("birthdate").alias("oldest_birthdate"),
                         F.max("birthdate").alias("youngest_birthdate"))
    return span.select("oldest_birthdate",
                       completed_years("oldest_birthdate", on).alias("oldest_age"),
                       "youngest_birthdate",
                       completed_years("youngest_birthdate", on).alias("youngest_age"))


CUSTOMER_AGE_RANGE_SQL = """
SELECT oldest_birthdate,
       CAST(year(current_date) - year(oldest_birthdate)
            - CASE WHEN month(current_date) < month(oldest_birthdate)
                     OR (month(current_date) = month(oldest_birthdate)
                         AND day(current_date) < day(oldest_birthdate)) THEN 1 ELSE 0 END AS BIGINT) AS oldest_age,
       youngest_birthdate,
       CAST(year(current_date) - year(youngest_birthdate)
            - CASE WHEN month(current_date) < month(youngest_birthdate)
                     OR (month(current_date) = month(youngest_birthdate)
                         AND day(current_date) < day(youngest_birthdate)) THEN 1 ELSE 0 END AS BIGINT) AS youngest_age
FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers)
"""


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over all order lines (bigint; NULL with no amounts)."""
    return open_warehouse(spark, data_dir).sales.agg(F.sum("sales_amount").alias("total_sales"))


TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"


def items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units over all order lines."""
    return open_warehouse(spark, data_dir).sales.agg(F.sum("quantity").alias("items_sold"))


ITEMS_SOLD_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS items_sold FROM fact_sales"


def avg_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per order line, not weighted by quantity."""
    return open_warehouse(spark, data_dir).sales.agg(F.avg("price").alias("avg_selling_price"))


AVG_SELLING_PRICE_SQL = "SELECT avg(price)::DOUBLE AS avg_selling_price FROM fact_sales"


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carrying an order number, and distinct order numbers."""
    return open_warehouse(spark, data_dir).sales.agg(
        F.count("order_number").alias("total_no_of_orders"),
        F.count_distinct("order_number").alias("unique_no_of_orders"))


ORDER_COUNTS_SQL = """
SELECT count(order_number) AS total_no_of_orders, count(DISTINCT order_number) AS unique_no_of_orders
FROM fact_sales
"""


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product keys of the catalog."""
    return open_warehouse(spark, data_dir).products.agg(
        F.count_distinct("product_key").alias("total_products"))


PRODUCT_COUNT_SQL = "SELECT count(DISTINCT product_key) AS total_products FROM dim_products"


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers by source id (not by key)."""
    return open_warehouse(spark, data_dir).customers.agg(
        F.count_distinct("customer_id").alias("total_customers"))


CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM dim_customers"


def ordering_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer keys on order lines, unmatched keys included."""
    return open_warehouse(spark, data_dir).sales.agg(
        F.count_distinct("customer_key").alias("total_customers"))


ORDERING_CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales"


_METRIC_LABELS = [
    "Total Sales", "Total Quantity", "Average Selling Price", "Total Number of Orders",
    "Unique Number of Orders", "Total Products", "Total Number of Customers",
    "Total Number of Customers who placed orders",
]


def _key_metrics(spark: SparkSession, data_dir: str, corrected: bool) -> DataFrame:
    wh = open_warehouse(spark, data_dir)
    name_col = "measure_name" if corrected else "measuure_name"
    mean_of = "price" if corrected else "quantity"
    # The fact measures roll up from one row per order number (the count of
    # non-NULL order numbers there is the distinct order count), and the
    # distinct customer keys come from their own distinct pass; each step
    # groups or merges partial rows, with no per-line copies.
    by_order = wh.sales.groupBy("order_number").agg(
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"),
        F.sum(mean_of).alias("a_sum"), F.count(mean_of).alias("a_n"),
        F.count("order_number").alias("lines"))
    fact = by_order.agg(
        F.sum("s").cast("double").alias("m0"),
        F.sum("q").cast("double").alias("m1"),
        F.when(F.sum("a_n") > 0, F.sum("a_sum") / F.sum("a_n")).cast("double").alias("m2"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("double").alias("m3"),
        F.count("order_number").cast("double").alias("m4"))
    buyers = (wh.sales.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
              .agg(F.count(F.lit(1)).cast("double").alias("m7")))
    prods = wh.products.agg(F.count_distinct("product_key").cast("double").alias("m5"))
    custs = wh.customers.agg(F.count_distinct("customer_id").cast("double").alias("m6"))

    def stacked(df: DataFrame, idx: list[int]) -> DataFrame:
        pairs = ", ".join(f"'{_METRIC_LABELS[i]}', m{i}" for i in idx)
        return df.selectExpr(f"stack({len(idx)}, {pairs}) AS ({name_col}, measure_value)")

    return (stacked(fact, [0, 1, 2, 3, 4])
            .unionByName(stacked(buyers, [7]))
            .unionByName(stacked(prods, [5]))
            .unionByName(stacked(custs, [6])))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight headline measures as (measuure_name, measure_value) rows.

    Kept as published: the name column is spelled ``measuure_name`` and the
    'Average Selling Price' row is the mean of quantity.
    """
    return _key_metrics(spark, data_dir, corrected=False)


def key_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measures with ``measure_name`` and the price mean."""
    return _key_metrics(spark, data_dir, corrected=True)


def _key_metrics_sql(name_col: str, avg_col: str) -> str:
    return f"""
SELECT 'Total Sales' AS {name_col}, sum(sales_amount)::DOUBLE AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', sum(quantity)::DOUBLE FROM fact_sales
UNION ALL SELECT 'Average Selling Price', avg({avg_col})::DOUBLE FROM fact_sales
UNION ALL SELECT 'Total Number of Orders', count(order_number)::DOUBLE FROM fact_sales
UNION ALL SELECT 'Unique Number of Orders', count(DISTINCT order_number)::DOUBLE FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT product_key)::DOUBLE FROM dim_products
UNION ALL SELECT 'Total Number of Customers', count(DISTINCT customer_id)::DOUBLE FROM dim_customers
UNION ALL SELECT 'Total Number of Customers who placed orders', count(DISTINCT customer_key)::DOUBLE FROM fact_sales
"""


KEY_METRICS_SQL = _key_metrics_sql("measuure_name", "quantity")
KEY_METRICS_CORRECTED_SQL = _key_metrics_sql("measure_name", "price")


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids per country; NULL is relabelled ``Unknown``
    before grouping, so it merges with a real ``Unknown``.  Largest first."""
    customers = open_warehouse(spark, data_dir).customers
    return (customers.groupBy(F.coalesce("country", F.lit("Unknown")).alias("country"))
            .agg(F.count_distinct("customer_id").alias("total_customers"))
            .orderBy(down("total_customers")))


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT coalesce(country, 'Unknown') AS country, count(DISTINCT customer_id) AS total_customers
FROM dim_customers GROUP BY 1 ORDER BY total_customers DESC
"""


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with an id per gender value (NULL its own group)."""
    return (open_warehouse(spark, data_dir).customers
            .groupBy("gender").agg(F.count("customer_id").alias("total_customers")))


CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(customer_id) AS total_customers FROM dim_customers GROUP BY gender
"""


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per raw category; a NULL category is shown as ``Unknown``
    only after grouping, so two ``Unknown`` rows can appear.  Largest first."""
    products = open_warehouse(spark, data_dir).products
    return (products.groupBy("category").agg(F.count("product_id").alias("total_products"))
            .select(F.coalesce("category", F.lit("Unknown")).alias("category"), "total_products")
            .orderBy(down("total_products")))


PRODUCTS_BY_CATEGORY_SQL = """
SELECT coalesce(category, 'Unknown') AS category, total_products
FROM (SELECT category, count(product_id) AS total_products FROM dim_products GROUP BY category)
ORDER BY total_products DESC
"""


def avg_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost per raw category rounded to a whole number (halves away
    from zero, exact), highest first; NULL category shown as ``Unknown``."""
    products = open_warehouse(spark, data_dir).products
    return (products.groupBy("category")
            .agg(F.sum("cost").alias("_total"), F.count("cost").alias("_n"))
            .select(F.coalesce("category", F.lit("Unknown")).alias("category"),
                    rounded_mean("_total", "_n").alias("avg_cost"))
            .orderBy(down("avg_cost")))


AVG_COST_BY_CATEGORY_SQL = """
SELECT coalesce(category, 'Unknown') AS category,
       CAST(CASE WHEN count(cost) = 0 THEN NULL
                 ELSE (2 * sum(cost) + count(cost)) // (2 * count(cost)) END AS BIGINT) AS avg_cost
FROM dim_products GROUP BY category ORDER BY avg_cost DESC NULLS FIRST
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product category; unmatched lines and uncategorized
    products share the NULL group; repeated product keys count a line once
    per matching row."""
    wh = open_warehouse(spark, data_dir)
    return measure_by_dimension(wh.sales, wh.products, "product_key", ["category"],
                                [Measure("total_revenue", "sum", "sales_amount")])


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category
"""


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer-side (customer_key, first_name, last_name),
    highest first with NULL first; all unmatched lines form one NULL row."""
    wh = open_warehouse(spark, data_dir)
    return (measure_by_dimension(wh.sales, wh.customers, "customer_key",
                                 ["customer_key", "first_name", "last_name"],
                                 [Measure("total_sales", "sum", "sales_amount")])
            .orderBy(down("total_sales")))


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_sales DESC NULLS FIRST
"""


def items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per customer country (the column is named ``total_sales``
    as published), largest first with NULL first."""
    wh = open_warehouse(spark, data_dir)
    return (measure_by_dimension(wh.sales, wh.customers, "customer_key", ["country"],
                                 [Measure("total_sales", "sum", "quantity")])
            .orderBy(down("total_sales")))


ITEMS_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country ORDER BY total_sales DESC NULLS FIRST
"""
