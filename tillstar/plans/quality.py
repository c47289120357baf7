"""Data quality of the order lines and the dimensions, and the per-order
summary.

The warehouse declares no constraints, so repeated rows, repeated keys,
unknown keys and inconsistent amounts are expected; these queries measure
them.  Key matching is done on per-key aggregates (one row per distinct key
with its line count and revenue), never by shuffling every line against
the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.duplicates import counted_rows, repeated_keys, repeated_rows
from tillstar.sources.warehouse import open_warehouse

_PROFILE_COLUMNS = [
    "total_lines", "undated_lines", "null_amount_lines", "null_customer_lines",
    "unmatched_customer_lines", "null_product_lines", "unmatched_product_lines",
    "repeated_lines", "amount_mismatch_lines",
]


def _orphans(sales: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Per non-NULL fact key that no dimension row has: line count and revenue."""
    per_key = (sales.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("missing_key"))
               .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").alias("revenue")))
    dim_keys = dim.select(F.col(key).alias("_dk")).where(F.col("_dk").isNotNull())
    return per_key.join(dim_keys, per_key["missing_key"] == dim_keys["_dk"], "left_anti")


def sales_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting undated lines, missing amounts and keys, unknown
    keys, repeated lines and lines whose amount differs from quantity times
    price."""
    wh = open_warehouse(spark, data_dir)
    sales = wh.sales
    mismatch = (F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
                & F.col("price").isNotNull()
                & (F.col("sales_amount").cast("bigint")
                   != F.col("quantity").cast("bigint") * F.col("price").cast("bigint")))
    # One grouping by the full row gives the repeated lines (rows minus
    # distinct rows) and, weighted by each distinct row's copies, every
    # other line count, so the fact is scanned once for all of them.
    rows = counted_rows(sales, "_n")

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    base = rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_lines"),
        lines_where(F.col("order_date").isNull()).alias("undated_lines"),
        lines_where(F.col("sales_amount").isNull()).alias("null_amount_lines"),
        lines_where(F.col("customer_key").isNull()).alias("null_customer_lines"),
        lines_where(F.col("product_key").isNull()).alias("null_product_lines"),
        lines_where(mismatch).alias("amount_mismatch_lines"),
        F.count(F.lit(1)).alias("_distinct"))
    unmatched_c = _orphans(sales, wh.customers, "customer_key") \
        .agg(F.coalesce(F.sum("line_count"), F.lit(0)).alias("unmatched_customer_lines"))
    unmatched_p = _orphans(sales, wh.products, "product_key") \
        .agg(F.coalesce(F.sum("line_count"), F.lit(0)).alias("unmatched_product_lines"))

    def pairs(df: DataFrame, names: list[str]) -> DataFrame:
        body = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {body}) AS (metric, value)")

    stacked = (pairs(base, ["total_lines", "undated_lines", "null_amount_lines", "null_customer_lines",
                            "null_product_lines", "amount_mismatch_lines", "_distinct"])
               .unionByName(pairs(unmatched_c, ["unmatched_customer_lines"]))
               .unionByName(pairs(unmatched_p, ["unmatched_product_lines"])))
    wide = stacked.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n)
                         for n in ["total_lines", "undated_lines", "null_amount_lines",
                                   "null_customer_lines", "unmatched_customer_lines",
                                   "null_product_lines", "unmatched_product_lines",
                                   "amount_mismatch_lines", "_distinct"]])
    return (wide.withColumn("repeated_lines", F.col("total_lines") - F.col("_distinct"))
            .select(*_PROFILE_COLUMNS))


SALES_QUALITY_PROFILE_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_lines,
       count(*) FILTER (WHERE sales_amount IS NULL) AS null_amount_lines,
       count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_lines,
       count(*) FILTER (WHERE customer_key IS NOT NULL
                        AND customer_key NOT IN (SELECT customer_key FROM dim_customers
                                                 WHERE customer_key IS NOT NULL)) AS unmatched_customer_lines,
       count(*) FILTER (WHERE product_key IS NULL) AS null_product_lines,
       count(*) FILTER (WHERE product_key IS NOT NULL
                        AND product_key NOT IN (SELECT product_key FROM dim_products
                                                WHERE product_key IS NOT NULL)) AS unmatched_product_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS repeated_lines,
       count(*) FILTER (WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
                        AND sales_amount <> CAST(quantity AS BIGINT) * price) AS amount_mismatch_lines
FROM fact_sales
"""


def orphan_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product keys on order lines that no dimension row has,
    with their line counts and revenue."""
    wh = open_warehouse(spark, data_dir)
    customers = _orphans(wh.sales, wh.customers, "customer_key").select(
        F.lit("customer").alias("key_kind"), "missing_key", "line_count", "revenue")
    products = _orphans(wh.sales, wh.products, "product_key").select(
        F.lit("product").alias("key_kind"), "missing_key", "line_count", "revenue")
    return customers.unionByName(products)


ORPHAN_SALES_KEYS_SQL = """
SELECT 'customer' AS key_kind, customer_key AS missing_key, count(*) AS line_count,
       CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales WHERE customer_key IS NOT NULL
  AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
GROUP BY customer_key
UNION ALL
SELECT 'product', product_key, count(*), CAST(sum(sales_amount) AS BIGINT)
FROM fact_sales WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
GROUP BY product_key
"""


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys on two or more rows, with how many distinct full rows
    they carry (1 means pure copies)."""
    wh = open_warehouse(spark, data_dir)
    customers = repeated_keys(wh.customers, "customer_key") \
        .select(F.lit("dim_customers").alias("table_name"), "*")
    products = repeated_keys(wh.products, "product_key") \
        .select(F.lit("dim_products").alias("table_name"), "*")
    return customers.unionByName(products)


DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'dim_customers' AS table_name, customer_key AS key_value, sum(n)::BIGINT AS row_count,
       count(*) AS distinct_rows
FROM (SELECT customer_key, count(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL
      GROUP BY ALL_COLUMNS_C) GROUP BY customer_key HAVING sum(n) >= 2
UNION ALL
SELECT 'dim_products', product_key, sum(n)::BIGINT, count(*)
FROM (SELECT product_key, count(*) AS n FROM dim_products WHERE product_key IS NOT NULL
      GROUP BY ALL_COLUMNS_P) GROUP BY product_key HAVING sum(n) >= 2
""".replace(
    "ALL_COLUMNS_C", "customer_key, customer_id, customer_number, first_name, last_name, country, "
                     "marital_status, gender, birthdate, create_date").replace(
    "ALL_COLUMNS_P", "product_key, product_id, product_number, product_name, category_id, category, "
                     "subcategory, maintenance, cost, product_line, start_date")


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines occurring more than once with identical values (NULL
    equal to NULL), with their number of copies."""
    return repeated_rows(open_warehouse(spark, data_dir).sales)


DUPLICATE_SALES_LINES_SQL = """
SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
"""


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order number: its single customer key (NULL when the
    lines disagree or have none), earliest date, lines, units and revenue."""
    sales = open_warehouse(spark, data_dir).sales
    return (sales.where(F.col("order_number").isNotNull())
            .groupBy("order_number")
            .agg(F.min("customer_key").alias("_lo"), F.max("customer_key").alias("_hi"),
                 F.min("order_date").alias("order_date"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("sales_amount").alias("order_revenue"))
            .select("order_number",
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("customer_key"),
                    "order_date", "line_count", "total_quantity", "order_revenue"))


ORDER_SUMMARY_SQL = """
SELECT order_number,
       CASE WHEN count(DISTINCT customer_key) = 1 THEN min(customer_key) END AS customer_key,
       min(order_date) AS order_date, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS order_revenue
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number
"""
