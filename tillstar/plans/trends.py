"""Trends over time: yearly and monthly revenue, running totals, year over
year comparisons and per-entity yearly performance.

Only order lines with an order date take part.  Period rows are few (one
per month or year), so the windows that follow the aggregation work on
small, bounded partitions; the fact itself is only scanned and partially
aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_start, order_year
from tillstar.functions.labels import average_change, year_change
from tillstar.functions.ordering import up
from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.operators.periods import (partition_mean, previous_row, running_total,
                                        same_period_earlier)
from tillstar.sources.warehouse import open_warehouse


def dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that have an order date."""
    return open_warehouse(spark, data_dir).sales.where(F.col("order_date").isNotNull())


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct buying customer keys per order year, ascending."""
    return (dated_sales(spark, data_dir)
            .groupBy(order_year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"))
            .orderBy("order_year"))


SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS BIGINT) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return (dated_sales(spark, data_dir)
            .groupBy(month_start("order_date").alias("month_start"))
            .agg(F.sum("sales_amount").alias("total_sales")))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month labelled like ``Jan 2023`` (column ``order_year``
    as published), in date order."""
    return (_monthly(spark, data_dir).orderBy("month_start")
            .select(month_label("month_start").alias("order_year"), "total_sales"))


SALES_BY_MONTH_SQL = """
SELECT strftime(date_trunc('month', order_date), '%b %Y') AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY date_trunc('month', order_date) ORDER BY date_trunc('month', order_date)
"""


def running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with a running total that restarts each calendar
    year; ``order_date`` holds the month's first day."""
    monthly = _monthly(spark, data_dir).withColumn("_year", F.year("month_start"))
    return (running_total(monthly, "total_sales", "month_start", "running_total_sales", ["_year"])
            .select(F.col("month_start").alias("order_date"), "total_sales", "running_total_sales")
            .orderBy("order_date"))


RUNNING_SALES_SQL = """
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_total_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date
"""


def running_sales_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with a running total over the whole history."""
    return (running_total(_monthly(spark, data_dir), "total_sales", "month_start", "running_total_sales")
            .select(F.col("month_start").alias("order_date"), "total_sales", "running_total_sales")
            .orderBy("order_date"))


RUNNING_SALES_ALL_TIME_SQL = """
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_total_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date
"""


def monthly_sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue next to the same month one year earlier (NULL when
    that month has no dated lines) and the difference."""
    monthly = _monthly(spark, data_dir)
    return (same_period_earlier(monthly, "month_start", "total_sales", 12, "last_year_sales")
            .withColumn("yoy_change", F.col("total_sales") - F.col("last_year_sales"))
            .select("month_start", "total_sales", "last_year_sales", "yoy_change")
            .orderBy("month_start"))


MONTHLY_SALES_YOY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
                  CAST(sum(sales_amount) AS BIGINT) AS total_sales
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.month_start, a.total_sales, b.total_sales AS last_year_sales,
       a.total_sales - b.total_sales AS yoy_change
FROM m a LEFT JOIN m b ON b.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
ORDER BY a.month_start
"""


def _yearly_comparison(yearly: DataFrame, entity: str, with_average: bool) -> DataFrame:
    out = yearly
    if with_average:
        out = (partition_mean(out, "current_sales", [entity], "avg_sales")
               .withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales"))
               .withColumn("avg_change", average_change("diff_avg")))
    return (previous_row(out, "current_sales", [entity], "order_year", "previous_year_sales")
            .withColumn("diff_last_year_sales", F.col("current_sales") - F.col("previous_year_sales"))
            .withColumn("last_year_change", year_change("diff_last_year_sales")))


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per product name against the name's mean year and its
    previous year with sales (gaps skipped), with labels; sorted by name,
    then year."""
    wh = open_warehouse(spark, data_dir)
    dated = wh.sales.where(F.col("order_date").isNotNull()) \
        .withColumn("order_year", order_year("order_date"))
    yearly = measure_by_dimension(dated, wh.products, "product_key", ["product_name"],
                                  [Measure("current_sales", "sum", "sales_amount")],
                                  fact_groups=("order_year",))
    return (_yearly_comparison(yearly, "product_name", with_average=True)
            .select("order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
                    "avg_change", "previous_year_sales", "diff_last_year_sales", "last_year_change")
            .orderBy(up("product_name"), up("order_year")))


PRODUCT_YEARLY_PERFORMANCE_SQL = """
WITH y AS (
  SELECT CAST(year(f.order_date) AS BIGINT) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, product_name, current_sales,
       avg(current_sales) OVER (PARTITION BY product_name) AS avg_sales,
       current_sales - avg(current_sales) OVER (PARTITION BY product_name) AS diff_avg,
       CASE WHEN current_sales - avg(current_sales) OVER (PARTITION BY product_name) > 0 THEN 'Above Average'
            WHEN current_sales - avg(current_sales) OVER (PARTITION BY product_name) < 0 THEN 'Below Average'
            ELSE 'Average' END AS avg_change,
       lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales,
       current_sales - lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year)
           AS diff_last_year_sales,
       CASE WHEN current_sales - lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) > 0
                THEN 'Increase'
            WHEN current_sales - lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) < 0
                THEN 'Decrease'
            ELSE 'No Change' END AS last_year_change
FROM y ORDER BY product_name NULLS LAST, order_year
"""


def category_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per product category against the category's previous
    year with sales; sorted by category (NULL last), then year."""
    wh = open_warehouse(spark, data_dir)
    dated = wh.sales.where(F.col("order_date").isNotNull()) \
        .withColumn("order_year", order_year("order_date"))
    yearly = measure_by_dimension(dated, wh.products, "product_key", ["category"],
                                  [Measure("current_sales", "sum", "sales_amount")],
                                  fact_groups=("order_year",))
    return (_yearly_comparison(yearly, "category", with_average=False)
            .select("category", "order_year", "current_sales", "previous_year_sales",
                    "diff_last_year_sales", "last_year_change")
            .orderBy(up("category"), up("order_year")))


CATEGORY_SALES_BY_YEAR_SQL = """
WITH y AS (
  SELECT p.category, CAST(year(f.order_date) AS BIGINT) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_year, current_sales,
       lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS previous_year_sales,
       current_sales - lag(current_sales) OVER (PARTITION BY category ORDER BY order_year)
           AS diff_last_year_sales,
       CASE WHEN current_sales - lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) > 0
                THEN 'Increase'
            WHEN current_sales - lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) < 0
                THEN 'Decrease'
            ELSE 'No Change' END AS last_year_change
FROM y ORDER BY category NULLS LAST, order_year
"""


def revenue_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct buying customer keys per customer country
    and order year; NULL country shared by unmatched lines."""
    wh = open_warehouse(spark, data_dir)
    dated = wh.sales.where(F.col("order_date").isNotNull()) \
        .withColumn("order_year", order_year("order_date"))
    return measure_by_dimension(dated, wh.customers, "customer_key", ["country"],
                                [Measure("total_sales", "sum", "sales_amount"),
                                 Measure("total_quantity", "sum", "quantity"),
                                 Measure("total_customers", "keys")],
                                fact_groups=("order_year",))


REVENUE_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS BIGINT) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""


def fulfillment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping lead time in days and late shipments per order year."""
    days = F.datediff("shipping_date", "order_date")
    return (dated_sales(spark, data_dir)
            .groupBy(order_year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("dated_lines"),
                 F.count("shipping_date").alias("shipped_lines"),
                 F.avg(days).alias("avg_ship_days"),
                 F.max(days).cast("bigint").alias("max_ship_days"),
                 F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"))
            .orderBy("order_year"))


FULFILLMENT_LEAD_TIME_SQL = """
SELECT CAST(year(order_date) AS BIGINT) AS order_year, count(*) AS dated_lines,
       count(shipping_date) AS shipped_lines,
       avg(shipping_date - order_date)::DOUBLE AS avg_ship_days,
       CAST(max(shipping_date - order_date) AS BIGINT) AS max_ship_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order baskets per month: orders, lines, units and revenue, with the
    mean lines per order and mean order value.

    Dated lines with an order number are grouped into orders, and an order
    belongs to the month of its earliest line.  Lines are first reduced to
    one row per order, so the monthly step works on orders, not lines.
    """
    sales = open_warehouse(spark, data_dir).sales
    orders = (sales.where(F.col("order_number").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("order_number")
              .agg(F.min("order_date").alias("first_date"), F.count(F.lit(1)).alias("lines"),
                   F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue")))
    return (orders.groupBy(month_start("first_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                 F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
            .withColumn("avg_lines_per_order", F.col("lines") / F.col("orders"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
            .orderBy("month_start"))


BASKET_SIZE_BY_MONTH_SQL = """
WITH o AS (SELECT order_number, min(order_date) AS first_date, count(*) AS lines,
                  sum(quantity) AS units, sum(sales_amount) AS revenue
           FROM fact_sales WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS month_start, count(*) AS orders,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS BIGINT) AS revenue,
       sum(lines) / count(*) AS avg_lines_per_order, sum(revenue) / count(*) AS avg_order_value
FROM o GROUP BY 1 ORDER BY 1
"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile of revenue by calendar month.

    For each month of the year: the number of years with dated sales in
    that month, the mean monthly revenue over those years, and the
    seasonality index, that mean divided by the mean revenue of all months
    with sales (above 1 means a stronger than average month).  Built on the
    monthly totals, so the windows see one row per month.
    """
    monthly = _monthly(spark, data_dir)
    by_month = (monthly.groupBy(F.month("month_start").cast("bigint").alias("month_of_year"))
                .agg(F.count(F.lit(1)).alias("years"), F.avg("total_sales").alias("avg_sales"),
                     F.sum("total_sales").alias("_sum"), F.count("total_sales").alias("_n")))
    # Mean of all month rows from the per-month sums: twelve rows at most.
    overall = F.sum("_sum").over(Window.partitionBy()) / F.sum("_n").over(Window.partitionBy())
    return (by_month.withColumn("seasonality_index", F.col("avg_sales") / overall)
            .select("month_of_year",
                    F.date_format(F.make_date(F.lit(2000), F.col("month_of_year").cast("int"), F.lit(1)), "MMM")
                    .alias("month_name"),
                    "years", "avg_sales", "seasonality_index")
            .orderBy("month_of_year"))


MONTHLY_SEASONALITY_SQL = """
WITH m AS (SELECT date_trunc('month', order_date) AS ms, sum(sales_amount) AS total_sales
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CAST(month(ms) AS BIGINT) AS month_of_year, strftime(ms, '%b') AS month_name,
       count(*) AS years, avg(total_sales)::DOUBLE AS avg_sales,
       avg(total_sales)::DOUBLE / (SELECT avg(total_sales)::DOUBLE FROM m) AS seasonality_index
FROM m GROUP BY 1, 2 ORDER BY 1
"""
