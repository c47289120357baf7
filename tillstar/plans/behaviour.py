"""Customer behaviour: first orders, returning buyers, cohort retention
and recency/frequency/monetary scoring, moves between segments and daily
activity.

Keys are compared as they appear on the order lines (matched or not); only
dated lines with a customer key count.  Lines are first reduced to distinct
(customer, month) activity rows, a bounded number per customer, so the
largest account costs no more than any other in the joins that follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import as_of_date, calendar_months, month_start, order_year
from tillstar.functions.labels import customer_segment
from tillstar.sources.warehouse import open_warehouse


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Distinct (customer_key, month_start) with each key's first month."""
    activity = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
                .groupBy("customer_key", month_start("order_date").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("_lines")))
    first = activity.groupBy("customer_key").agg(F.min("month_start").alias("first_month"))
    return activity.join(first, "customer_key").select("customer_key", "month_start", "first_month")


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, ordering customers ordering for the first time and those
    who had ordered in an earlier month."""
    activity = monthly_activity(open_warehouse(spark, data_dir).sales)
    return (activity.groupBy("month_start")
            .agg(F.count_if(F.col("month_start") == F.col("first_month")).alias("new_customers"),
                 F.count_if(F.col("month_start") > F.col("first_month")).alias("returning_customers"))
            .orderBy("month_start"))


NEW_VS_RETURNING_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(m) AS first_m FROM a GROUP BY 1)
SELECT a.m AS month_start, count(*) FILTER (WHERE a.m = f.first_m) AS new_customers,
       count(*) FILTER (WHERE a.m > f.first_m) AS returning_customers
FROM a JOIN f USING (customer_key) GROUP BY 1 ORDER BY 1
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first order, counted again in every later month
    in which they order (``months_since`` calendar months after the first)."""
    activity = monthly_activity(open_warehouse(spark, data_dir).sales)
    active = (activity.groupBy(F.col("first_month").alias("cohort_month"),
                               calendar_months("first_month", "month_start").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (activity.where(F.col("month_start") == F.col("first_month"))
             .groupBy(F.col("first_month").alias("cohort_month"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.c AS cohort_month,
       CAST((year(a.m) - year(f.c)) * 12 + month(a.m) - month(f.c) AS BIGINT) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN f USING (customer_key) JOIN s ON s.c = f.c GROUP BY 1, 2
"""


RFM_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def rfm_base(sales: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per buying customer key (dated lines): days since the last order,
    number of distinct orders and revenue."""
    on = as_of_date(as_of)
    per = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
           .groupBy("customer_key")
           .agg(F.max("order_date").alias("last_order"),
                F.count_distinct("order_number").alias("frequency"),
                F.sum("sales_amount").alias("monetary")))
    return per.select("customer_key", F.datediff(on, F.col("last_order")).cast("bigint").alias("recency_days"),
                      "frequency", "monetary")


def rfm_cut_points(base: DataFrame, accuracy: int = 10000) -> dict[str, list[float]]:
    """Approximate quintile boundaries of each measure: one aggregate whose
    twelve numbers are the only values brought to the Spark driver."""
    row = base.agg(*[F.percentile_approx(c, RFM_QUANTILES, accuracy).alias(c)
                     for c in ("recency_days", "frequency", "monetary")]).first()
    return {c: [float(v) for v in (row[c] or [])] for c in ("recency_days", "frequency", "monetary")}


def _score(value: str, cuts: list[float], higher_is_better: bool):
    above = sum((F.coalesce(F.col(value) > F.lit(c), F.lit(False))).cast("int") for c in cuts) \
        if cuts else F.lit(0)
    return (F.lit(1) + above) if higher_is_better else (F.lit(len(cuts) + 1) - above)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores from 1 (weakest) to 5 per
    buying customer key, cut at approximate quintiles of all buyers.

    A more recent last order, more distinct orders and more revenue score
    higher; a value on a boundary takes the lower band, and missing revenue
    scores 1.  ``rfm_cell`` joins the three scores, e.g. ``545``.
    """
    base = rfm_base(open_warehouse(spark, data_dir).sales, as_of)
    cuts = rfm_cut_points(base)
    r = _score("recency_days", cuts["recency_days"], higher_is_better=False)
    f = _score("frequency", cuts["frequency"], higher_is_better=True)
    m = _score("monetary", cuts["monetary"], higher_is_better=True)
    return (base.select("*", r.cast("int").alias("r_score"), f.cast("int").alias("f_score"),
                        m.cast("int").alias("m_score"))
            .withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                             F.col("m_score").cast("string"))))


def customer_segment_moves(spark: SparkSession, data_dir: str, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """How many customers moved between the segments from one year's end to the
    next: ``order_year``, ``previous_segment`` (NULL for customers who first
    ordered in that year), ``customer_segment`` and ``total_customers``.

    A customer's segment follows from all orders up to the year's end and stays
    through years without orders.  Those years are added to the few counted
    rows, not to every customer.
    """
    dated = open_warehouse(spark, data_dir).sales.where("order_date is not null and customer_key is not null")
    by_year = dated.groupBy("customer_key", order_year("order_date").alias("order_year")).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("sales_amount").alias("sales"))
    in_order = Window.partitionBy("customer_key").orderBy("order_year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = customer_segment(calendar_months(F.min("first").over(so_far), F.col("last")), F.sum("sales").over(so_far),
                               min_months, vip_spend)
    ends = by_year.select("customer_key", "order_year", segment.alias("customer_segment"))
    moves = (ends.select("order_year", F.lag("customer_segment").over(in_order).alias("previous_segment"), "customer_segment",
                         F.lead("order_year").over(in_order).alias("next_year"))
             .groupBy("order_year", "previous_segment", "customer_segment", "next_year").agg(F.count("*").alias("n")))
    years = by_year.select(F.col("order_year").alias("idle_year")).distinct()
    idle = (F.col("idle_year") > F.col("order_year")) & (F.col("idle_year") < F.coalesce("next_year", F.lit(10_000)))
    # Each side has a handful of rows for each year.
    stays = moves.join(F.broadcast(years), idle).select(
        F.col("idle_year").alias("order_year"), F.col("customer_segment").alias("previous_segment"), "customer_segment", "n")
    return (moves.drop("next_year").union(stays).groupBy("order_year", "previous_segment", "customer_segment")
            .agg(F.sum("n").alias("total_customers")))


CUSTOMER_SEGMENT_MOVES_SQL = """
WITH d AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
y AS (SELECT order_year, lag(order_year) OVER (ORDER BY order_year) AS before
      FROM (SELECT DISTINCT year(order_date)::BIGINT AS order_year FROM d)),
s AS (SELECT y.order_year, y.before, d.customer_key,
             (year(max(order_date)) - year(min(order_date))) * 12 + month(max(order_date)) - month(min(order_date)) AS life,
             sum(sales_amount) AS spend
      FROM y JOIN d ON year(d.order_date) <= y.order_year GROUP BY ALL),
l AS (SELECT *, CASE WHEN life >= 12 AND spend > 5000 THEN 'VIP' WHEN life >= 12 AND spend <= 5000 THEN 'Regular'
                     ELSE 'New' END AS segment FROM s)
SELECT l.order_year, p.segment AS previous_segment, l.segment AS customer_segment, count(*) AS total_customers
FROM l LEFT JOIN l p ON p.customer_key = l.customer_key AND p.order_year = l.before GROUP BY ALL
"""


def active_customers_daily(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """For each day from the first to the last order, how many customers ordered
    within the last ``window_days`` days, and how many became active or lapsed.

    A customer's order days show when they begin and cease to be active; only
    these changes are counted per day and summed up.  Exact at any size, since
    no day looks at the customers of other days.
    """
    days = (open_warehouse(spark, data_dir).sales.where("order_date is not null and customer_key is not null")
            .select("customer_key", "order_date").distinct())
    in_order = Window.partitionBy("customer_key").orderBy("order_date")
    gap_before = F.datediff("order_date", F.lag("order_date").over(in_order))
    gap_after = F.datediff(F.lead("order_date").over(in_order), "order_date")
    changes = days.select("order_date", F.coalesce(gap_before > window_days, F.lit(True)).alias("joins"),
                          F.coalesce(gap_after > window_days, F.lit(True)).alias("lapses"))
    events = F.array(F.when(F.col("joins"), F.struct(F.col("order_date").alias("day"), F.lit(1).alias("joined"), F.lit(0).alias("lapsed"))),
                     F.when(F.col("lapses"), F.struct(F.date_add("order_date", window_days).alias("day"), F.lit(0).alias("joined"),
                                                      F.lit(1).alias("lapsed"))))
    by_day = (changes.select(F.inline(F.filter(events, lambda e: e.isNotNull()))).groupBy("day")
              .agg(F.sum("joined").alias("joined"), F.sum("lapsed").alias("lapsed")))
    calendar = days.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    joined, lapsed = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("joined", "lapsed"))
    # One row for each day: few enough to be summed up in one task.
    return calendar.join(by_day, "day", "left").select(
        F.col("day").alias("activity_date"), F.sum(joined - lapsed).over(Window.orderBy("day")).alias("active_customers"),
        joined.alias("joined_customers"), lapsed.alias("lapsed_customers"))


ACTIVE_CUSTOMERS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
a AS (SELECT DISTINCT customer_key, (order_date + k::INTEGER)::DATE AS day FROM o, range(90) r(k)),
c AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT c.day, count(a.customer_key), count(a.customer_key) FILTER (WHERE b.customer_key IS NULL),
       (SELECT count(*) FROM a x WHERE x.day = c.day - 1 AND c.day > (SELECT min(day) FROM c)
        AND NOT EXISTS (SELECT 1 FROM a z WHERE z.customer_key = x.customer_key AND z.day = c.day))
FROM c LEFT JOIN a ON a.day = c.day LEFT JOIN a b ON b.customer_key = a.customer_key AND b.day = c.day - 1 GROUP BY 1
"""
