"""How likely customers are to order again, learned from what they did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.warehouse import open_warehouse

TRAITS = ["log_orders", "log_idle", "log_known", "orders_a_year"]
# The chance of a customer of whom nothing can be learned.
UNKNOWN = 0.5


def customers_at(orders: DataFrame, day: dt.date, horizon_days: int) -> DataFrame:
    """Customers with an order up to ``day``: ``last_order``, the TRAITS known on
    that day, and ``ordered_again`` within the next ``horizon_days`` days.

    ``orders`` has a row for each ``customer_key``, ``order_number`` and ``order_date``.
    """
    on = F.lit(day)
    past = F.col("order_date") <= on
    soon = (F.col("order_date") > on) & (F.col("order_date") <= F.date_add(on, horizon_days))
    # Of an order with several dates the first one counts it.
    by_order = orders.groupBy("customer_key", "order_number").agg(
        F.min("order_date").alias("first"), F.max(F.when(past, F.col("order_date"))).alias("last"), F.bool_or(soon).alias("soon"))
    found = by_order.groupBy("customer_key").agg(
        F.count_if((F.col("first") <= on) & F.col("order_number").isNotNull()).alias("orders"), F.min("first").alias("first"),
        F.max("last").alias("last_order"), F.bool_or("soon").alias("ordered_again")).where("last_order is not null")
    known = F.datediff(on, "first")
    return found.select("customer_key", "last_order", "ordered_again", F.log1p("orders").alias("log_orders"),
                        F.log1p(F.datediff(on, "last_order")).alias("log_idle"), F.log1p(known).alias("log_known"),
                        (F.col("orders") * 365 / (known + 365)).alias("orders_a_year"))


def odds(sales: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 90) -> DataFrame:
    """``customer_key``, ``last_order``, ``ordered_again`` and ``probability`` of
    every customer who ordered up to ``as_of`` (default: ``horizon_days`` before
    the latest order).

    A logistic regression learns from the customers known ``horizon_days`` before
    ``as_of``, of whom it is known on ``as_of`` whether they ordered again; it sees
    nothing later.  Without such customers every probability is 0.5.
    """
    orders = (sales.where("order_date is not null and customer_key is not null")
              .select("customer_key", "order_number", "order_date").distinct())
    if as_of is None:
        latest = sales.where("customer_key is not null").agg(F.max("order_date")).first()[0]
        as_of = (latest or dt.date.today()) - dt.timedelta(days=horizon_days)
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    now = customers_at(orders, as_of, horizon_days)
    before = customers_at(orders, as_of - dt.timedelta(days=horizon_days), horizon_days)
    result = ["customer_key", "last_order", "ordered_again"]
    if before.isEmpty():
        return now.select(*result, F.lit(UNKNOWN).alias("probability"))
    traits = VectorAssembler(inputCols=TRAITS, outputCol="traits")
    learner = LogisticRegression(featuresCol="traits", labelCol="label", regParam=1e-3)
    model = learner.fit(traits.transform(before.withColumn("label", F.col("ordered_again").cast("double"))))
    return model.transform(traits.transform(now)).select(*result, vector_to_array("probability")[1].alias("probability"))


def repurchase_odds(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, horizon_days: int = 90) -> DataFrame:
    """How likely each customer is to order again soon (see :func:`odds`)."""
    return odds(open_warehouse(spark, data_dir).sales, as_of, horizon_days)
