"""Forecast of monthly revenue per product category.

The model is exponential smoothing with a trend and twelve seasonal terms.
Each category's months form one ordered array, which built-in functions walk
from the oldest to the newest month.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.operators.dimension import Measure, measure_by_dimension
from tillstar.sources.warehouse import open_warehouse

SEASON = 12
# How quickly level, trend and season follow new months; each category takes the
# combination that would have forecast its past best.
WEIGHTS = list(product((0.1, 0.3, 0.6), (0.0, 0.05, 0.2), (0.1, 0.3, 0.6)))
STATE = "struct<level: double, trend: double, season: array<double>, error: double>"


def _smooth(months: Column, weights: Column) -> Column:
    """The state after the last month.  The first year gives the first level
    and season; shorter histories have neither trend nor season."""
    year = F.slice(months, 1, SEASON)
    mean = F.aggregate(year, F.lit(0.0), lambda total, x: total + x) / F.size(year)
    season = F.when(F.size(months) > SEASON, F.transform(year, lambda x: x - mean)).otherwise(
        F.array_repeat(F.lit(0.0), SEASON))
    start = F.struct(mean.alias("level"), F.lit(0.0).alias("trend"), season.alias("season"), F.lit(0.0).alias("error")).cast(STATE)

    def step(s: Column, x: Column) -> Column:
        expected = s["level"] + s["trend"] + s["season"][0]
        level = weights["a"] * (x - s["season"][0]) + (1 - weights["a"]) * (s["level"] + s["trend"])
        trend = weights["b"] * (level - s["level"]) + (1 - weights["b"]) * s["trend"]
        now = weights["c"] * (x - level) + (1 - weights["c"]) * s["season"][0]
        # The season turns: its first term is always that of the next month.
        return F.struct(level.alias("level"), trend.alias("trend"),
                        F.concat(F.slice(s["season"], 2, SEASON - 1), F.array(now)).alias("season"),
                        (s["error"] + (x - expected) * (x - expected)).alias("error")).cast(STATE)

    return F.aggregate(F.slice(months, SEASON + 1, F.greatest(F.size(months) - SEASON, F.lit(0))), start, step)


def forecast_months(history: DataFrame, horizon: int = SEASON) -> DataFrame:
    """Continue ``history`` (``category``, ``month_start``, ``total_sales``) by
    ``horizon`` months after its last month: ``category``, ``month_start`` and
    ``forecast_sales``, never below 0.  Months without sales count as 0."""
    last = history.agg(F.max("month_start")).scalar()
    by_month = history.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", F.coalesce("total_sales", F.lit(0)).cast("double").alias("x")))).alias("known"),
        F.min("month_start").alias("first"))
    months = F.transform(F.sequence("first", "last", F.expr("interval 1 month")),
                         lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0)))
    weights = F.array(*[F.struct(*(F.lit(w).alias(n) for n, w in zip("abc", ws))) for ws in WEIGHTS])
    tried = (by_month.withColumn("last", last).select("category", "last", months.alias("months"), F.explode(weights).alias("w"))
             .select("category", "last", _smooth(F.col("months"), F.col("w")).alias("s")))
    best = tried.groupBy("category").agg(F.min_by(F.struct("last", "s"), "s.error").alias("best")).select("category", "best.*")
    ahead = best.select("category", "last", "s", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    value = F.col("s.level") + F.col("k") * F.col("s.trend") + F.get("s.season", (F.col("k") - 1) % SEASON)
    return ahead.select("category", F.add_months("last", "k").alias("month_start"), F.greatest(value, F.lit(0.0)).alias("forecast_sales"))


def category_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category."""
    dated = sales.where("order_date is not null").withColumn("month_start", month_start("order_date"))
    return measure_by_dimension(dated, products, "product_key", ["category"], [Measure("total_sales", "sum", "sales_amount")],
                                fact_groups=("month_start",))


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of each product category in each of the twelve months
    after the last month with sales."""
    wh = open_warehouse(spark, data_dir)
    return forecast_months(category_months(wh.sales, wh.products))
