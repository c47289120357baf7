"""Revenue and buyers with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import order_year
from tillstar.sources.warehouse import open_warehouse

# What the lines are grouped by, and the flag that is set where they aren't.
TOTALS = {"category": "all_categories", "country": "all_countries", "order_year": "all_years"}


def _groups(values: list[Column], sales: Column, buyer: Column) -> list[Column]:
    """A line's group in each of the eight ways of grouping, with what it adds."""
    groups = []
    for totals in product([False, True], repeat=len(TOTALS)):
        own = [F.when(F.lit(not total), value).alias(name) for name, value, total in zip(TOTALS, values, totals)]
        flags = [F.lit(total).alias(name) for name, total in zip(TOTALS.values(), totals)]
        groups.append(F.struct(*own, *flags, sales.alias("sales"), buyer.alias("buyer")))
    return groups


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct buyers of dated lines by product category, customer
    country and order year, for every combination of the three.

    A dimension that a row doesn't group by is NULL and has its flag
    ``all_categories``, ``all_countries`` or ``all_years`` set, which tells totals
    from the group of lines without such a value.

    The lines are reduced to one row for each buyer, product and year before the
    dimensions are joined.  All rows of a buyer then meet, and give each group that
    the buyer counts in once, so that no task has to keep the buyers of every group.
    """
    wh = open_warehouse(spark, data_dir)
    sold = (wh.sales.where("order_date is not null")
            .groupBy("customer_key", "product_key", order_year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").alias("sales")))
    nothing = F.lit(None).cast("bigint")
    bought_in = _groups([F.col(name) for name in TOTALS], nothing, F.col("customer_key"))
    buyers = (sold.join(wh.products.select("product_key", "category"), "product_key", "left").drop("product_key")
              .repartition("customer_key").join(wh.customers.select("customer_key", "country"), "customer_key", "left")
              .groupBy("customer_key", *TOTALS).agg(F.sum("sales").alias("sales"))
              .groupBy("customer_key").agg(F.collect_list(F.struct(*TOTALS, "sales")).alias("rows"),
                                           *[F.collect_set(group).alias(f"in_{i}") for i, group in enumerate(bought_in)]))
    sales = F.flatten(F.transform("rows", lambda row: F.array(*_groups([row[name] for name in TOTALS], row["sales"], nothing))))
    return (buyers.select(F.inline(F.concat(sales, *[f"in_{i}" for i in range(len(bought_in))])))
            .groupBy(*TOTALS, *TOTALS.values())
            .agg(F.sum("sales").alias("total_sales"), F.count("buyer").alias("total_customers")))


REVENUE_CUBE_SQL = """
SELECT category, country, year(order_date)::BIGINT AS order_year, grouping(category) = 1 AS all_categories,
       grouping(country) = 1 AS all_countries, grouping(year(order_date)) = 1 AS all_years,
       sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
     LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE order_date IS NOT NULL GROUP BY CUBE (category, country, year(order_date))
"""
