"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.warehouse import open_warehouse

# Products of an order that are paired in one row; a larger order is cut into
# blocks of about this size, and every two blocks are paired in a row of their own.
BLOCK = 200


def pair_affinity(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Product pairs over order lines (see :func:`product_pair_affinity`)."""
    items = sales.where("order_number is not null and product_key is not null").select("order_number", "product_key").distinct()
    large = items.groupBy("order_number").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    parts = (items.join(large, "order_number", "left")
             .groupBy("order_number", F.coalesce(F.pmod(F.xxhash64("product_key"), "blocks"), F.lit(0)).alias("part"), "blocks")
             .agg(F.sort_array(F.collect_list("product_key")).alias("products")))
    split = parts.where("blocks is not null").select("order_number", "part", "products")
    others = split.select("order_number", F.col("part").alias("other_part"), F.col("products").alias("others"))
    # Equal baskets are paired once, with their number as weight.
    baskets = parts.select("products", F.col("products").alias("others")).union(
        split.join(others, "order_number").where("part < other_part").select("products", "others"))
    weighted = baskets.groupBy("products", "others").agg(F.count("*").alias("weight"))
    same = F.col("products") == F.col("others")
    pairs = (weighted.select("weight", "others", same.alias("same"), F.explode("products").alias("a"))
             .select("weight", "a", F.explode(F.filter("others", lambda b: ~F.col("same") | (b > F.col("a")))).alias("b"))
             .groupBy(F.least("a", "b").alias("product_key_a"), F.greatest("a", "b").alias("product_key_b"))
             .agg(F.sum("weight").alias("orders_together")))
    sold = items.groupBy("product_key").agg(F.count("*").alias("n"))
    n = items.agg(F.count_distinct("order_number").cast("double")).scalar()
    return (pairs.join(sold.select(F.col("product_key").alias("product_key_a"), F.col("n").alias("orders_a")), "product_key_a")
            .join(sold.select(F.col("product_key").alias("product_key_b"), F.col("n").alias("orders_b")), "product_key_b")
            .select("product_key_a", "product_key_b", "orders_together", (F.col("orders_together") / n).alias("support"),
                    (F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together, per pair: the number of orders that hold both,
    their share of all orders (support), and how many times more often they meet
    than if they were bought independently (lift).

    An order counts once for each pair of its distinct products, however large
    it is.
    """
    return pair_affinity(open_warehouse(spark, data_dir).sales)


PRODUCT_PAIR_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT order_number, product_key FROM fact_sales
               WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
sold AS (SELECT product_key, count(*) AS n FROM items GROUP BY 1),
total AS (SELECT count(DISTINCT order_number)::DOUBLE AS orders FROM items),
pairs AS (SELECT a.product_key AS a, b.product_key AS b, count(*) AS together
          FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT a, b, together, together / orders, together * orders / (x.n::DOUBLE * y.n)
FROM pairs JOIN sold x ON a = x.product_key JOIN sold y ON b = y.product_key CROSS JOIN total
"""
