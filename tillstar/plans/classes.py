"""Products classed by what they contribute to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.running import with_running_total
from tillstar.sources.warehouse import open_warehouse


def abc_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """``product_key``, ``total_sales``, ``sales_rank``, ``cumulative_share`` and
    ``abc_class`` of every product key on the lines.

    The best sellers that together bring ``a_share`` of all revenue are class A,
    those that follow up to ``b_share`` are B, the rest C; a product that
    crosses a limit belongs to the better class.  Without any revenue there is
    no share, and all products are C.
    """
    totals = (sales.where("product_key is not null").groupBy("product_key")
              .agg(F.coalesce(F.sum("sales_amount"), F.lit(0).cast("long")).alias("total_sales")))
    ranked = with_running_total(totals, [F.desc("total_sales"), F.asc("product_key")], "total_sales")
    whole = F.when(F.col("whole") != 0, F.col("whole"))
    better = (F.col("running") - F.col("total_sales")) / whole
    return ranked.select("product_key", "total_sales", F.col("position").alias("sales_rank"),
                         (F.col("running") / whole).alias("cumulative_share"),
                         F.when(better < a_share, "A").when(better < b_share, "B").otherwise("C").alias("abc_class"))


def product_abc_classes(spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Rank products by revenue and class them A, B or C (see :func:`abc_classes`)."""
    return abc_classes(open_warehouse(spark, data_dir).sales, a_share, b_share)


PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (SELECT product_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
           FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER o AS sales_rank, sum(total_sales) OVER o AS running, nullif(sum(total_sales) OVER (), 0) AS whole
      FROM t WINDOW o AS (ORDER BY total_sales DESC, product_key ROWS UNBOUNDED PRECEDING))
SELECT product_key, total_sales, sales_rank, running::DOUBLE / whole AS cumulative_share,
       CASE WHEN (running - total_sales)::DOUBLE / whole < 0.8 THEN 'A'
            WHEN (running - total_sales)::DOUBLE / whole < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
