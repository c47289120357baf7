"""One wide table of order lines with everything known of customer and product."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.plans.warehouse import STANDARD_NAMESPACE, TableExists, ensure_namespace
from tillstar.session import fresh_dir
from tillstar.sources.warehouse import open_warehouse

MART = "sales_mart"


def agreed_attributes(dimension: DataFrame) -> DataFrame:
    """One row for each key: the value on which all its rows that have one
    agree, else NULL."""
    key, *attributes = dimension.columns
    return dimension.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in attributes])


def wide_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with its month and the attributes of its customer
    and product.

    Attributes are joined by a second key as well, so that they are shuffled for
    the join alone and adaptive execution can split the lines of one customer.
    Products come first: theirs are fewer bytes to carry through the next join.
    """
    wide = sales.withColumn("order_month", month_start("order_date"))
    for dimension in (products, customers):
        key = dimension.columns[0]
        attributes = agreed_attributes(dimension).withColumn("_again", -F.col(key))
        wide = wide.withColumn("_again", -F.col(key)).join(attributes, [key, "_again"], "left").drop("_again")
    return wide.select(*sales.columns, "order_month", *customers.columns[1:], *products.columns[1:])


def build_sales_mart(spark: SparkSession, data_dir: str, namespace: str = STANDARD_NAMESPACE) -> DataFrame:
    """Store the wide order lines as table ``namespace.sales_mart``, divided by
    order month, and return it.

    The rows are written to a new folder first.  Only then does a table over it
    take the place of the earlier one, whose files stay, so a run that fails
    leaves the earlier table as it was.  A table of that name that would lose its
    files is never replaced.
    """
    wh = open_warehouse(spark, data_dir)
    ensure_namespace(spark, namespace)
    name = f"`{namespace}`.`{MART}`"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise TableExists(f"{name} would lose its files")
    wide = wide_sales(wh.sales, wh.customers, wh.products)
    path = fresh_dir(spark, MART)
    # Each task writes its own file of every month: to gather the months first would
    # shuffle the wide lines, which takes more than all joins and files together.
    wide.write.partitionBy("order_month").option("compression", "zstd").parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema.fields)
    ready = f"`{namespace}`.`{MART}_{uuid.uuid4().hex[:12]}`"
    spark.sql(f"CREATE TABLE {ready} ({columns}) USING parquet PARTITIONED BY (order_month) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {ready}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {ready} RENAME TO {name}")
    return spark.table(name).select(*wide.columns)
