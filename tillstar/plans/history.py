"""Every version of each customer, with the time in which it held."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.session import fresh_dir
from tillstar.sources.deliveries import LINEAGE, parse_deliveries
from tillstar.sources.warehouse import open_warehouse

COLUMNS = schemas.SCHEMAS[schemas.CUSTOMERS].fieldNames()


def customer_versions(customers: DataFrame, delivered: DataFrame) -> DataFrame:
    """The customers' columns with ``valid_from``, ``valid_to`` and
    ``is_current``.

    ``delivered`` are valid delivered rows with their lineage.  Of a key's rows
    received at one time the last by file name and line number counts; one that
    changes nothing makes no version.  Rows of the customer table held before any
    delivery; those without a key stay current.
    """
    row = F.struct(*COLUMNS)
    stored = customers.select(*COLUMNS).distinct()
    received = (delivered.where("customer_key is not null").groupBy(F.col("customer_key").alias("key"), "received_at")
                .agg(F.max_by(row, F.struct("file_name", "line_no")).alias("row")))
    # What a key's first delivery is compared with, if that is a single row.
    only = (stored.where("customer_key is not null").groupBy(F.col("customer_key").alias("key"))
            .agg(F.when(F.count("*") == 1, F.first(row)).alias("stored")))
    by_time = Window.partitionBy("key").orderBy("received_at")
    changed = (received.withColumn("earlier", F.lag("row").over(by_time)).join(only, "key", "left")
               .where(~F.col("row").eqNullSafe(F.coalesce("earlier", "stored"))))
    versions = changed.select("row.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to"))
    replaced = changed.groupBy("key").agg(F.min("received_at").alias("valid_to"))
    before = stored.join(replaced, F.col("customer_key") == F.col("key"), "left").select(
        *COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return before.union(versions).withColumn("is_current", F.col("valid_to").isNull())


def customer_history(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the history of all customers, and the delivered lines that broke a
    rule, as a new version under ``target_dir`` (default: a new folder in the
    shared folder); return the stored history.  The same inputs always give the
    same history."""
    wh = open_warehouse(spark, data_dir)
    target, version = target_dir or fresh_dir(spark, "customer-history"), f"version=v{uuid.uuid4().hex[:12]}"
    parsed = parse_deliveries(wh.inbound, "customers")
    history = customer_versions(wh.customers, parsed.where("reason is null"))
    path = os.path.join(target, "customer_history", version)
    history.write.parquet(path)
    parsed.where("reason is not null").select(*LINEAGE, "reason").write.parquet(os.path.join(target, "quarantine", version))
    return spark.read.schema(history.schema).parquet(path)
