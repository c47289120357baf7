"""Warehouse jobs on the session catalog: store the star schema as typed
tables, profile the namespace and its columns, build the warehouse from
CSV deliveries and snapshot the reports.

Namespaces are created with a location in the shared folder the cluster
names in ``spark.checkpoint.dir`` unless a location is given, so the
stored files are on the cluster's shared file system.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.plans.deliveries import strict_load
from tillstar.plans.reports import customer_report, customer_report_sql, product_report, product_report_sql
from tillstar.session import fresh_dir, shared_dir
from tillstar.sources.warehouse import open_warehouse

STANDARD_NAMESPACE = "gold"


class TableExists(RuntimeError):
    """A table to be created already exists in the namespace."""


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` if absent, located in the shared folder."""
    if spark.catalog.databaseExists(namespace):
        return
    where = location or os.path.join(shared_dir(spark), "warehouse", f"{namespace}-{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{where}'")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def row_counts(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of stored objects (one lazy count each)."""
    counts = [spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
                 location: str | None = None) -> DataFrame:
    """Create typed tables ``namespace.<name>`` and write every row of each
    DataFrame unchanged; fail without change if any of them exists."""
    ensure_namespace(spark, namespace, location)
    existing = {t.name.lower() for t in spark.catalog.listTables(namespace)}
    clash = sorted(n for n in tables if n.lower() in existing)
    if clash:
        raise TableExists(f"{namespace} already has {', '.join(clash)}")
    created: list[str] = []
    try:
        for name, df in tables.items():
            spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({_ddl(df.schema)}) USING parquet")
            created.append(name)
            df.write.insertInto(f"`{namespace}`.`{name}`")
    except Exception:
        for name in created:
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        raise
    return row_counts(spark, namespace, list(tables))


def write_warehouse(spark: SparkSession, data_dir: str, namespace: str = STANDARD_NAMESPACE,
                    location: str | None = None) -> DataFrame:
    """Store the three warehouse tables as typed catalog tables in
    ``namespace`` (created if absent) and return each table's stored row
    count.  Fails, changing nothing, if one of the tables already exists."""
    wh = open_warehouse(spark, data_dir)
    return store_tables(spark, {name: wh.table(name) for name in schemas.WAREHOUSE_TABLES}, namespace, location)


def table_inventory(spark: SparkSession, namespace: str = STANDARD_NAMESPACE) -> DataFrame:
    """Every table and view of ``namespace`` (session views from elsewhere
    excluded) with its kind and the rows a full read returns."""
    objects = [t for t in spark.catalog.listTables(namespace)
               if not t.isTemporary and (t.namespace or [namespace])[-1] == namespace]
    rows = [(t.name.lower(), "VIEW" if t.tableType == "VIEW" else "BASE TABLE") for t in objects]
    kinds = spark.createDataFrame(rows, "table_name string, table_type string")
    counts = row_counts(spark, namespace, [r[0] for r in rows]) if rows else \
        spark.createDataFrame([], "table_name string, row_count bigint")
    return (kinds.join(counts, "table_name")
            .select(F.lit(namespace).alias("table_schema"), "table_name", "table_type", "row_count"))


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse tables of a folder with their row counts, read without
    touching the catalog: ``table_name, row_count``."""
    wh = open_warehouse(spark, data_dir)
    counts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in schemas.WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, declared type, nullability and the
    number of NULL rows, from one aggregate pass over the table."""
    fields = df.schema.fields
    nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    parts = ", ".join(
        f"'{f.name.lower()}', CAST({i + 1} AS BIGINT), '{schemas.type_name(f.dataType)}', "
        f"'{'YES' if f.nullable else 'NO'}', n{i}"
        for i, f in enumerate(fields))
    return nulls.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_name, ordinal_position, data_type, is_nullable, null_count)"
    ).select(F.lit(table_name).alias("table_name"), "*")


def column_inventory(spark: SparkSession, data_dir: str, table: str = schemas.CUSTOMERS) -> DataFrame:
    """Profile one warehouse table's columns (default: dim_customers)."""
    return column_profile(open_warehouse(spark, data_dir).table(table), table)


def build_warehouse(spark: SparkSession, data_dir: str, namespace: str = STANDARD_NAMESPACE,
                    location: str | None = None) -> DataFrame:
    """Whole setup job: strictly load the customer, product and sales CSV
    deliveries and store them as three typed tables in ``namespace``.

    Every line of every file is validated before anything is stored; one bad
    line raises :class:`~tillstar.sources.deliveries.DeliveryRejected`.
    """
    lines = open_warehouse(spark, data_dir).inbound
    loaded = {table: strict_load(lines, kind)
              for kind, (_prefix, table) in schemas.DELIVERY_KINDS.items()}
    return store_tables(spark, loaded, namespace, location)


def create_report_views(spark: SparkSession, namespace: str = STANDARD_NAMESPACE) -> DataFrame:
    """Create the lasting views ``report_customers`` and ``report_products`` over
    the warehouse tables of ``namespace``; return how many rows each has and
    their total revenue.

    The views are SQL text in the catalog: any session that shares it reads
    them by name, over the tables and for the date of the read.  Views made
    earlier are replaced, tables of these names make the job fail.
    """
    sales, customers, products = (f"`{namespace}`.`{name}`" for name in (schemas.SALES, schemas.CUSTOMERS, schemas.PRODUCTS))
    views = {"report_customers": customer_report_sql(sales, customers), "report_products": product_report_sql(sales, products)}
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")
    read = [spark.table(f"`{namespace}`.`{name}`").agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count"),
                                                      F.sum("total_sales").alias("total_sales")) for name in views]
    return read[0].union(read[1])


def snapshot_reports(spark: SparkSession, data_dir: str, namespace: str = STANDARD_NAMESPACE,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Store both reports for ``as_of`` as lasting tables
    ``namespace.report_customers`` and ``namespace.report_products``,
    replacing earlier snapshots; return the stored row counts.

    Both are written to new folders first, and only then do the tables point
    to them, so a run that fails leaves the earlier snapshots as they were.
    """
    wh = open_warehouse(spark, data_dir)
    ensure_namespace(spark, namespace)
    reports = {"report_customers": customer_report(wh.sales, wh.customers, as_of),
               "report_products": product_report(wh.sales, wh.products, as_of)}
    paths = {name: fresh_dir(spark, name) for name in reports}
    for name, df in reports.items():
        df.write.parquet(paths[name])
    for name, df in reports.items():
        table = f"`{namespace}`.`{name}`"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{paths[name]}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} ({_ddl(df.schema)}) USING parquet LOCATION '{paths[name]}'")
    return row_counts(spark, namespace, list(reports))
