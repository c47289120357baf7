"""Refresh the whole warehouse from its deliveries.

Merged dimensions and newly delivered sales become visible together: each
refresh writes its dimensions into new folders, notes up to which batch the
ingested sales belong to it, and is then committed as one version.  Until
then readers see the version before.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.plans.deliveries import merge_dimension
from tillstar.plans.ingest import QUARANTINE, CommittedTables, DeliveryStore, ingest, new_attempt
from tillstar.plans.reports import customer_report, product_report
from tillstar.session import fresh_dir
from tillstar.sources.deliveries import LINEAGE, parse_deliveries
from tillstar.sources.warehouse import Warehouse, open_warehouse

DIMENSIONS = {"customers": schemas.CUSTOMERS, "products": schemas.PRODUCTS}


class RefreshedWarehouse(CommittedTables):
    """The newest committed version of a warehouse, kept under one folder."""

    def __init__(self, warehouse: Warehouse, root: str):
        super().__init__(warehouse.spark, root)
        self.warehouse = warehouse
        self.deliveries = DeliveryStore(warehouse.spark, os.path.join(self.root, "deliveries"))

    def _newest(self, table: str, schema: str) -> DataFrame:
        return self.committed(table, schema).where(F.col("batch_id") == self.next_batch() - 1).drop("batch_id")

    def dimension(self, kind: str) -> DataFrame:
        """The merged ``customers`` or ``products``."""
        schema = schemas.SCHEMAS[DIMENSIONS[kind]]
        return self._newest(kind, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))

    def quarantine(self) -> DataFrame:
        """Delivered lines of customers and products that broke a rule; those of
        sales are in ``deliveries``."""
        return self._newest("quarantine", QUARANTINE)

    def sales(self) -> DataFrame:
        """The stored order lines and the delivered ones of this version."""
        last = self._newest("included", "last_batch int").first()
        added = self.deliveries.kept_rows().where(F.col("batch_id") <= (last.last_batch if last else -1))
        return self.warehouse.sales.unionByName(added.select(*schemas.SALES_SCHEMA.fieldNames()))

    def refresh(self) -> None:
        """Apply all deliveries and commit the result as a new version."""
        lines = self.warehouse.inbound
        ingest(self.spark, lines, self.deliveries.root)
        version, attempt = self.next_batch(), new_attempt()
        for kind, table in DIMENSIONS.items():
            merge_dimension(self.warehouse.table(table), lines, kind).write.parquet(self._path(kind, version, attempt))
        refused = parse_deliveries(lines, "customers").select(*LINEAGE, "reason").union(
            parse_deliveries(lines, "products").select(*LINEAGE, "reason")).where("reason is not null")
        refused.write.parquet(self._path("quarantine", version, attempt))
        (self.spark.createDataFrame([(self.deliveries.next_batch() - 1,)], "last_batch int")
         .write.parquet(self._path("included", version, attempt)))
        self.commit(version, attempt)


def refresh_warehouse(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Apply all customer, product and sales deliveries to the warehouse,
    publish both reports over the result and return the customer report.

    Delivered keys replace or extend the dimensions, valid sales lines are
    added once, invalid lines are set aside.  ``target_dir`` keeps the refreshed
    tables (default: a new folder in the shared folder); running again with it,
    also after a stop, gives the same tables.
    """
    refreshed = RefreshedWarehouse(open_warehouse(spark, data_dir), target_dir or fresh_dir(spark, "warehouse-refresh"))
    refreshed.refresh()
    sales = refreshed.sales()
    customer_report(sales, refreshed.dimension("customers"), as_of).createOrReplaceTempView("report_customers")
    product_report(sales, refreshed.dimension("products"), as_of).createOrReplaceTempView("report_products")
    return spark.table("report_customers")
