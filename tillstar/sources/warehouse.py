"""Reading the warehouse tables.

Tables are Parquet datasets named after the table (``fact_sales.parquet``
and so on) in one folder.  Reads pass the declared schema, so no footer
inference runs and every column keeps its declared type; Catalyst prunes
each scan to the columns a query uses and pushes its filters into it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the warehouse folder with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Warehouse:
    """The star schema and the delivery lines of one warehouse folder."""

    spark: SparkSession
    data_dir: str

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.PRODUCTS)

    @property
    def sales(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.SALES)

    @property
    def inbound(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.INBOUND)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)
