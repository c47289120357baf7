"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding the sf0.001, sf0.01 and sf0.1 warehouse folders comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillstar.schemas import SCHEMAS, WAREHOUSE_TABLES, INBOUND
from tillstar.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="tillstar-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_rows(sql: str, data_dir: str, tables=(*WAREHOUSE_TABLES, INBOUND)) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    got = normalize([tuple(r) for r in spark_df.collect()])
    want = normalize(duck_rows(sql, data_dir))
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write small invented tables with the warehouse schemas to a new
    folder and return it."""
    folder = tempfile.mkdtemp(prefix="tillstar-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
