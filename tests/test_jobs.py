"""Jobs with state: exactly-once ingest, streaming ingest and monthly
sales, and the catalog jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.dates import completed_months
from tillstar.plans import refresh, reports, warehouse
from tillstar.sources.deliveries import DeliveryRejected
from tillstar.sources.warehouse import open_warehouse
from conftest import duck_rows, write_tables


def _land(spark, lines, landing, names):
    (lines.where(F.col("file_name").isin(names)).repartition(1)
     .write.mode("append").parquet(landing))


def test_write_warehouse_round_trip_and_refusal(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    ns = f"t_{uuid.uuid4().hex[:8]}"
    counts = dict(tuple(r) for r in warehouse.write_warehouse(spark, data_dir, ns).collect())
    for name in schemas.WAREHOUSE_TABLES:
        assert counts[name] == duck_rows(f"SELECT count(*) FROM {name}", data_dir)[0][0]
        stored = spark.table(f"{ns}.{name}")
        assert stored.schema.simpleString() == schemas.SCHEMAS[name].simpleString()
        source = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    with pytest.raises(warehouse.TableExists):
        warehouse.write_warehouse(spark, data_dir, ns)
    inventory = {r.table_name: (r.table_schema, r.table_type, r.row_count)
                 for r in warehouse.table_inventory(spark, ns).collect()}
    assert inventory == {n: (ns, "BASE TABLE", counts[n]) for n in schemas.WAREHOUSE_TABLES}


def test_column_inventory_counts_nulls(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = warehouse.column_inventory(spark, data_dir, "fact_sales").orderBy("ordinal_position").collect()
    assert [r.column_name for r in rows] == schemas.SALES_SCHEMA.fieldNames()
    assert [r.data_type for r in rows] == ["string", "bigint", "bigint", "date", "date", "date",
                                           "int", "smallint", "int"]
    for r in rows:
        want = duck_rows(f"SELECT count(*) FROM fact_sales WHERE {r.column_name} IS NULL", data_dir)[0][0]
        assert (r.null_count, r.is_nullable) == (want, "YES")


def test_snapshot_reports_replace_on_rerun(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ns = f"s_{uuid.uuid4().hex[:8]}"
    first = dict(tuple(r) for r in warehouse.snapshot_reports(spark, data_dir, ns, "2025-01-15").collect())
    second = dict(tuple(r) for r in warehouse.snapshot_reports(spark, data_dir, ns, "2025-01-15").collect())
    assert first == second and first["report_customers"] > 0
    assert spark.table(f"{ns}.report_customers").count() == first["report_customers"]


def test_build_warehouse_all_or_nothing(spark):
    # Invented delivery lines (not real data).
    lines = [
        (1, "inbound/customers_202410_000.csv", 1, "h"),
        (2, "inbound/customers_202410_000.csv", 2, "1,101,C1,Ann,Lee,Spain,Single,Female,1990-01-01,2024-01-01"),
        (3, "inbound/products_202410_000.csv", 1, "h"),
        (4, "inbound/products_202410_000.csv", 2, '7,1,"A,1",Tyre,AC,Bikes,Road,Yes,10,Road,2020-01-01'),
        (5, "inbound/sales/2024-10-01_000.csv", 1, "h"),
        (6, "inbound/sales/2024-10-01_000.csv", 2, "SO1,7,1,2024-09-30,,,10,1,10"),
    ]
    stamp = dt.datetime(2024, 10, 1, 8, 0)
    bad = [(i, f, n, stamp, t.replace("7,1,", "P7,1,", 1) if i == 4 else t) for i, f, n, t in lines]
    ns = f"b_{uuid.uuid4().hex[:8]}"
    with pytest.raises(DeliveryRejected):
        warehouse.build_warehouse(spark, write_tables(spark, {schemas.INBOUND: bad}), ns)
    assert not spark.catalog.databaseExists(ns) or not spark.catalog.listTables(ns)
    good = [(i, f, n, stamp, t) for i, f, n, t in lines]
    counts = dict(tuple(r) for r in
                  warehouse.build_warehouse(spark, write_tables(spark, {schemas.INBOUND: good}), ns).collect())
    assert counts == {"dim_customers": 1, "dim_products": 1, "fact_sales": 1}
    assert spark.table(f"{ns}.dim_products").first()["product_number"] == "A,1"


# Invented tables with one buyer.
ANN = (1, 101, "C1", "Ann", "Lee", "Spain", "Single", "Female", dt.date(1990, 1, 1), dt.date(2020, 1, 1))
TYRE = (7, 71, "T7", "Tyre", "AC", "Parts", "Road", "Yes", 10, "Road", dt.date(2020, 1, 1))


def _sale(order: str, amount: int, customer: int = 1) -> tuple:
    return order, 7, customer, dt.date(2024, 5, 1), None, None, amount, 1, amount


def test_lasting_views_follow_the_tables_in_other_sessions(spark):
    data_dir = write_tables(spark, {schemas.CUSTOMERS: [ANN], schemas.PRODUCTS: [TYRE], schemas.SALES: [_sale("A", 30)]})
    ns = f"v_{uuid.uuid4().hex[:8]}"
    warehouse.write_warehouse(spark, data_dir, ns)
    for _ in range(2):  # views are replaced
        made = {tuple(r) for r in warehouse.create_report_views(spark, ns).collect()}
        assert made == {("report_customers", 1, 30), ("report_products", 1, 30)}
    spark.createDataFrame([_sale("B", 12), _sale("C", 5, customer=99)], schemas.SALES_SCHEMA).write.insertInto(f"{ns}.fact_sales")
    other = spark.newSession()
    rows = other.table(f"{ns}.report_customers").select("customer_key", "total_orders", "total_sales").collect()
    assert {tuple(r) for r in rows} == {(1, 2, 42), (None, 1, 5)}
    assert other.table(f"{ns}.report_products").first().total_sales == 47
    kinds = {r.table_name: r.table_type for r in warehouse.table_inventory(spark, ns).collect()}
    assert kinds == {**dict.fromkeys(schemas.WAREHOUSE_TABLES, "BASE TABLE"), "report_customers": "VIEW", "report_products": "VIEW"}


def test_published_reports_see_appended_sales(spark):
    data_dir = write_tables(spark, {schemas.CUSTOMERS: [ANN], schemas.PRODUCTS: [TYRE], schemas.SALES: [_sale("A", 30)]})
    assert reports.publish_reports(spark, data_dir).first().total_sales == 30
    spark.createDataFrame([_sale("B", 12)], schemas.SALES_SCHEMA).write.mode("append").parquet(f"{data_dir}/fact_sales.parquet")
    assert spark.table("report_customers").first().total_sales == 42
    assert spark.table("report_products").first().total_sales == 42


def test_a_failing_snapshot_keeps_the_earlier_one(spark, monkeypatch):
    data_dir = write_tables(spark, {schemas.CUSTOMERS: [ANN], schemas.PRODUCTS: [TYRE], schemas.SALES: [_sale("A", 30)]})
    ns = f"k_{uuid.uuid4().hex[:8]}"
    warehouse.snapshot_reports(spark, data_dir, ns, "2025-01-15")
    before = spark.table(f"{ns}.report_customers").collect()
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "product_report", lambda *args: spark.range(1).select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            warehouse.snapshot_reports(spark, data_dir, ns, "2026-01-15")
    assert spark.table(f"{ns}.report_customers").collect() == before
    warehouse.snapshot_reports(spark, data_dir, ns, "2026-01-15")
    assert spark.table(f"{ns}.report_customers").first().recency == before[0].recency + 12


def test_completed_months_to_an_earlier_date(spark):
    row = spark.range(1).select(completed_months(F.lit("2024-06-20").cast("date"), F.lit("2023-01-09").cast("date"))).first()
    assert row[0] == -18


def test_refresh_switches_all_tables_together(spark, monkeypatch):
    """Invented deliveries: a changed and a new customer, a product, sales."""
    def delivered(*files):
        return [(100 * i + n, name, n, dt.datetime(2024, 10, 1 + i, 8), line)
                for i, (name, *lines) in enumerate(files) for n, line in enumerate(["header", *lines], 1)]

    first = delivered(
        ("inbound/customers_202410_000.csv", "1,101,C1,Ann,Moore,Spain,Married,Female,1990-01-01,2020-01-01",
         "2,102,C2,Bob,Ray,Italy,Single,Male,1980-01-01,2024-10-01", "bad"),
        ("inbound/products_202410_000.csv", "8,81,B8,Bell,AC,Parts,City,No,3,City,2024-10-01"),
        ("inbound/sales/2024-10-01_000.csv", "B,8,2,2024-09-30,,,9,3,3", "C,7,1,2024-09-30,,,5,1,5", "C,7,one,,,,,,"))
    data_dir = write_tables(spark, {schemas.CUSTOMERS: [ANN], schemas.PRODUCTS: [TYRE], schemas.SALES: [_sale("A", 30)],
                                    schemas.INBOUND: first})
    target = tempfile.mkdtemp(prefix="tillstar-refresh-")

    def state():
        store = refresh.RefreshedWarehouse(open_warehouse(spark, data_dir), target)
        return [sorted(map(repr, df.collect())) for df in (store.dimension("customers"), store.dimension("products"), store.sales())]

    def report():
        rows = refresh.refresh_warehouse(spark, data_dir, target, "2025-01-15").collect()
        return {(r.customer_name, r.total_orders, r.total_sales) for r in rows}

    assert report() == {("Ann Moore", 2, 35), ("Bob Ray", 1, 9)}
    before = state()
    assert report() == {("Ann Moore", 2, 35), ("Bob Ray", 1, 9)} and state() == before
    assert {r.product_name for r in spark.table("report_products").collect()} == {"Tyre", "Bell"}
    store = refresh.RefreshedWarehouse(open_warehouse(spark, data_dir), target)
    assert store.quarantine().count() == 1 and store.deliveries.quarantine().count() == 1

    more = [(900 + n, "inbound/sales/2024-10-09_000.csv", n, dt.datetime(2024, 10, 9), line)
            for n, line in ((1, "header"), (2, "D,7,1,2024-10-08,,,4,1,4"))]
    spark.createDataFrame(more, schemas.INBOUND_SCHEMA).write.mode("append").parquet(f"{data_dir}/inbound_lines.parquet")
    with monkeypatch.context() as stop:  # after the sales are ingested
        stop.setattr(refresh, "merge_dimension", lambda *args: spark.range(1).select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            report()
    assert state() == before
    assert report() == {("Ann Moore", 3, 39), ("Bob Ray", 1, 9)}
