"""Intake checks, withdrawn deliveries, the wide sales table, revenue classes
and repurchase odds.

Small tables and delivered lines here are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, write_tables
from tillstar import schemas
from tillstar.operators.running import with_running_total
from tillstar.plans import classes, deliveries, intake, mart, repurchase
from tillstar.plans.warehouse import TableExists, ensure_namespace

DAY = dt.date(2024, 1, 1)


def _sale(order="O1", product=1, customer=1, day=DAY, amount=10) -> tuple:
    return order, product, customer, day, None, None, amount, 1, amount


def _file(name: str, day: int, *lines: str) -> list[tuple]:
    at = dt.datetime(2024, 1, day, 12)
    first = hash(name) % 10**12 * 100
    return [(first + n, name, n, at, line) for n, line in enumerate(("header", *lines), 1)]


def _customer(key: int, name: str = "Ada", country: str | None = "Peru") -> tuple:
    return key, key, f"C{key}", name, "Q", country, None, None, None, None


def _product(key: int, cost: int = 3) -> tuple:
    return key, key, f"P{key}", f"Thing {key}", "X", "Toys", "Balls", "No", cost, "Fun", None


def test_acceptance_knows_only_what_had_arrived(spark):
    folder = write_tables(spark, {
        "dim_customers": [_customer(1)], "dim_products": [_product(1)],
        "inbound_lines": [
            *_file("inbound/sales/a.csv", 2, "O1,1,1,2024-01-01,,,10,1,10", "O2,2,7,2023-12-30,,,,1,5", "O3,1,,,,,5,1,5", "broken"),
            *_file("inbound/customers_1.csv", 3, "7,7,C7,Bo,Q,Peru,,,,", "8,8"),
            *_file("inbound/sales/b.csv", 4, "O4,1,7,2024-01-03,,,20,1,20", "O5,,8,2024-01-03,,,1,1,1"),
            *_file("inbound/sales/empty.csv", 5),
        ]})
    found = {r[0][14:]: tuple(r)[2:] for r in intake.delivery_acceptance(spark, folder).collect()}
    assert found == {
        "a.csv": (4, 3, 15, dt.date(2023, 12, 30), DAY, 1, 1),
        "b.csv": (2, 2, 21, dt.date(2024, 1, 3), dt.date(2024, 1, 3), 1, 0),
        "empty.csv": (0, 0, None, None, None, 0, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_acceptance_agrees_with_the_rejected_lines(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    refused = intake.delivery_acceptance(spark, data_dir).agg(F.sum(F.col("data_lines") - F.col("valid_lines"))).first()[0]
    assert refused == deliveries.validate_inbound_lines(spark, data_dir).where("kind = 'sales'").count()


def test_mart_keeps_every_line_once(spark, monkeypatch):
    folder = write_tables(spark, {
        "fact_sales": [_sale(), _sale(), _sale(customer=2, day=None), _sale(customer=None, product=9), _sale(customer=3, day=dt.date(2024, 2, 9))],
        "dim_customers": [_customer(1), _customer(1), _customer(2, "Ada", None), _customer(2, "ada", "Peru")],
        "dim_products": [_product(1, 3), _product(1, 4)]})
    namespace = "mart_test"
    for _ in range(2):
        stored = mart.build_sales_mart(spark, folder, namespace)
    rows = Counter((r.customer_key, r.order_month, r.first_name, r.country, r.product_name, r.cost) for r in stored.collect())
    assert rows == {(1, DAY, "Ada", "Peru", "Thing 1", None): 2, (2, None, None, "Peru", "Thing 1", None): 1,
                    (None, DAY, None, None, None, None): 1, (3, dt.date(2024, 2, 1), None, None, "Thing 1", None): 1}
    assert [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary] == [mart.MART]

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(mart, "wide_sales", stop)
    with pytest.raises(RuntimeError):
        mart.build_sales_mart(spark, folder, namespace)
    assert spark.table(f"{namespace}.{mart.MART}").count() == 5


def test_mart_stores_wide_lines_without_shuffling_them(spark):
    folder = write_tables(spark, {"fact_sales": [_sale()], "dim_customers": [_customer(1)], "dim_products": [_product(1, 3)]})
    sales = os.path.join(folder, "fact_sales.parquet")
    spark.read.parquet(sales).write.mode("append").parquet(sales)
    stored = mart.build_sales_mart(spark, folder, "mart_files")
    # Two tasks read a file each, and each of them wrote its own line of the month.
    assert stored.count() == len(stored.inputFiles()) == 2


def test_mart_never_drops_files_of_others(spark):
    ensure_namespace(spark, "mart_taken")
    spark.sql(f"CREATE TABLE mart_taken.{mart.MART} (a int) USING parquet")
    with pytest.raises(TableExists):
        mart.build_sales_mart(spark, write_tables(spark, {}), "mart_taken")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classes_equal_their_statement(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(classes.product_abc_classes(spark, data_dir), classes.PRODUCT_ABC_CLASSES_SQL, data_dir)


def test_classes_by_hand(spark):
    def found(*amounts):
        sales = spark.createDataFrame([_sale(product=p, amount=a) for p, a in enumerate(amounts)] + [_sale(product=None)], schemas.SALES_SCHEMA)
        return [tuple(r) for r in classes.abc_classes(sales).orderBy("sales_rank").collect()]

    assert found(5, 79, None, 16) == [(1, 79, 1, 0.79, "A"), (3, 16, 2, 0.95, "A"), (0, 5, 3, 1.0, "C"), (2, 0, 4, 1.0, "C")]
    assert found(0, None) == [(0, 0, 1, None, "C"), (1, 0, 2, None, "C")]
    assert found() == []


def test_running_total_over_many_ranges(spark):
    r = random.Random(2)
    rows = [(i, r.choice([None, 0, 0, 0, r.randint(-5, 90)])) for i in range(3000)]
    total, expected = 0, []
    for position, (i, n) in enumerate(sorted(rows, key=lambda x: (-(x[1] if x[1] is not None else -10**9), x[0])), 1):
        total += n or 0
        expected.append((i, n, position, total))
    df = spark.createDataFrame(rows, "id long, n int")
    got = with_running_total(df, [F.desc("n"), F.asc("id")], "n")
    assert [tuple(x)[:4] for x in got.orderBy("position").collect()] == expected
    assert got.select("whole").distinct().collect() == [(total,)]


def test_odds_rank_and_fit(spark, mid_dir):
    """Better than one chance for all, and about as good in order as the number of orders."""
    sales = spark.read.parquet(os.path.join(mid_dir, "fact_sales.parquet"))
    rows = repurchase.repurchase_odds(spark, mid_dir).collect()
    as_of = sales.agg(F.date_sub(F.max("order_date"), 90)).first()[0]
    past = sales.where((F.col("order_date") <= F.lit(as_of)) & F.col("customer_key").isNotNull())
    orders = {r[0]: r[1] for r in past.groupBy("customer_key").agg(F.count_distinct("order_number")).collect()}
    assert {r.customer_key for r in rows} == set(orders)

    def area(score):
        groups = {}
        for r in rows:
            groups.setdefault(score(r), []).append(r.ordered_again)
        better, lower = 0.0, 0
        for _, again in sorted(groups.items()):
            others = len(again) - sum(again)
            better += sum(again) * (lower + others / 2)
            lower += others
        return better / lower / (len(rows) - lower)

    assert area(lambda r: r.probability) >= area(lambda r: orders[r.customer_key]) - 0.02
    share = sum(r.ordered_again for r in rows) / len(rows)
    assert sum((r.probability - r.ordered_again) ** 2 for r in rows) <= sum((share - r.ordered_again) ** 2 for r in rows) * 1.02


def test_odds_see_nothing_later(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(0, 300, 10)]
    known = [_sale(f"O{c}-{d}", customer=c, day=d) for c in range(1, 9) for d in days[::c]]
    later = [_sale("late", customer=c, day=DAY + dt.timedelta(days=320)) for c in (1, 8, 99)]
    as_of = days[-1]

    def found(lines):
        return {r.customer_key: r for r in repurchase.odds(spark.createDataFrame(lines, schemas.SALES_SCHEMA).coalesce(1), as_of).collect()}

    before, after = found(known), found(known + later)
    assert before.keys() == after.keys() == set(range(1, 9))
    assert all(before[c].probability == pytest.approx(after[c].probability) for c in before)
    assert {c for c in after if after[c].ordered_again} == {1, 8}
    assert not any(r.ordered_again for r in before.values())


def test_odds_without_a_past(spark):
    empty = spark.createDataFrame([], schemas.SALES_SCHEMA)
    assert repurchase.odds(empty).count() == 0
    one = spark.createDataFrame([_sale(), _sale(day=DAY + dt.timedelta(days=90))], schemas.SALES_SCHEMA)
    assert [tuple(r) for r in repurchase.odds(one).collect()] == [(1, DAY, True, 0.5)]
