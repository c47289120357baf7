"""Queries that follow customers, products and deliveries over time.

Small tables and delivered lines here are invented for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, write_tables
from tillstar import schemas
from tillstar.plans import baskets, behaviour, cube, deliveries, forecast, history, margins
from tillstar.sources.warehouse import open_warehouse

QUERIES = [
    (behaviour.customer_segment_moves, behaviour.CUSTOMER_SEGMENT_MOVES_SQL),
    (behaviour.active_customers_daily, behaviour.ACTIVE_CUSTOMERS_DAILY_SQL),
    (baskets.product_pair_affinity, baskets.PRODUCT_PAIR_AFFINITY_SQL),
    (cube.revenue_cube, cube.REVENUE_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_equals_its_statement(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query", [q for q, _ in QUERIES] + [margins.order_line_margins, forecast.forecast_category_sales,
                                                             history.customer_history])
def test_empty_tables(spark, query):
    assert query(spark, write_tables(spark, {})).count() == 0


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _line(order: str | None, product: int | None, customer: int | None, day: str | None, amount: int | None = 10) -> tuple:
    return order, product, customer, day and _day(day), None, None, amount, 2, 5


@pytest.mark.parametrize("block", [3, 200])
def test_pairs_of_large_and_equal_baskets(spark, block):
    r = random.Random(4)
    orders = {f"O{i}": set(r.sample(range(12), r.randint(1, 4))) for i in range(200)}
    orders["large"] = set(range(150))
    lines = [_line(o, p, 1, None) for o, items in orders.items() for p in items for _ in range(1 + p % 2)]
    rows = baskets.pair_affinity(spark.createDataFrame(lines + [_line(None, 1, 1, None), _line("O1", None, 1, None)], schemas.SALES_SCHEMA),
                                 block).collect()
    together = Counter(pair for items in orders.values() for pair in itertools.combinations(sorted(items), 2))
    sold = Counter(p for items in orders.values() for p in items)
    assert {(r.product_key_a, r.product_key_b): r.orders_together for r in rows} == together
    for r in rows:
        assert r.support == r.orders_together / len(orders)
        assert r.lift == pytest.approx(r.orders_together * len(orders) / (sold[r.product_key_a] * sold[r.product_key_b]))


def test_segments_stay_through_years_without_orders(spark):
    sales = [_line("A", 1, 1, "2019-01-05", 6000), _line("B", 1, 1, "2020-03-01", 1), _line("C", 1, 2, "2022-01-01"),
             _line("D", 1, 3, "2019-01-01"), _line("E", 1, 3, "2022-06-01", None)]
    found = behaviour.customer_segment_moves(spark, write_tables(spark, {schemas.SALES: sales})).collect()
    assert {tuple(r) for r in found} == {
        (2019, None, "New", 2), (2020, "New", "VIP", 1), (2020, "New", "New", 1),
        (2022, "VIP", "VIP", 1), (2022, None, "New", 1), (2022, "New", "Regular", 1)}


def test_customers_join_and_lapse(spark):
    sales = [_line("A", 1, 1, "2024-01-01"), _line("B", 1, 1, "2024-01-04"), _line("C", 1, 2, "2024-01-03"),
             _line("D", 1, 1, "2024-01-09")]
    found = behaviour.active_customers_daily(spark, write_tables(spark, {schemas.SALES: sales}), window_days=3)
    assert [tuple(r)[1:] for r in found.orderBy("activity_date").collect()] == [
        (1, 1, 0), (1, 0, 0), (2, 1, 0), (2, 0, 0), (2, 0, 0), (1, 0, 1), (0, 0, 1), (0, 0, 0), (1, 1, 0)]


def test_totals_differ_from_groups_without_a_value(spark):
    sales = [_line("A", 9, 9, "2024-01-01", 7)]  # neither key is known
    found = cube.revenue_cube(spark, write_tables(spark, {schemas.SALES: sales})).collect()
    assert len(found) == 8 and {r.total_sales for r in found} == {7} and {r.total_customers for r in found} == {1}
    assert {(r.all_categories, r.all_countries, r.all_years) for r in found} == set(itertools.product([True, False], repeat=3))
    assert all((r.order_year is None) == r.all_years for r in found)


def test_buyers_count_once_in_every_total(spark):
    def customer(key, country):
        return key, 1, "C", "A", "B", country, None, None, None, None

    def item(key, category):
        return key, 1, "P", "Name", "C", category, "Sub", "Yes", 1, "Road", None

    sales = [_line("A", 1, 1, "2023-01-01"), _line("B", 2, 1, "2024-01-01"), _line("C", 1, 2, "2024-01-01", None),
             _line("D", 3, None, "2024-01-01"), _line("E", 9, 9, "2023-01-01"), _line("F", 2, 9, None)]
    folder = write_tables(spark, {schemas.CUSTOMERS: [customer(1, "Spain"), customer(1, "France"), customer(2, None)],
                                  schemas.PRODUCTS: [item(1, "Bikes"), item(1, "Bikes"), item(2, "Parts"), item(3, None)],
                                  schemas.SALES: sales})
    found = cube.revenue_cube(spark, folder)
    assert_same_rows(found, cube.REVENUE_CUBE_SQL, folder)
    # Lines multiplied for all totals would have to be told apart by buyer in every one.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def _delivered(name: str, day: int, *lines: str) -> list[tuple]:
    return [(100 * day + n, name, n, dt.datetime(2024, 10, day, 8), line) for n, line in enumerate(["header", *lines], 1)]


def test_costs_hold_from_the_day_of_delivery(spark, data_root):
    def product(key, cost):
        return key, 1, "P", "Name", "C", "Cat", "Sub", "Yes", cost, "Road", None

    def text(key, cost):
        return f"{key},1,P,Name,C,Cat,Sub,Yes,{cost},Road,"

    inbound = (_delivered("inbound/products_a.csv", 5, text(1, 7), text(1, 8), text(3, 4)) + _delivered("inbound/products_b.csv", 9, text(1, "")))
    sales = [_line(str(i), key, 1, day) for i, (key, day) in enumerate(
        [(1, "2024-10-04"), (1, "2024-10-05"), (1, "2024-10-08"), (1, "2024-10-09"), (1, None), (2, "2024-10-09"), (3, "2024-10-01"),
         (3, "2024-12-01"), (4, "2024-12-01"), (None, "2024-10-09")])]
    data_dir = write_tables(spark, {schemas.PRODUCTS: [product(1, 3), product(1, 3), product(2, 5), product(2, 6), product(None, 1)],
                                    schemas.SALES: sales, schemas.INBOUND: inbound})
    found = {r.order_number: (r.unit_cost, r.margin) for r in margins.order_line_margins(spark, data_dir).collect()}
    assert [found[str(i)] for i in range(10)] == [(3, 4), (8, -6), (8, -6), (None, None), (None, None), (None, None), (None, None),
                                                  (4, 2), (None, None), (None, None)]
    data_dir = os.path.join(data_root, "odd")
    assert margins.order_line_margins(spark, data_dir).count() == open_warehouse(spark, data_dir).sales.count()


def test_customer_versions(spark, data_root):
    def stored(key, name):
        return key, 1, "C", name, None, None, None, None, None, None

    inbound = (_delivered("inbound/customers_a.csv", 1, "1,1,C,Ann,,,,,,", "2,1,C,Bo,,,,,,", "2,1,C,Bea,,,,,,", "3,1,C,New,,,,,,", ",1,C,No key,,,,,,", "bad")
               + _delivered("inbound/customers_b.csv", 5, "1,1,C,Anna,,,,,,", "2,1,C,Bea,,,,,,", "4,1,C,Di,,,,,,"))
    data_dir = write_tables(spark, {schemas.CUSTOMERS: [stored(1, "Ann"), stored(1, "Ann"), stored(2, "Bob"), stored(4, "Di"), stored(4, "Dee"),
                                                        stored(None, "Nobody")], schemas.INBOUND: inbound})
    target = tempfile.mkdtemp(prefix="tillstar-history-")
    for _ in range(2):
        found = {(r.customer_key, r.first_name, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
                 for r in history.customer_history(spark, data_dir, target).collect()}
        assert found == {(1, "Ann", None, 5, False), (1, "Anna", 5, None, True), (2, "Bob", None, 1, False), (2, "Bea", 1, None, True),
                         (3, "New", 1, None, True), (4, "Di", None, 5, False), (4, "Dee", None, 5, False), (4, "Di", 5, None, True),
                         (None, "Nobody", None, None, True)}
    data_dir = os.path.join(data_root, "odd")
    current = history.customer_history(spark, data_dir).where("is_current").select(*history.COLUMNS)
    merged = deliveries.upsert_customer_deliveries(spark, data_dir).distinct()
    assert current.exceptAll(merged).count() == 0 == merged.exceptAll(current).count()


def test_forecast_beats_the_year_before(spark, data_root):
    wh = open_warehouse(spark, os.path.join(data_root, "sf0.1"))
    months = forecast.category_months(wh.sales, wh.products).where("category is not null").persist()
    expected = {(r.category, r.month_start): r.forecast_sales for r in forecast.forecast_months(months.where("month_start < '2024-01-01'")).collect()}
    actual = {(r.category, r.month_start): r.total_sales for r in months.collect()}
    held_back = [k for k in actual if k[1].year == 2024]
    assert set(held_back) <= expected.keys()
    error = sum(abs(expected[k] - actual[k]) for k in held_back)
    assert error < sum(abs(actual[c, m.replace(year=2023)] - actual[c, m]) for c, m in held_back)


def test_forecast_repeats_a_season(spark):
    months = [("A", dt.date(2020 + k // 12, k % 12 + 1, 1), 100 + 50 * (k % 12 == 11)) for k in range(36)] + [
        (None, dt.date(2022, 12, 1), 5)]
    found = forecast.forecast_months(spark.createDataFrame(months, "category string, month_start date, total_sales bigint"))
    found = {(r.category, r.month_start): r.forecast_sales for r in found.collect()}
    assert len(found) == 24 and min(m for _, m in found) == dt.date(2023, 1, 1)
    assert all(v == pytest.approx(5 if c is None else 150 if m.month == 12 else 100) for (c, m), v in found.items())
