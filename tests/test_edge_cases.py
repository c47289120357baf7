"""Hand-computed expectations on a small invented warehouse that exercises
thresholds, NULL names and dates, unmatched keys, shared product names and
both month rules.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tillstar import schemas
from tillstar.plans import explore, parts, rankings, reports, segments, trends
from conftest import write_tables

AS_OF = "2024-06-15"
D = dt.date.fromisoformat


def _customer(key, cid, number, first, last, country, gender, birth):
    return (key, cid, number, first, last, country, None, gender, D(birth) if birth else None, None)


def _product(key, pid, name, category, sub, cost):
    return (key, pid, None, name, None, category, sub, None, cost, None, None)


def _sale(order, product, customer, day, amount, qty, price):
    return (order, product, customer, D(day) if day else None, None, None, amount, qty, price)


CUSTOMERS = [
    _customer(1, 101, "C1", "Ana", "Diaz", "Spain", "Female", "2004-06-16"),
    _customer(2, 102, "C2", "Bo", None, None, "Male", "2004-06-15"),
    _customer(3, 103, "C3", None, "Chen", "Unknown", "n/a", "1984-06-16"),
    _customer(4, 104, "C4", "Dee", "Eze", "Spain", None, None),
    _customer(5, 105, "C5", "Eli", "Fox", "n/a", "Male", "1974-06-16"),
    _customer(6, 105, "C6", "Eli", "Fox", "n/a", "Male", "1974-06-15"),
]

PRODUCTS = [
    _product(1, 201, "Alpha", "Bikes", "Road", 97),
    _product(2, 202, "Beta", "Bikes", "Road", 100),
    _product(3, 203, "Beta", "Parts", "Chain", 500),
    _product(4, 204, "Gamma", None, None, 1000),
    _product(5, 205, "Delta", "Unknown", "Misc", 1001),
    _product(6, 206, "Omega", "Parts", "Chain", None),
]

SALES = [
    _sale("O1", 1, 1, "2022-01-31", 2500, 1, 2500),
    _sale("O2", 1, 1, "2023-01-01", 2501, 1, 2501),
    _sale("O3", 2, 2, "2022-03-10", 2000, 1, 2000),
    _sale("O3", 2, 2, "2022-03-10", 1000, 1, 1000),
    _sale("O4", 2, 2, "2023-03-10", 2000, 2, 1000),
    _sale("O5", 1, 3, "2024-05-31", 45000, 3, 15000),
    _sale("O5", 2, 3, "2024-05-31", 45000, 3, 15000),
    _sale("O6", 3, 4, "2020-02-29", 10000, 1, 10000),
    _sale("O7", 4, 4, "2022-02-28", 9999, 1, 9999),
    _sale("O8", 4, 5, None, 7, 1, 7),
    _sale("O9", 6, 5, "2023-07-04", None, 1, None),
    _sale("O10", 99, 98, "2023-12-31", 30, 1, 30),
    _sale("O11", 97, 96, "2024-01-01", 20, 1, 20),
]


@pytest.fixture(scope="module")
def edge_dir(spark):
    return write_tables(spark, {schemas.CUSTOMERS: CUSTOMERS, schemas.PRODUCTS: PRODUCTS,
                                schemas.SALES: SALES})


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_customer_report(spark, edge_dir):
    cols = ["customer_key", "customer_name", "age", "age_group", "customer_segment", "recency",
            "total_orders", "total_sales", "total_products", "lifespan_months", "avg_order_value"]
    got = reports.report_customers(spark, edge_dir, AS_OF)
    assert _rows(got, cols) == sorted([
        (1, "Ana Diaz", 19, "Under 20", "VIP", 17, 2, 5001, 1, 12, 2500),
        (2, "Bo ", 20, "20-29", "Regular", 15, 2, 5000, 1, 12, 2500),
        (3, " Chen", 39, "30-39", "New", 0, 1, 90000, 2, 0, 90000),
        (4, "Dee Eze", None, "50 and Above", "VIP", 27, 2, 19999, 2, 24, 9999),
        (5, "Eli Fox", 49, "40-49", "New", 11, 1, None, 1, 0, None),
        (None, " ", None, "50 and Above", "New", 5, 2, 50, 2, 1, 25),
    ], key=repr)
    monthly = {r.customer_key: r.avg_monthly_value for r in got.collect()}
    assert monthly[1] == pytest.approx(416.75) and monthly[2] == pytest.approx(5000 / 12)
    assert monthly[3] == 90000.0 and monthly[4] == pytest.approx(19999 / 24)
    assert monthly[5] is None and monthly[None] == 50.0


def test_product_report(spark, edge_dir):
    cols = ["product_key", "total_orders", "total_sales", "product_segment", "total_quantity",
            "total_unique_customers", "recency_months", "avg_order_revenue"]
    got = reports.report_products(spark, edge_dir, AS_OF)
    assert _rows(got, cols) == sorted([
        (1, 3, 50001, "High-Perfomer", 5, 2, 1, 16667),
        (2, 4, 50000, "Mid-Performer", 7, 2, 1, 12500),
        (3, 1, 10000, "Mid-Performer", 1, 1, 52, 10000),
        (4, 1, 9999, "Low-Performer", 1, 1, 28, 9999),
        (6, 1, None, "Low-Performer", 1, 1, 11, None),
        (None, 2, 50, "Low-Performer", 2, 2, 5, 25),
    ], key=repr)
    monthly = {r.product_key: r.avg_monthly_revenue for r in got.collect()}
    assert monthly[1] == pytest.approx(50001 / 28) and monthly[2] == pytest.approx(50000 / 26)
    corrected = {r.product_key: (r.total_orders, r.product_segment)
                 for r in reports.report_products_corrected(spark, edge_dir, AS_OF).collect()}
    assert corrected[1] == (3, "High-Performer") and corrected[2] == (3, "Mid-Performer")


def test_measures(spark, edge_dir):
    assert explore.total_sales(spark, edge_dir).first()[0] == 120057
    assert tuple(explore.order_counts(spark, edge_dir).first()) == (13, 11)


def test_empty_tables_give_one_row(spark):
    empty = write_tables(spark, {})
    assert explore.total_sales(spark, empty).collect()[0][0] is None
    assert tuple(explore.order_counts(spark, empty).first()) == (0, 0)
    assert tuple(explore.order_date_range(spark, empty).first()) == (None, None, None)
    assert reports.report_customers(spark, empty, AS_OF).count() == 0
    metrics = dict(tuple(r) for r in explore.key_metrics(spark, empty).collect())
    assert metrics == {"Total Sales": None, "Total Quantity": None, "Average Selling Price": None,
                       "Total Number of Orders": 0.0, "Unique Number of Orders": 0.0,
                       "Total Products": 0.0, "Total Number of Customers": 0.0,
                       "Total Number of Customers who placed orders": 0.0}


def test_magnitude_labels(spark, edge_dir):
    assert _rows(explore.customers_by_country(spark, edge_dir), ["country", "total_customers"]) == \
        sorted([("Spain", 2), ("Unknown", 2), ("n/a", 1)], key=repr)
    assert _rows(explore.customers_by_gender(spark, edge_dir), ["gender", "total_customers"]) == \
        sorted([("Male", 3), ("Female", 1), ("n/a", 1), (None, 1)], key=repr)
    assert _rows(explore.products_by_category(spark, edge_dir), ["category", "total_products"]) == \
        sorted([("Bikes", 2), ("Parts", 2), ("Unknown", 1), ("Unknown", 1)], key=repr)
    # 98.5 rounds up; the NULL category and the real "Unknown" stay apart.
    assert [tuple(r) for r in explore.avg_cost_by_category(spark, edge_dir).collect()] == \
        [("Unknown", 1001), ("Unknown", 1000), ("Parts", 500), ("Bikes", 99)]


def test_top_products_order(spark, edge_dir):
    assert [tuple(r) for r in rankings.top_products(spark, edge_dir).collect()] == [
        ("Omega", None), ("Beta", 60000), ("Alpha", 50001), ("Gamma", 10006), (None, 50)]
    ranked = rankings.top_products_ranked(spark, edge_dir).collect()
    assert [r.rank_product for r in ranked] == [1, 2, 3, 4, 5]


def test_running_sales_restart_each_year(spark, edge_dir):
    got = [r.running_total_sales for r in trends.running_sales(spark, edge_dir).collect()]
    assert got == [10000, 2500, 12499, 15499, 2501, 4501, 4501, 4531, 20, 90020]


def test_yearly_performance_gaps(spark, edge_dir):
    rows = {(r.product_name, r.order_year): r
            for r in trends.product_yearly_performance(spark, edge_dir).collect()}
    beta_2022 = rows[("Beta", 2022)]
    assert beta_2022.avg_sales == 15000 and beta_2022.previous_year_sales == 10000
    gamma = rows[("Gamma", 2022)]
    assert (gamma.avg_change, gamma.last_year_change) == ("Average", "No Change")


def test_category_share_text(spark, edge_dir):
    got = {r.category: r.percent_sales for r in parts.category_share(spark, edge_dir).collect()}
    assert got == {"Bikes": "83.29%", "Parts": "8.33%", None: "8.38%"}


def test_segments(spark, edge_dir):
    assert _rows(segments.product_cost_segments(spark, edge_dir), ["cost_range", "total_products"]) == \
        sorted([("Below 100", 1), ("100-500", 2), ("500-1000", 1), ("Above 1000", 2)], key=repr)
    assert _rows(segments.customer_segments(spark, edge_dir), ["customer_segment", "total_customers"]) == \
        sorted([("New", 3), ("Regular", 1), ("VIP", 1)], key=repr)
