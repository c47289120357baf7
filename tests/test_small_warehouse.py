"""Results worked out by hand on eight order lines.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import write_tables
from tillstar.plans import explore, parts, quality, rankings, segments, trends

D = dt.date.fromisoformat


def _customer(key, first, last, country, born) -> tuple:
    return key, 100 + key, f"C{key}", first, last, country, None, "n/a", D(born), None


def _product(key, name, category, subcategory, cost) -> tuple:
    return key, 200 + key, f"P{key}", name, None, category, subcategory, None, cost, None, None


def _sale(order, product, customer, day, shipped, due, amount, quantity, price) -> tuple:
    return order, product, customer, *(d and D(d) for d in (day, shipped, due)), amount, quantity, price


@pytest.fixture(scope="module")
def folder(spark):
    twice = _sale("C", 1, 2, "2023-01-05", None, "2023-01-17", 60, 1, 60)
    return write_tables(spark, {
        "dim_customers": [_customer(1, "Ann", "Ode", "Spain", "1990-06-15"), _customer(2, "Bob", None, "Peru", "1960-06-16")],
        "dim_products": [_product(1, "Alpha", "Bikes", "Road", 40), _product(2, "Beta", "Bikes", "Trail", 10),
                         _product(3, "Gamma", "Parts", "Chain", 5)],
        "fact_sales": [
            _sale("A", 1, 1, "2022-01-10", "2022-01-12", "2022-01-22", 100, 1, 100),
            _sale("A", 2, 1, "2022-01-10", "2022-01-25", "2022-01-22", 50, 2, 25),
            _sale("B", 3, 2, "2022-12-31", "2023-01-02", "2023-01-12", 30, 1, 30),
            twice, twice,
            _sale("D", 9, 9, "2023-01-20", "2023-01-21", "2023-02-01", 5, 1, 6),
            _sale("E", 2, 1, None, None, None, 7, 1, 7),
            _sale(None, None, None, "2023-03-01", None, None, None, 1, 9)]})


EXPECTED = [
    (trends.monthly_sales_yoy, [(D("2022-01-01"), 150, None, None), (D("2022-12-01"), 30, None, None),
                                (D("2023-01-01"), 125, 150, -25), (D("2023-03-01"), None, None, None)]),
    (trends.category_sales_by_year, [("Bikes", 2022, 150, None, None, "No Change"), ("Bikes", 2023, 120, 150, -30, "Decrease"),
                                     ("Parts", 2022, 30, None, None, "No Change"), (None, 2023, 5, None, None, "No Change")]),
    (trends.revenue_by_country_year, [("Spain", 2022, 150, 3, 1), ("Peru", 2022, 30, 1, 1), ("Peru", 2023, 120, 2, 1), (None, 2023, 5, 2, 1)]),
    # Shipped after 2, 15 and 2 days in the first year.
    (trends.fulfillment_lead_time, [(2022, 3, 3, 19 / 3, 15, 1), (2023, 4, 1, 1.0, 1, 0)]),
    (trends.basket_size_by_month, [(D("2022-01-01"), 1, 2, 3, 150, 2.0, 150.0), (D("2022-12-01"), 1, 1, 1, 30, 1.0, 30.0),
                                   (D("2023-01-01"), 2, 3, 3, 125, 1.5, 62.5)]),
    # The mean month with revenue has (150 + 30 + 125) / 3.
    (trends.monthly_seasonality, [(1, "Jan", 2, 137.5, 137.5 * 3 / 305), (3, "Mar", 1, None, None), (12, "Dec", 1, 30.0, 30.0 * 3 / 305)]),
    (parts.country_share, [("Spain", 157, 312, "50.32%"), ("Peru", 150, 312, "48.08%"), (None, 5, 312, "1.60%")]),
    (parts.subcategory_share, [("Bikes", "Road", 220, 277, "79.42%"), ("Bikes", "Trail", 57, 277, "20.58%"),
                               ("Parts", "Chain", 30, 30, "100.00%"), (None, None, 5, 5, "100.00%")]),
    (rankings.top_products_per_category, [("Bikes", "Alpha", 220, 1), ("Bikes", "Beta", 57, 2), ("Parts", "Gamma", 30, 1), (None, None, 5, 1)]),
    (rankings.top_customers_per_country, [("Spain", 1, "Ann", "Ode", 157, 1), ("Peru", 2, "Bob", None, 150, 1), (None, None, None, None, 5, 1)]),
    (rankings.bottom_products, [(None, 5), ("Gamma", 30), ("Beta", 57), ("Alpha", 220)]),
    (rankings.bottom_products_ranked, [(None, 5, 1), ("Gamma", 30, 2), ("Beta", 57, 3), ("Alpha", 220, 4)]),
    (rankings.top_customers_ranked, [(1, "Ann", "Ode", 157, 1), (2, "Bob", None, 150, 2), (None, None, None, 5, 3)]),
    (explore.distinct_countries, [("Spain",), ("Peru",)]),
    (explore.product_hierarchy, [("Bikes", "Road", "Alpha"), ("Bikes", "Trail", "Beta"), ("Parts", "Chain", "Gamma")]),
    (explore.items_sold, [(9,)]),
    (explore.avg_selling_price, [(297 / 8,)]),
    (explore.product_count, [(3,)]),
    (explore.customer_count, [(2,)]),
    (explore.ordering_customer_count, [(3,)]),
    (explore.key_metrics_corrected, [
        ("Total Sales", 312.0), ("Total Quantity", 9.0), ("Average Selling Price", 297 / 8), ("Total Number of Orders", 7.0),
        ("Unique Number of Orders", 5.0), ("Total Number of Customers who placed orders", 3.0), ("Total Products", 3.0),
        ("Total Number of Customers", 2.0)]),
    (explore.revenue_by_category, [("Bikes", 277), ("Parts", 30), (None, 5)]),
    (explore.revenue_by_customer, [(1, "Ann", "Ode", 157), (2, "Bob", None, 150), (None, None, None, 5)]),
    (explore.items_by_country, [("Spain", 4), ("Peru", 3), (None, 2)]),
    (quality.sales_quality_profile, [(8, 1, 1, 1, 1, 1, 1, 1, 1)]),
    (quality.orphan_sales_keys, [("customer", 9, 1, 5), ("product", 9, 1, 5)]),
    (quality.duplicate_dimension_keys, []),
    (quality.duplicate_sales_lines, [("C", 1, 2, D("2023-01-05"), None, D("2023-01-17"), 60, 1, 60, 2)]),
    (quality.order_summary, [("A", 1, D("2022-01-10"), 2, 3, 150), ("B", 2, D("2022-12-31"), 1, 1, 30), ("C", 2, D("2023-01-05"), 2, 2, 120),
                             ("D", 9, D("2023-01-20"), 1, 1, 5), ("E", 1, None, 1, 1, 7)]),
]


@pytest.mark.parametrize("query,expected", EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_result_by_hand(spark, folder, query, expected):
    def in_order(rows):
        return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])

    found = [tuple(r) for r in query(spark, folder).collect()]
    assert len(found) == len(expected)
    for got, want in zip(in_order(found), in_order(expected)):
        assert got == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want)


def test_ages_on_the_eve_of_a_birthday(spark, folder):
    assert {tuple(r) for r in segments.customers_by_age_group(spark, folder, "2025-06-15").collect()} == {("30-39", 1), ("50 and Above", 1)}
    assert tuple(explore.customer_age_range(spark, folder, "2025-06-15").first()) == (D("1960-06-16"), 64, D("1990-06-15"), 35)
