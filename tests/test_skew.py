"""Results on an invented warehouse with hot keys and repeated dimension
keys: one customer and one product carry about 40% of the lines, some
lines have NULL or unknown keys, and dimension keys repeat both as
identical copies and as conflicting rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillstar import schemas
from tillstar.plans import explore, parts, rankings, reports, segments, trends
from conftest import assert_same_rows, write_tables


def _build(seed: int = 7):
    rnd = random.Random(seed)
    customers = []
    for key in range(1, 41):
        birth = dt.date(1950 + key, 1 + key % 12, 1 + key % 28)
        customers.append((key, 1000 + key % 35, f"CN{key}", f"F{key}", None if key % 9 == 0 else f"L{key}",
                          ["Spain", "France", None, "n/a"][key % 4], "Single", "Female", birth, None))
    customers.append(customers[4])                                    # identical copy of key 5
    customers.append((7, 1007, "CN7b", "Other", "Name", "France", "Single", "Male", None, None))
    products = []
    for key in range(1, 16):
        products.append((key, 500 + key, f"P{key}", f"Name{key % 11}", "C", ["Bikes", "Parts", None][key % 3],
                         f"S{key % 4}", "Yes", None if key == 3 else key * 90, "Road", None))
    products.append(products[1])                                      # identical copy of key 2
    sales = []
    for i in range(3000):
        hot = rnd.random() < 0.4
        customer = 1 if hot else rnd.choice([*range(2, 41), 99, None])
        product = 1 if rnd.random() < 0.4 else rnd.choice([*range(2, 16), 77, None])
        day = None if rnd.random() < 0.02 else dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randrange(1200))
        qty = rnd.randrange(1, 5)
        price = rnd.randrange(5, 900)
        sales.append((f"SO{i // 3 if not hot else i // 2}", product, customer, day, None, None,
                      None if rnd.random() < 0.01 else qty * price, qty, price))
    return {schemas.CUSTOMERS: customers, schemas.PRODUCTS: products, schemas.SALES: sales}


@pytest.fixture(scope="module")
def skew_dir(spark):
    return write_tables(spark, _build())


CASES = [
    (reports.report_customers, reports.REPORT_CUSTOMERS_SQL),
    (reports.report_products, reports.REPORT_PRODUCTS_SQL),
    (reports.report_products_corrected, reports.REPORT_PRODUCTS_CORRECTED_SQL),
    (explore.revenue_by_customer, explore.REVENUE_BY_CUSTOMER_SQL),
    (explore.key_metrics, explore.KEY_METRICS_SQL),
    (rankings.top_customers_per_country, rankings.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    (rankings.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (trends.product_yearly_performance, trends.PRODUCT_YEARLY_PERFORMANCE_SQL),
    (trends.revenue_by_country_year, trends.REVENUE_BY_COUNTRY_YEAR_SQL),
    (parts.subcategory_share, parts.SUBCATEGORY_SHARE_SQL),
    (segments.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hot_and_repeated_keys(spark, skew_dir, query, sql):
    assert_same_rows(query(spark, skew_dir), sql, skew_dir)


def test_null_values_in_distinct_columns(spark):
    # Invented rows: lines without an order number or product key still add
    # revenue, but not to the distinct counts.
    customers = [(1, 11, "C1", "A", "B", "Spain", "Single", "Male", dt.date(1990, 1, 1), None),
                 (2, 12, "C2", "C", "D", "France", "Single", "Male", dt.date(1980, 5, 5), None)]
    products = [(7, 70, "P7", "Name7", "C", "Bikes", "Road", "Yes", 100, "Road", None)]
    sales = [("SO1", 7, 1, dt.date(2023, 1, 5), None, None, 10, 1, 10),
             (None, 7, 1, dt.date(2023, 2, 5), None, None, 20, 1, 20),
             ("SO2", None, 1, dt.date(2023, 3, 5), None, None, 30, 1, 30),
             (None, None, 2, dt.date(2023, 4, 5), None, None, 40, 1, 40),
             ("SO3", 7, None, dt.date(2023, 5, 5), None, None, 50, 1, 50),
             (None, 7, 9, dt.date(2023, 6, 5), None, None, 60, 1, 60)]
    folder = write_tables(spark, {schemas.CUSTOMERS: customers, schemas.PRODUCTS: products,
                                  schemas.SALES: sales})
    for query, sql in [(reports.report_customers, reports.REPORT_CUSTOMERS_SQL),
                       (reports.report_customers_corrected, reports.REPORT_CUSTOMERS_CORRECTED_SQL),
                       (reports.report_products, reports.REPORT_PRODUCTS_SQL),
                       (reports.report_products_corrected, reports.REPORT_PRODUCTS_CORRECTED_SQL)]:
        assert_same_rows(query(spark, folder), sql, folder)
