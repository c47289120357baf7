"""Exploration queries against their SQL statements on the sample tables."""

from __future__ import annotations

import os

import pytest

from tillstar.plans import explore
from conftest import assert_same_rows

CASES = [
    (explore.distinct_countries, explore.DISTINCT_COUNTRIES_SQL),
    (explore.order_date_range, explore.ORDER_DATE_RANGE_SQL),
    (explore.customer_age_range, explore.CUSTOMER_AGE_RANGE_SQL),
    (explore.total_sales, explore.TOTAL_SALES_SQL),
    (explore.items_sold, explore.ITEMS_SOLD_SQL),
    (explore.avg_selling_price, explore.AVG_SELLING_PRICE_SQL),
    (explore.order_counts, explore.ORDER_COUNTS_SQL),
    (explore.product_count, explore.PRODUCT_COUNT_SQL),
    (explore.customer_count, explore.CUSTOMER_COUNT_SQL),
    (explore.ordering_customer_count, explore.ORDERING_CUSTOMER_COUNT_SQL),
    (explore.key_metrics, explore.KEY_METRICS_SQL),
    (explore.key_metrics_corrected, explore.KEY_METRICS_CORRECTED_SQL),
    (explore.customers_by_country, explore.CUSTOMERS_BY_COUNTRY_SQL),
    (explore.customers_by_gender, explore.CUSTOMERS_BY_GENDER_SQL),
    (explore.products_by_category, explore.PRODUCTS_BY_CATEGORY_SQL),
    (explore.avg_cost_by_category, explore.AVG_COST_BY_CATEGORY_SQL),
    (explore.revenue_by_category, explore.REVENUE_BY_CATEGORY_SQL),
    (explore.revenue_by_customer, explore.REVENUE_BY_CUSTOMER_SQL),
    (explore.items_by_country, explore.ITEMS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_hierarchy_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(explore.product_hierarchy(spark, data_dir), explore.PRODUCT_HIERARCHY_SQL,
                     data_dir, ordered=True)
