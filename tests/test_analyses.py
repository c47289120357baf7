"""Rankings, trends, shares, segments and reports against their SQL
statements on the sample tables (sf0.01 and the table copy with NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tillstar.plans import parts, rankings, reports, segments, trends
from conftest import assert_same_rows

UNORDERED = [
    (rankings.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (rankings.top_customers_per_country, rankings.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    (trends.revenue_by_country_year, trends.REVENUE_BY_COUNTRY_YEAR_SQL),
    (parts.category_share, parts.CATEGORY_SHARE_SQL),
    (parts.country_share, parts.COUNTRY_SHARE_SQL),
    (parts.subcategory_share, parts.SUBCATEGORY_SHARE_SQL),
    (segments.product_cost_segments, segments.PRODUCT_COST_SEGMENTS_SQL),
    (segments.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    (segments.customers_by_age_group, segments.CUSTOMERS_BY_AGE_GROUP_SQL),
    (reports.report_customers, reports.REPORT_CUSTOMERS_SQL),
    (reports.report_customers_corrected, reports.REPORT_CUSTOMERS_CORRECTED_SQL),
    (reports.report_products, reports.REPORT_PRODUCTS_SQL),
    (reports.report_products_corrected, reports.REPORT_PRODUCTS_CORRECTED_SQL),
    (reports.customer_segment_summary, reports.CUSTOMER_SEGMENT_SUMMARY_SQL),
    (reports.product_segment_summary, reports.PRODUCT_SEGMENT_SUMMARY_SQL),
    (reports.publish_reports, reports.PUBLISH_REPORTS_SQL),
    (reports.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
]

ORDERED = [
    (rankings.top_products, rankings.TOP_PRODUCTS_SQL),
    (rankings.top_products_ranked, rankings.TOP_PRODUCTS_RANKED_SQL),
    (rankings.bottom_products, rankings.BOTTOM_PRODUCTS_SQL),
    (rankings.bottom_products_ranked, rankings.BOTTOM_PRODUCTS_RANKED_SQL),
    (rankings.top_customers_ranked, rankings.TOP_CUSTOMERS_RANKED_SQL),
    (trends.sales_by_year, trends.SALES_BY_YEAR_SQL),
    (trends.sales_by_month, trends.SALES_BY_MONTH_SQL),
    (trends.running_sales, trends.RUNNING_SALES_SQL),
    (trends.running_sales_all_time, trends.RUNNING_SALES_ALL_TIME_SQL),
    (trends.monthly_sales_yoy, trends.MONTHLY_SALES_YOY_SQL),
    (trends.product_yearly_performance, trends.PRODUCT_YEARLY_PERFORMANCE_SQL),
    (trends.category_sales_by_year, trends.CATEGORY_SALES_BY_YEAR_SQL),
    (trends.fulfillment_lead_time, trends.FULFILLMENT_LEAD_TIME_SQL),
    (trends.basket_size_by_month, trends.BASKET_SIZE_BY_MONTH_SQL),
    (trends.monthly_seasonality, trends.MONTHLY_SEASONALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", UNORDERED, ids=[q.__name__ for q, _ in UNORDERED])
def test_unordered(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_ordered(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir, ordered=True)
