"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tillstar.plans import (approximate, behaviour, deliveries, explore, parts, quality, rankings,
                            reports, segments, trends)

QUERIES = [
    explore.key_metrics, explore.revenue_by_customer, explore.items_by_country,
    rankings.top_products, rankings.top_customers_per_country, trends.product_yearly_performance,
    trends.monthly_sales_yoy, trends.revenue_by_country_year, parts.subcategory_share,
    segments.customer_segments, reports.report_customers, reports.report_products,
    quality.sales_quality_profile, quality.orphan_sales_keys, quality.duplicate_dimension_keys,
    behaviour.cohort_retention, approximate.approx_order_value_quantiles,
    deliveries.validate_inbound_lines, deliveries.redelivered_files, deliveries.late_inbound_lines,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_nodes(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{query.__name__} plan has {node}"


def test_top_n_uses_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(rankings.top_products(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text(rankings.bottom_products_ranked(spark, small_dir))


def test_top_n_per_group_limits_before_shuffle(spark, small_dir):
    text = plan_text(rankings.top_products_per_category(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_scans_are_pruned(spark, small_dir):
    text = plan_text(explore.total_sales(spark, small_dir))
    assert "ReadSchema: struct<sales_amount:int>" in text
    text = plan_text(trends.sales_by_year(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date)]" in text


def test_fact_is_aggregated_before_the_dimension_join(spark, small_dir):
    text = plan_text(explore.revenue_by_category(spark, small_dir))
    physical = text.split("\n\n")[0]
    # The partial aggregate of the order lines sits below the join.
    join_at = physical.find("Join")
    assert join_at >= 0 and "HashAggregate" in physical[join_at:]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in reports.report_customers(spark, data_dir, "2025-01-15")
                                   .collect()), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("query", [reports.report_customers_corrected, reports.report_products_corrected, reports.report_customers,
                                   reports.publish_reports, quality.duplicate_sales_lines, quality.sales_quality_profile],
                         ids=lambda query: query.__name__)
def test_order_lines_are_dealt_out_before_they_are_grouped(spark, small_dir, query):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query(spark, small_dir).explain()
    above, scans = [], 0  # the operators above the current one, with their indentation
    for line in out.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, op) for d, op in above if d < depth]
        if "FileScan" in line and "order_date" in line:
            scans += 1
            nearest = next(op for _, op in reversed(above) if "Exchange" in op or "Aggregate" in op)
            assert "Exchange" in nearest
        above.append((depth, line))
    assert scans
