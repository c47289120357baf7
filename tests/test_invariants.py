"""Relations that must hold between queries on the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillstar.plans import behaviour, explore, rankings, runs, trends
from conftest import duck_rows


def test_period_totals_agree(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    yearly = {r.order_year: r.total_sales for r in trends.sales_by_year(spark, data_dir).collect()}
    running = trends.running_sales(spark, data_dir).collect()
    last_of_year = {}
    for r in running:
        last_of_year[r.order_date.year] = r.running_total_sales
    assert last_of_year == yearly
    monthly = sum(r.total_sales for r in trends.sales_by_month(spark, data_dir).collect())
    dated = duck_rows("SELECT sum(sales_amount) FROM fact_sales WHERE order_date IS NOT NULL", data_dir)[0][0]
    assert monthly == sum(yearly.values()) == dated
    all_time = trends.running_sales_all_time(spark, data_dir).orderBy(F.desc("order_date")).first()
    assert all_time.running_total_sales == dated


def test_cohorts_and_first_orders_agree(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    cohorts = behaviour.cohort_retention(spark, data_dir).collect()
    assert all(r.active_customers == r.cohort_size for r in cohorts if r.months_since == 0)
    assert all(r.active_customers <= r.cohort_size for r in cohorts)
    new_total = sum(r.new_customers for r in behaviour.new_vs_returning_by_month(spark, data_dir).collect())
    buyers = duck_rows("SELECT count(DISTINCT customer_key) FROM fact_sales "
                       "WHERE order_date IS NOT NULL AND customer_key IS NOT NULL", data_dir)[0][0]
    assert new_total == buyers == sum(r.cohort_size for r in cohorts if r.months_since == 0)


def test_ranked_lists_extend_plain_lists(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plain = [tuple(r) for r in rankings.top_products(spark, data_dir).collect()]
    ranked = rankings.top_products_ranked(spark, data_dir).collect()
    assert [(r.product_name, r.total_revenue) for r in ranked] == plain
    assert [r.rank_product for r in ranked] == list(range(1, len(plain) + 1))
    assert explore.total_sales(spark, data_dir).first()[0] == \
        duck_rows("SELECT sum(sales_amount) FROM fact_sales", data_dir)[0][0]


def test_script_runs_count_each_result_set(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for run, steps in ((runs.exploration_run, runs.EXPLORATION_STEPS),
                       (runs.advanced_analysis_run, runs.ANALYSIS_STEPS)):
        counted = {r.result_set: (r.step, r.row_count) for r in run(spark, data_dir).collect()}
        assert set(counted) == {name for name, _ in steps}
        for i, (name, query) in enumerate(steps):
            assert counted[name] == (i + 1, query(spark, data_dir).count())


def test_script_run_keeps_results(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "analysis")
    counts = {r.result_set: r.row_count for r in runs.advanced_analysis_run(spark, data_dir, out).collect()}
    for name, query in runs.ANALYSIS_STEPS:
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.count() == counts[name] == query(spark, data_dir).count()
