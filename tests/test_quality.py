"""Quality, behaviour and approximate queries on the sample tables."""

from __future__ import annotations

import math
import os

import pytest

from tillstar.plans import approximate, behaviour, quality
from conftest import assert_same_rows, duck_rows

CASES = [
    (quality.sales_quality_profile, quality.SALES_QUALITY_PROFILE_SQL),
    (quality.orphan_sales_keys, quality.ORPHAN_SALES_KEYS_SQL),
    (quality.duplicate_dimension_keys, quality.DUPLICATE_DIMENSION_KEYS_SQL),
    (quality.duplicate_sales_lines, quality.DUPLICATE_SALES_LINES_SQL),
    (quality.order_summary, quality.ORDER_SUMMARY_SQL),
    (behaviour.new_vs_returning_by_month, behaviour.NEW_VS_RETURNING_BY_MONTH_SQL),
    (behaviour.cohort_retention, behaviour.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_approx_customers_by_country(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r["country"]: r["total_customers_estimate"]
           for r in approximate.approx_customers_by_country(spark, data_dir).collect()}
    exact = dict(duck_rows("SELECT coalesce(country, 'Unknown'), count(DISTINCT customer_id) "
                           "FROM dim_customers GROUP BY 1", data_dir))
    assert set(got) == set(exact)
    assert all(_within(got[c], exact[c]) for c in exact)


def test_approx_buyers_by_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["month_start"]: (r["total_sales"], r["buyers_estimate"])
           for r in approximate.approx_buyers_by_month(spark, data_dir).collect()}
    exact = {m: (s, n) for m, s, n in duck_rows(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), CAST(sum(sales_amount) AS BIGINT), "
        "count(DISTINCT customer_key) FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1", data_dir)}
    assert set(got) == set(exact)
    for m, (s, n) in exact.items():
        assert got[m][0] == s
        assert _within(got[m][1], n)


def test_approx_quantiles_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = approximate.approx_order_value_quantiles(spark, data_dir).collect()
    orders = duck_rows("""
        SELECT year(min(order_date)) AS y, sum(sales_amount) AS r FROM fact_sales
        WHERE order_number IS NOT NULL GROUP BY order_number
        HAVING min(order_date) IS NOT NULL AND sum(sales_amount) IS NOT NULL""", data_dir)
    by_year: dict[int, list[int]] = {}
    for y, r in orders:
        by_year.setdefault(y, []).append(int(r))
    assert {r["order_year"] for r in got} == set(by_year)
    for row in got:
        values = sorted(by_year[row["order_year"]])
        n = len(values)
        assert row["order_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} is not an order revenue"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_rfm_scores_follow_cut_points(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    as_of = "2025-01-15"
    scores = behaviour.rfm_scores(spark, data_dir, as_of).collect()
    cuts = behaviour.rfm_cut_points(behaviour.rfm_base(
        spark.read.parquet(os.path.join(data_dir, "fact_sales.parquet")), as_of))

    def band(value, points, higher_is_better):
        above = 0 if value is None else sum(1 for c in points if value > c)
        return 1 + above if higher_is_better else len(points) + 1 - above

    exact = {k: (d, n, m) for k, d, n, m in duck_rows(
        "SELECT customer_key, DATE '2025-01-15' - max(order_date), count(DISTINCT order_number), "
        "sum(sales_amount) FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL "
        "GROUP BY 1", data_dir)}
    assert len(scores) == len(exact)
    for r in scores:
        d, n, m = exact[r.customer_key]
        assert (r.recency_days, r.frequency, r.monetary) == (d, n, m)
        assert r.r_score == band(d, cuts["recency_days"], False)
        assert r.f_score == band(n, cuts["frequency"], True)
        assert r.m_score == band(m, cuts["monetary"], True)
        assert r.rfm_cell == f"{r.r_score}{r.f_score}{r.m_score}"
    recency = sorted(r.recency_days for r in scores)
    for q, c in zip(behaviour.RFM_QUANTILES, cuts["recency_days"]):
        assert c in recency  # boundaries are observed values
        rank = recency.index(c) + 1
        assert abs(rank - q * len(recency)) <= 0.01 * len(recency) + recency.count(c)
