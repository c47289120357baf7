"""The command-line runner."""

from __future__ import annotations

import os

from tillstar.__main__ import main
from tillstar.plans import explore, trends


def test_runner_writes_a_query_result(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "yearly")
    main(["trends.sales_by_year", data_dir, "--out", out])
    stored = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert stored == sorted(tuple(r) for r in trends.sales_by_year(spark, data_dir).collect())


def test_runner_passes_the_reporting_date(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "ages")
    main(["explore.customer_age_range", data_dir, "--as-of", "2020-06-30", "--out", out])
    stored = spark.read.parquet(out).first()
    direct = explore.customer_age_range(spark, data_dir, "2020-06-30").first()
    assert tuple(stored) == tuple(direct)
