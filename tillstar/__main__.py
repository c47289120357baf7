"""Run one query of ``tillstar.plans`` from the command line.

    python -m tillstar reports.report_customers /data/warehouse --as-of 2025-01-15 \\
        --out /data/out/report_customers

The query is named ``<module>.<function>`` within ``tillstar.plans``.  With
``--out`` the result is written as Parquet (the folder must not exist yet);
without it the first rows are shown.  The session uses the cluster's
settings when submitted with ``spark-submit``; ``--master`` overrides the
master for local runs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tillstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillstar", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function> in tillstar.plans, e.g. trends.running_sales")
    parser.add_argument("data_dir", help="warehouse folder holding the *.parquet tables")
    parser.add_argument("--as-of", help="reporting date (yyyy-mm-dd) for queries that take one")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"tillstar.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(query).parameters:
        kwargs["as_of"] = args.as_of
    result = query(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
