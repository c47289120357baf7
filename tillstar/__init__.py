"""tillstar: retail sales analytics on Apache Spark.

The library works on a sales warehouse held as a star schema (customers,
products and order lines) plus the raw CSV delivery lines that feed it.
Every query is a lazy Spark DataFrame built from built-in expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; nothing is collected to the driver except tiny control values.

Layout:

* ``tillstar.functions``  column expressions (date spans, exact percentages,
  labels, CSV field parsing)
* ``tillstar.sources``    reading the warehouse and parsing CSV deliveries
* ``tillstar.operators``  general DataFrame operators (measures by dimension,
  top-n, period series, shares, duplicates)
* ``tillstar.plans``      the named analyses, reports and warehouse jobs
* ``tillstar.streaming``  Structured Streaming ingest of deliveries
"""

__version__ = "0.1.0"
