"""The named queries and jobs, one module per subject.

Every query takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame;
``*_SQL`` constants next to a query state its result as SQL over the
warehouse tables.

* ``explore``      dimensions, dates and headline measures
* ``rankings``     top and bottom products and customers
* ``trends``       yearly and monthly series, running totals, comparisons
* ``parts``        part-to-whole shares
* ``segments``     cost bands, spending segments, age groups
* ``reports``      customer and product reports, summaries, views
* ``quality``      quality profile, unknown keys, repeated rows and keys
* ``behaviour``    first orders, cohorts, recency/frequency/monetary scores
* ``approximate``  sketch-based distinct counts and quantiles
* ``deliveries``   validation, strict loads, late lines, resent files, upserts
* ``ingest``       exactly-once ingest of sales deliveries, and taking them back
* ``intake``       what each delivered sales file brings
* ``mart``         order lines and their attributes as one wide table
* ``classes``      products by their share of revenue
* ``repurchase``   chances of another order
* ``warehouse``    catalog tables, profiles, snapshots
* ``runs``         the two analysis scripts end to end
"""
