"""tillflow: retail sales and stock analytics on Spark.

The library turns four raw retail feeds (point-of-sale transactions, the
product catalog, daily stock counts per store and the supplier master) into a
staged star schema, forecasts daily demand per product, recommends prices from
stock, demand and margin rules, and produces reports and dated CSV exports.

Layout:

- ``functions``  column expressions shared by the operators (date parsing,
  exact money sums, rounding rules).
- ``sources``    readers and writers: raw tables, CSV feeds, the layered
  warehouse and the CSV exports.
- ``operators``  pure ``DataFrame -> DataFrame`` building blocks.
- ``plans``      runnable queries of ``(spark, tables_dir)`` and the batch job.
- ``streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
