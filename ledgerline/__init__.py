"""ledgerline: a Spark-native sales ETL and analytics library.

The library cleans, classifies, enriches and summarises sales records, gates
every write on data-quality checks, loads a star-schema warehouse on Parquet and
reports on job health. Every step is a plain ``DataFrame -> DataFrame`` function
built from Spark's own operators, so Catalyst plans, prunes and pushes down the
whole chain.

Sub-packages:

* ``functions``  column expressions (names, money, fingerprints, CSV fields)
* ``sources``    readers: database, CSV, API records, catalog, extracted history
* ``sinks``      writers: Parquet, CSV, daily partitions, catalog tables
* ``operators``  cleaning, business rules, enrichment, summaries, quality checks,
                 warehouse operators and monitoring reports
* ``plans``      runnable queries and the extract, transform and load jobs
* ``streaming``  incremental CSV ingest and the incrementally kept daily summary
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
