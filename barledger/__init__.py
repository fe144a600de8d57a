"""Daily price reports from intraday exchange bars, built on Spark DataFrames.

The package reads one-minute price bars delivered as CSV files in date folders,
cleans them, and produces a daily report per instrument (open, close, low, high,
traded volume and percent change from the previous close). A ledger of processed
dates makes runs incremental and safe to repeat.

Layout:

* ``functions`` - column expressions (rounding, date parsing, folder dates).
* ``sources``   - CSV scans, file listings, the ledger and the report store.
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans``     - composite jobs such as the incremental report run.
* ``streaming`` - Structured Streaming jobs over landing folders.
* ``jobs``      - ready-made jobs that take ``(spark, tables_dir)``.
"""
