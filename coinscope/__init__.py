"""coinscope: crypto-market time-series analytics on Apache Spark.

The library turns raw market inputs (daily price lines from many price files,
monthly search-interest exports, investor-survey shares and ranking snapshots)
into clean tables, monthly series, market regimes and report tables.

Layout:

* ``coinscope.sources``   -- reading the raw tables and CSV file trees.
* ``coinscope.functions`` -- column expressions: lenient parsers, scales, names.
* ``coinscope.operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``coinscope.plans``     -- the named jobs, each ``(spark, base_dir) -> DataFrame``.
* ``coinscope.streaming`` -- Structured Streaming versions of the cleaning jobs.

Every operator is a plain DataFrame transformation so that Catalyst can push
filters and column pruning down to the scan and plan the shuffles.
"""

__version__ = "0.1.0"
