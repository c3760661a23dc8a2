"""Named jobs.  Each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the raw tables (``<name>.parquet``).  Most
jobs only declare a plan and return it unevaluated.  Jobs that store tables
or run streams (``stateful``, ``report``) do that work when called and return
the stored result.  No job collects data to the driver.
"""
