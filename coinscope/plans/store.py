"""Storing a job's result as a table and returning the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinscope.operators.runs import read_last, write_run
from coinscope.session import new_work_path


def stored(spark: SparkSession, df: DataFrame, purpose: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the next run of the table at ``out_dir`` and return it.

    Without ``out_dir`` the table goes to a new folder under the checkpoint
    root.  The returned DataFrame reads the stored files, so later steps
    start from them instead of recomputing the plan.
    """
    root = out_dir.rstrip("/") if out_dir else new_work_path(spark, purpose)
    write_run(df, root)
    return read_last(spark, root, df.schema)
