"""Stored tables that grow by whole writes.

Every write is an ordinary Parquet folder ``<path>/run=<n>``, partitioned as
its job needs, and counts once Spark has put its ``_SUCCESS`` file there.  A write
that stopped half way is passed over, and running it again adds a new folder.
No earlier file is touched: what a table held before may belong to somebody else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"


def _runs(spark: SparkSession, path: str, finished: bool) -> list[int]:
    """Numbers of the runs below ``path``, all or only the finished ones."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    runs = [p for p in found if p.getName().startswith(f"{RUN}=")]
    if finished:
        runs = [p for p in runs if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().removeprefix(f"{RUN}=")) for p in runs)


def is_started(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a finished run."""
    return bool(_runs(spark, path, finished=True))


def write_run(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Add ``df`` to the table at ``path`` as its next run, partitioned by ``by``."""
    path = path.rstrip("/")
    run = 1 + max(_runs(df.sparkSession, path, finished=False), default=0)
    df.write.partitionBy(*by).parquet(f"{path}/{RUN}={run}")


def read_runs(spark: SparkSession, path: str, schema: str | T.StructType, last: bool = False) -> DataFrame:
    """Rows of all finished runs with their number ``run``, or of the last one
    only.  A table without a finished run is empty."""
    path = path.rstrip("/")
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    with_run = T.StructType([*fields.fields, T.StructField(RUN, T.IntegerType())])
    runs = _runs(spark, path, finished=True)[-1 if last else 0 :]
    if not runs:
        return spark.createDataFrame([], with_run)
    return spark.read.schema(with_run).option("basePath", path).parquet(*(f"{path}/{RUN}={n}" for n in runs))


def read_last(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table as its last finished run left it."""
    return read_runs(spark, path, schema, last=True).drop(RUN)


def read_last_of_each(spark: SparkSession, path: str, schema: str | T.StructType, by: Sequence[str]) -> DataFrame:
    """For every partition ``by``, the rows of the last run that wrote it.

    Which runs those are is read from folder names and file footers alone.  That
    list has one row a partition and goes to every task: dealt out by partition,
    a run that was written as one would be a single task's work.
    """
    rows = read_runs(spark, path, schema)
    if len(_runs(spark, path, finished=True)) < 2:
        return rows.drop(RUN)
    last = F.broadcast(rows.groupBy(*(F.col(c).alias(f"_{c}") for c in by)).agg(F.max(RUN).alias("_run")))
    same = F.col(RUN) == F.col("_run")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(last, same, "left_semi").drop(RUN)
