"""Command line: run one named job and write its result as Parquet.

    spark-submit -m coinscope <job> <base_dir> <output_path>
    python -m coinscope <job> <base_dir> <output_path>

``base_dir`` holds the raw tables (``<name>.parquet``).  The output path must
not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from coinscope.jobs import JOBS
from coinscope.session import apply_recommended_conf


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="coinscope", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"coinscope-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    JOBS[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
