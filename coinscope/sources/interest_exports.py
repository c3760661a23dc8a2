"""Search-interest export files, read by position.

An export is a small CSV file: a category line, a blank line, a header line
``<month>,<term>: (<geo>)``, whose first field is in the language of the
export, and then ``yyyy-MM,<token>`` data lines.  The second
header field names the search term, so the file is read by position with no
header, and non-data lines are recognised by their shape rather than by line
counts (Spark's CSV reader has no "skip N lines", and line counts would break
as soon as a file is split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.sources.files import relative_source

EXPORT_SCHEMA = "period string, token string"
# Second header field: "<term>: (<geo>)".  The greedy first group ends at the
# last ": (", and the second group runs to the final ")".
HEADER_PATTERN = r"^(.*): \((.*)\)[^)]*$"


def scan_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every export below ``root``: export_file (relative), period, token."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", False)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .option("escape", "\"")
        .csv(root)
        .select(
            relative_source(spark, F.col("_metadata.file_path"), root).alias("export_file"),
            "period",
            "token",
        )
    )


def export_headers(lines: DataFrame) -> DataFrame:
    """Term and region of each export, parsed from its header line.

    ``term`` is the header's second field up to the last ``': ('``; ``geo`` is
    the text between that ``'('`` and the final ``')'``.
    """
    header = lines.where(F.col("token").rlike(HEADER_PATTERN)).select(
        "export_file",
        F.regexp_extract("token", HEADER_PATTERN, 1).alias("term"),
        F.regexp_extract("token", HEADER_PATTERN, 2).alias("geo"),
    )
    return header.groupBy("export_file").agg(F.min(F.struct("term", "geo")).alias("_h")).select("export_file", "_h.term", "_h.geo")
