"""Raw tab-separated click logs.

A log is a table of lines: ``line_id`` (position; ascending within a file is line
order), ``log_file`` and ``value``. Text files are read into that form with an exact
per-file line number that does not depend on how files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_click_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (line_id, log_file, value) with 0-based line numbers per file.

    Splits of one file are numbered by where they start; a small table of split
    sizes (one row per split) gives each split its first line number.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
        "value",
    )
    splits = raw.groupBy("log_file", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    w = Window.partitionBy("log_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "log_file", "_block", "_first", F.coalesce(F.sum("_lines").over(w), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["log_file", "_block"]).select(
        (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("line_id"), "log_file", "value"
    )
