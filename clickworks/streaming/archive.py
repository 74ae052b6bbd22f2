"""Archive of raw session payloads in day folders for later compaction.

Each non-null payload is copied unchanged as one text line into
``year=YYYY/month=MM/day=dd`` folders chosen from a time column (the broker time in
UTC by default). Files roll at 1,000 records and a micro-batch runs every ten
minutes; the file sink's commit log makes the copy exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickworks.functions import jsonvalues as jv
from clickworks.functions.times import wall_time
from clickworks.streaming.common import with_trigger

RECORDS_PER_FILE = 1000
ARCHIVE_TRIGGER = "10 minutes"


def day_parts(instant: Column, zone: str = "UTC") -> list[Column]:
    wall = wall_time(instant, zone)
    return [
        F.date_format(wall, "yyyy").alias("year"),
        F.date_format(wall, "MM").alias("month"),
        F.date_format(wall, "dd").alias("day"),
    ]


def one_line(value: Column) -> Column:
    """A payload without line breaks, so that it stays one line of a text archive.

    In valid JSON a line break is white space between values and becomes a space. In other
    text it becomes a vertical tab, which is no more valid.
    """
    plain = F.when(jv.parse(value).isNotNull(), F.translate(value, "\r\n", "  ")).otherwise(
        F.translate(value, "\r\n", "\x0b\x0b")
    )
    return F.when(value.rlike("[\r\n]"), plain).otherwise(value)


def stream_archive(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    time_column: str = "broker_ts",
    zone: str = "UTC",
    trigger: str | None = ARCHIVE_TRIGGER,
    records_per_file: int = RECORDS_PER_FILE,
) -> StreamingQuery:
    lines = messages.where(F.col("value").isNotNull()).select(
        "value", *day_parts(F.col(time_column), zone)
    )
    writer = (
        lines.writeStream.format("text")
        .partitionBy("year", "month", "day")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(records_per_file))
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines with their day folder kept as zero-padded text."""
    return spark.read.schema("value string, year string, month string, day string").text(path)
