"""Feedback ingest: validate and stamp posts once, and keep accepted and rejected ones apart.

One stream judges each post a single time and files it under ``accepted=true`` or
``accepted=false`` of one table. The table's writer logs every micro-batch when it is
complete, so a restart neither loses nor repeats a post, for accepted and rejected posts
alike, and streams that read the accepted posts see each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickworks.operators.feedback import SERVER_ZONE, validate_feedback, with_stamp
from clickworks.streaming.common import with_trigger

JUDGED = "post_id bigint, received_at timestamp, value string, body string, reason string, accepted boolean"


def judged_posts(posts: DataFrame, zone: str = SERVER_ZONE, allow_zero_query: bool = False) -> DataFrame:
    """Every post with either the payload to publish (`value`) or its `body` and the `reason` for its rejection."""
    judged = with_stamp(validate_feedback(posts, allow_zero_query), zone)
    accepted = F.col("accepted")
    return judged.select(
        "post_id",
        "received_at",
        F.when(accepted, F.col("value")).alias("value"),
        F.when(~accepted, F.col("body")).alias("body"),
        "reason",
        "accepted",
    )


def ingest_feedback(
    posts: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    zone: str = SERVER_ZONE,
    allow_zero_query: bool = False,
) -> StreamingQuery:
    """Starts the stream that files judged posts at `path`."""
    writer = (
        judged_posts(posts, zone, allow_zero_query)
        .writeStream.format("parquet")
        .partitionBy("accepted")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start()


def accepted_posts(spark: SparkSession, path: str) -> DataFrame:
    """(post_id, received_at, value) of the accepted posts so far."""
    return spark.read.schema(JUDGED).parquet(path).where("accepted").select("post_id", "received_at", "value")


def rejected_posts(spark: SparkSession, path: str) -> DataFrame:
    """(post_id, received_at, body, reason) of the rejected posts so far."""
    return spark.read.schema(JUDGED).parquet(path).where("not accepted").select("post_id", "received_at", "body", "reason")


def stream_accepted_posts(spark: SparkSession, path: str) -> DataFrame:
    """The accepted posts as a stream: the session topic."""
    return spark.readStream.schema(JUDGED).parquet(path).where("accepted").select("post_id", "received_at", "value")


def publish_to_kafka(spark: SparkSession, path: str, options: dict[str, str], checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Starts the stream that sends accepted posts to a Kafka topic, without a key."""
    messages = stream_accepted_posts(spark, path).select(F.lit(None).cast("binary").alias("key"), "value")
    writer = messages.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
