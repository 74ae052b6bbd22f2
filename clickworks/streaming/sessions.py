"""Streams over the session topic: decoded sessions, and live click counts per rank.

Counting is Spark's stateful streaming aggregate: per-rank totals live in the
checkpointed state store, each micro-batch partially aggregates before its shuffle,
and there is no watermark, window or de-duplication, so late and repeated messages
all count. Changed totals are emitted per micro-batch with ``foreachBatch``; each
batch lands in its own folder, so a batch replayed after a restart rewrites the same
records instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickworks.operators.impressions import explode_impressions
from clickworks.operators.messages import (
    clicked_ranks,
    clicks_by_rank,
    drop_malformed_events,
    encode_rank_count,
    rank_key,
)
from clickworks.streaming.common import with_trigger, write_batch


def stream_sessions(
    messages: DataFrame, sink: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Decoded sessions of a message stream, malformed ones dropped, into Parquet files."""
    decoded = drop_malformed_events(messages)
    writer = decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, trigger).start(sink)


def running_clicks_by_rank(messages: DataFrame) -> DataFrame:
    """Streaming all-time clicks per rank of the decodable messages."""
    return clicks_by_rank(clicked_ranks(drop_malformed_events(messages.select("value"))))


def count_records(counts: DataFrame) -> DataFrame:
    """Count-topic records: 8-byte big-endian rank key and a {rank, count} JSON value."""
    return counts.select(
        "rank",
        rank_key(F.col("rank")).alias("msg_key"),
        encode_rank_count(F.col("rank"), F.col("count")).alias("value"),
        "count",
    )


def stream_clicks_by_rank(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = None,
    kafka_options: dict | None = None,
) -> StreamingQuery:
    """Keeps per-rank totals in state and publishes each changed total per micro-batch.

    With `kafka_options` the records go to a Kafka topic as (key, value); otherwise
    each batch is written under `sink` in its own ``batch_id=`` folder.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = count_records(batch)
        if kafka_options:
            records.select(F.col("msg_key").alias("key"), "value").write.format("kafka").options(
                **kafka_options
            ).save()
        else:
            # At most one record per rank, so one file per batch. The shuffle leaves the
            # stateful stage before it parallel.
            write_batch(records.repartition(1), sink, batch_id)

    counts = running_clicks_by_rank(messages)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return with_trigger(writer, trigger).start()


def last_published_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The last record published per rank: rank, msg_key, count."""
    records = spark.read.parquet(sink)
    latest = records.groupBy("rank").agg(
        F.max_by(F.struct("msg_key", "count"), F.col("batch_id")).alias("_r")
    )
    return latest.select("rank", "_r.msg_key", "_r.count")


def hourly_click_rates(messages: DataFrame) -> DataFrame:
    """Impressions, clicks and click rate per hour and rank of the decodable messages.

    The hour is taken from the session's timestamp as written, without time zones; messages
    whose timestamp does not start with a valid date and hour are dropped.
    """
    decoded = drop_malformed_events(messages.select("value"))
    start = F.regexp_extract("timestamp", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([01][0-9]|2[0-3])", 0)
    day = F.substring(start, 1, 10)
    hour = F.when(day.try_cast("date").isNotNull(), F.concat(day, F.lit(" "), F.substring(start, 12, 2), F.lit(":00:00")))
    shown = explode_impressions(decoded.withColumn("hour", hour).where("hour is not null"), "hour")
    counts = shown.groupBy("hour", "rank").agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks"))
    return counts.withColumn("clickRate", F.col("clicks") / F.col("impressions").cast("double"))


def stream_click_rate_by_hour(messages: DataFrame, sink: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publishes the new totals of each hour and rank that changed, per micro-batch.

    Late messages count in their own hour, however late, so totals of all hours stay in the
    state store: one small row per hour and rank.
    """
    rates = hourly_click_rates(messages)
    writer = (
        rates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id))
    )
    return with_trigger(writer, trigger).start()


def last_published_rates(spark: SparkSession, sink: str) -> DataFrame:
    """The last totals published per hour and rank."""
    totals = F.struct("impressions", "clicks", "clickRate")
    latest = spark.read.parquet(sink).groupBy("hour", "rank").agg(F.max_by(totals, "batch_id").alias("_r"))
    return latest.select("hour", "rank", "_r.*")
