"""Answering a stream of re-ranking requests.

Each micro-batch is re-ranked against the parameter tables as they stand when it
runs and written to its own ``batch_id=`` folder, so a batch replayed after a
restart replaces its own answers rather than duplicating them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickworks.operators.ranking import Examination, rerank_queries
from clickworks.streaming.common import with_trigger, write_batch


def stream_rerank_requests(
    requests: DataFrame,
    params: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
    sink: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """`params(spark)` returns (attractiveness, examination) read afresh per batch."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        attr, exam = params(batch.sparkSession)
        write_batch(rerank_queries(batch, attr, Examination(exam)), sink, batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    return with_trigger(writer, trigger).start()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("request_id", "query", "results")
