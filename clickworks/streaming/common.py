"""Triggers and batch-idempotent writes shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or "available-now" drains what is there and stops; else a processing-time interval."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch to its own folder, replacing it if the batch is replayed."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))
