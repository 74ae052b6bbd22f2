"""Compaction: keep the newest N sessions per query.

Rows of a query are numbered from 1 by timestamp text descending (code-point order,
nulls last); ties are broken by the rest of the row's content, so the numbering is
deterministic and compacting twice changes nothing. Any existing ``rn`` column is
replaced and plays no part in the ordering.

For N up to Spark's window group-limit threshold the optimizer keeps only the top N
rows per query on the map side before the shuffle, so a hot query never sends more
than N rows per task. For larger N the same is done explicitly: a first top-N per
(query, content bucket) splits a hot query over many tasks.

Sorting whole rows takes memory in proportion to a task's input. For smaller N, queries
and timestamps are therefore read first, on their own, and rows too old to be kept are
dropped before the rest is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_LIMIT_THRESHOLD = 1000
SPLIT_BUCKETS = 64
#: Queries share so many age limits by their hash, which bounds the broadcast whatever their number.
AGE_LIMITS = 1 << 16


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def _tie_breakers(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        if f.name in ("query", "timestamp"):
            continue
        col = F.col(f"`{f.name}`")
        out.append(col.asc_nulls_first() if _orderable(f.dataType) else F.to_json(col).asc_nulls_first())
    return out


def _drop_old(sessions: DataFrame, n: int) -> DataFrame:
    """Drops most rows that at least `n` rows of their query are newer than, and none of the newest `n`."""
    slot = F.pmod(F.xxhash64("query"), F.lit(AGE_LIMITS))
    newest = Window.partitionBy("query").orderBy(F.col("timestamp").desc_nulls_last())
    # An empty text stands for no limit: it sorts before all others.
    limit = F.when(F.count("timestamp") == n, F.min("timestamp")).otherwise("")
    limits = (
        sessions.select("query", "timestamp").withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
        .groupBy("query").agg(limit.alias("_limit"))
        .groupBy(slot.alias("_slot")).agg(F.min("_limit").alias("_limit"))
    )
    recent = (F.col("_limit") == "") | (F.col("timestamp") >= F.col("_limit"))
    return sessions.join(F.broadcast(limits), (slot == F.col("_slot")) & recent).drop("_slot", "_limit")


def compact_sessions(sessions: DataFrame, n: int, ties: list[Column] | None = None) -> DataFrame:
    """The newest `n` rows of each query with their row number ``rn`` (int).

    `ties` orders rows with equal timestamps before the rest of their content does.
    """
    n = int(n)
    if n < 1:
        raise ValueError(f"N must be at least 1, got {n}")
    base = sessions.drop("rn") if "rn" in sessions.columns else sessions
    order = [F.col("timestamp").desc_nulls_last(), *(ties or []), *_tie_breakers(base)]
    if n > GROUP_LIMIT_THRESHOLD:
        content = F.xxhash64(*[F.col(f"`{c}`") for c in base.columns if _orderable(base.schema[c].dataType)])
        bucketed = base.withColumn("_bucket", F.pmod(content, F.lit(SPLIT_BUCKETS)))
        first = Window.partitionBy("query", "_bucket").orderBy(*order)
        base = (
            bucketed.withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") <= n)
            .drop("_rn", "_bucket")
        )
    elif base.schema["timestamp"].dataType == T.StringType():
        base = _drop_old(base, n)
    w = Window.partitionBy("query").orderBy(*order)
    return base.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
