"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

#: A run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Characters and texts that are handled at once.
GROUP_CHARS = 4_000_000
GROUP_TEXTS = 5_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Applies `fn` to each Arrow batch of `df`; `fn` returns the new columns as a dict of lists or arrays."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(batch)
            if made is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The strings of a column, null read as the empty string."""
    return [x or "" for x in batch.column(name).to_pylist()]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[int], list[str]]]:
    """Rows of a batch by language, in groups of bounded length and at most `GROUP_TEXTS` texts."""
    groups: dict[str, tuple[list[int], list[str]]] = defaultdict(lambda: ([], []))
    sizes: dict[str, int] = defaultdict(int)
    for i, (lang, text) in enumerate(zip(batch.column("lang").to_pylist(), texts_of(batch))):
        lang = lang or ""
        groups[lang][0].append(i)
        groups[lang][1].append(text)
        sizes[lang] += len(text)
        if sizes[lang] > GROUP_CHARS or len(groups[lang][0]) == GROUP_TEXTS:
            yield lang, *groups.pop(lang)
            sizes[lang] = 0
    for lang, (rows, texts) in groups.items():
        yield lang, rows, texts


def running_total(df: DataFrame, group: list[str], order: str, ties: list[str], value: Column, name: str) -> DataFrame:
    """Adds the sum of `value` over the earlier rows of the same group.

    Rows of a group are ordered by the 64-bit hash in column `order`, then by `ties`.
    A group is cut into 4,096 ranges of that hash: totals per range are summed first,
    then each range adds up its own rows, so that no task holds a whole group. The
    columns in `group` must not be null.
    """
    part = F.shiftrightunsigned(F.col(order), 52)
    rows = df.withColumn("_part", part).withColumn("_value", value.cast("bigint"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*group, "_part")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = (
        Window.partitionBy(*group, "_part").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(starts, [*group, "_part"])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_part", "_value", "_base")
    )
