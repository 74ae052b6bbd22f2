"""Mixes sources to target weights with a low-discrepancy schedule.

The documents of a source, in a seeded random order, form one stream of words, cut into
blocks of equal size. Each source has as many slots of the schedule as its target needs
blocks. Laying the sources end to end by these cumulative weights and bit-reversing a
slot's place there (the van der Corput sequence) gives the time of the slot: every
stretch of the schedule holds each source close to its share. The sequence is its own
inverse, so a block works out its slots from its rank in the source, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickworks.llm.tables import WORD, running_total
from clickworks.runtime import materialize

BLOCK_WORDS = 1024
MAX_REPEAT = 3


def cycled_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): the sources by code point, null last, take `weights` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().select("source", F.get(cycle, place % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Shares the total of `source_size` by `weight`, with at most `max_repeat` times its size for each source.

    What a source cannot take is shared among the others by weight. The sources that
    reach their limit are those with the least limit for their weight: going through
    them in that order, one is limited if its limit is below its share of what is left.
    The input has one row per source.
    """
    everything = Window.partitionBy(F.lit(1))
    order = everything.orderBy("_ratio", "_key").rowsBetween(Window.unboundedPreceding, -1)
    limit, weight = F.col("_limit"), F.col("weight")
    share = F.try_divide(F.col("_left"), F.col("_open"))
    return (
        sizes.withColumn("_limit", (F.col("source_size") * max_repeat).cast("double"))
        .withColumn("_ratio", F.coalesce(F.try_divide(limit, weight), F.lit(float("inf"))))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(order), F.lit(0.0)))
        .withColumn("_open", F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(order), F.lit(0.0)))
        .withColumn("_full", F.coalesce(F.col("_ratio") <= share, F.lit(False)))
        .withColumn("_level", F.max(F.when(~F.col("_full"), share)).over(everything))
        .withColumn("target", F.when(F.col("_full"), limit).otherwise(F.coalesce(weight * F.col("_level"), F.lit(0.0))))
        .drop("_limit", "_ratio", "_left", "_open", "_full", "_level")
    )


def _bit_reversed(value: Column, bits: Column) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(value), bits, F.lit("0"))), 2, 10).cast("bigint")


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_repeat: int = MAX_REPEAT, block_words: int = BLOCK_WORDS, seed: int = 7
) -> DataFrame:
    """Schedules the documents of each source up to the source's target number of words.

    `weights` has one (source, weight) row per source; a source without one gets nothing.
    Returns one row per document: doc_id, source, size (words), source_size, target (the
    source's) and `slots`, the parts of the document that the mix takes, each with its
    place in the schedule and its first and last word (start included, stop excluded). A
    source above its size starts over, at most `max_repeat` times. Null texts have no
    words and no slots; a null source is a source of its own. Documents that repeat an id
    are scheduled one by one, and the same rows always give the same schedule.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = materialize(
        docs.select(
            "doc_id", "source", key.alias("_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"),
        )
    )
    weighted = weights.select(key.alias("_key"), "weight")
    per_source = sizes.groupBy("_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(
        per_source.join(weighted, "_key", "left").fillna({"weight": 0.0}), max_repeat
    ).withColumn("_take", F.round("target").cast("bigint"))
    size, take = F.col("source_size"), F.col("_take")
    block = F.lit(block_words)
    blocks = F.ceil(size / block)
    needed = F.when(size > 0, F.floor(take / size) * blocks + F.ceil((take % size) / block)).otherwise(0)
    everything = Window.partitionBy(F.lit(1))
    sources = (
        targets.withColumn("_blocks", blocks.cast("bigint"))
        .withColumn("_slots", needed.cast("bigint"))
        .withColumn("_first", F.sum("_slots").over(everything.orderBy("_key")) - F.col("_slots"))
        .withColumn("_bits", F.length(F.bin(F.sum("_slots").over(everything))))
    )
    placed = running_total(sizes, ["_key"], "_order", ["doc_id", "size"], F.col("size"), "_start").join(sources, "_key")
    start, stop = F.col("_start"), F.col("_start") + F.col("size")

    def slot(turn: Column, number: Column) -> Column:
        first = F.greatest(start, number * block)
        last = F.least(stop, (number + 1) * block, take - turn * size)
        return F.struct(
            _bit_reversed(F.col("_first") + turn * F.col("_blocks") + number, F.col("_bits")).alias("slot"),
            (first - start).alias("start"),
            (last - start).alias("stop"),
        )

    turns = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.lit(max_repeat - 1).cast("bigint")),
        lambda turn: F.transform(
            F.sequence(F.floor(start / block), F.floor(F.greatest(start, stop - 1) / block)), lambda number: slot(turn, number)
        ),
    )
    taken = F.filter(F.flatten(turns), lambda part: part["stop"] > part["start"])
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("slots"))


def words_taken(slots: Column) -> Column:
    return F.aggregate(slots, F.lit(0).cast("bigint"), lambda total, part: total + part["stop"] - part["start"])


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole, as often as the schedule takes them.

    Each source's stream ends within one document at most; that one counts if at least
    half of it is taken. Columns are those of `docs`. Documents without words are left out.
    """
    mixed = mix_sources(docs, weights, **options)
    copies = F.round(words_taken(F.col("slots")) / F.col("size")).cast("int")
    wanted = (
        mixed.where(F.col("size") > 0)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(copies).alias("_copies"))
        .where(F.col("_copies") > 0)
    )
    rows = docs.select("doc_id", F.struct("*").alias("_row")).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("_row.*")
