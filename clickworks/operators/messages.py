"""Session-topic payloads and per-rank click counts.

The session topic carries JSON payloads ``{"timestamp", "query", "results"}``. A
payload *decodes* only when every field has the right JSON type: timestamp a string,
query and every resultId an integer (an integral number or a string holding a
decimal integer), every clicked a real boolean. One bad element fails the whole
message, so counts never include half-understood pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks import schemas
from clickworks.functions import jsonvalues as jv
from clickworks.operators.rows import keep_where


_CLEAN_RESULTS = ("ARRAY<OBJECT<clicked: BOOLEAN, resultId: BIGINT>>", "ARRAY<VOID>")


def _typed_results(results: Column) -> Column:
    """Strictly typed results of a parsed ``results`` value, null when not an array.

    When the merged type of all elements is already integer ids and boolean flags
    (almost every payload), one typed cast suffices; otherwise each element is
    checked on its own.
    """
    fast = F.try_variant_get(results, "$", "array<struct<resultId:bigint,clicked:boolean>>")

    def element(e: Column) -> Column:
        return F.struct(
            jv.integer_or_numeric_string(jv.field(e, "resultId")).alias("resultId"),
            jv.json_boolean(jv.field(e, "clicked")).alias("clicked"),
        )

    slow = F.transform(jv.elements(results), element).cast(schemas.RESULTS)
    return F.when(jv.kind(results).isin(*_CLEAN_RESULTS), fast).otherwise(slow)


def _decoded(messages: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """`keep` columns plus ``_s``, the decoded session struct or null.

    The payload is parsed once into a column and its members are read from it, so
    no part of the JSON is parsed twice.
    """
    v = F.col("_v")
    parsed = messages.select(*keep, jv.parse(F.col(value)).alias("_v"))
    members = parsed.select(*keep, jv.members(v, "query", "timestamp", "results").alias("_m"))
    typed = members.select(
        *keep,
        jv.integer_or_numeric_string(F.col("_m.query")).alias("query"),
        jv.json_string(F.col("_m.timestamp")).alias("timestamp"),
        _typed_results(F.col("_m.results")).alias("results"),
    )
    complete = (
        F.col("query").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("results").isNotNull()
        & F.forall("results", lambda r: r["resultId"].isNotNull() & r["clicked"].isNotNull())
    )
    return typed.select(
        *keep,
        F.when(F.coalesce(complete, F.lit(False)), F.struct("query", "timestamp", "results")).alias("_s"),
    )


def decode_sessions(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message with ``decoded`` and the session fields (null when not decoded)."""
    d = _decoded(messages, value, ["msg_offset"])
    return d.select(
        "msg_offset",
        F.col("_s").isNotNull().alias("decoded"),
        F.col("_s.query").alias("query"),
        F.col("_s.timestamp").alias("timestamp"),
        F.col("_s.results").alias("results"),
    )


def drop_malformed_events(messages: DataFrame, *keep: str, value: str = "value") -> DataFrame:
    """Only messages that decode completely, with their decoded fields (and
    ``msg_offset`` when the messages carry one).

    Rows are kept with ``keep_where``, so the decode is evaluated once per message.
    """
    cols = list(keep)
    if "msg_offset" in messages.columns and "msg_offset" not in cols:
        cols.append("msg_offset")
    d = _decoded(messages, value, cols)
    flagged = d.select(*cols, "_s.*", F.col("_s").isNotNull().alias("_ok"))
    return keep_where(flagged, "_ok").drop("_ok")


def clicked_ranks(sessions: DataFrame, *keep: str) -> DataFrame:
    """One row per clicked element, ranked by its position in the full page."""
    return (
        sessions.select(*keep, F.posexplode("results").alias("_pos", "_r"))
        .where(F.col("_r.clicked"))
        .select(*keep, (F.col("_pos") + 1).cast("bigint").alias("rank"), F.lit(True).alias("clicked"))
    )


def clicks_by_rank(ranked: DataFrame) -> DataFrame:
    """Clicks per rank; ranks without clicks have no row. Partially aggregated per task."""
    return ranked.groupBy("rank").agg(F.count(F.lit(1)).alias("count"))


def click_through_by_rank(impressions: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per rank (partially aggregated)."""
    return impressions.groupBy("rank").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.when(F.col("clicked"), 1).otherwise(0)).cast("bigint").alias("clicks"),
    ).withColumn("ctr", F.col("clicks") / F.col("impressions").cast("double"))


def encode_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions as JSON payloads; nulls are written as JSON null."""
    payload = F.to_json(F.struct("timestamp", "query", "results"), {"ignoreNullFields": "false"})
    return sessions.select(payload.alias("value"))


def encode_ranked_click(rank: Column, clicked: Column) -> Column:
    return F.to_json(F.struct(rank.alias("rank"), clicked.alias("clicked")))


def decode_ranked_click(value: Column) -> Column:
    """struct<rank, clicked> of a record, null unless both keys have the right type."""
    v = jv.parse(value)
    rank = jv.json_integer(jv.field(v, "rank"))
    clicked = jv.json_boolean(jv.field(v, "clicked"))
    return F.when(rank.isNotNull() & clicked.isNotNull(), F.struct(rank.alias("rank"), clicked.alias("clicked")))


def ranked_clicks_json(ranked: DataFrame) -> DataFrame:
    return ranked.select("msg_offset", "rank", encode_ranked_click(F.col("rank"), F.col("clicked")).alias("value"))


def encode_rank_count(rank: Column, count: Column) -> Column:
    return F.to_json(F.struct(rank.alias("rank"), count.alias("count")))


def decode_rank_count(value: Column) -> Column:
    """struct<rank, count> of a changelog record, null unless both are JSON integers."""
    v = jv.parse(value)
    rank = jv.json_integer(jv.field(v, "rank"))
    count = jv.json_integer(jv.field(v, "count"))
    return F.when(
        jv.is_object(v) & rank.isNotNull() & count.isNotNull(),
        F.struct(rank.alias("rank"), count.alias("count")),
    )


def rank_counts_json(changelog: DataFrame) -> DataFrame:
    d = decode_rank_count(F.col("value"))
    return changelog.select("msg_offset", d["rank"].alias("rank"), d["count"].alias("count"))


def rank_key(rank: Column) -> Column:
    """The rank as 8 big-endian bytes, the count topic's message key."""
    return F.unhex(F.lpad(F.hex(rank.cast("bigint")), 16, "0"))


def _newest_per_rank(changelog: DataFrame, offset: str) -> DataFrame:
    """Per rank the count of the decodable record with the highest offset; undecodable records share a null rank."""
    d = decode_rank_count(F.col("value"))
    decoded = changelog.select(F.col(offset).alias("offset"), d.alias("_d"))
    return decoded.groupBy(F.col("_d.rank").alias("rank")).agg(
        F.max_by(F.col("_d.count"), F.col("offset")).alias("count"), F.max("offset").alias("offset")
    )


def latest_rank_counts(changelog: DataFrame, offset: str = "msg_offset") -> DataFrame:
    """Current totals: per rank the decodable record with the highest offset wins."""
    return _newest_per_rank(changelog, offset).where("rank is not null").select("rank", "count")


def advance_rank_counts(snapshot: DataFrame | None, newer: DataFrame, offset: str = "msg_offset") -> DataFrame:
    """Folds changelog records into a snapshot of the records before them: rank, count, offset.

    The row with a null rank keeps the offset of the last undecodable record, so that the
    greatest offset tells how far the changelog was read.
    """
    fresh = _newest_per_rank(newer, offset)
    if snapshot is None:
        return fresh
    return snapshot.unionByName(fresh).groupBy("rank").agg(
        F.max_by("count", "offset").alias("count"), F.max("offset").alias("offset")
    )
