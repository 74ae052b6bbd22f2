"""Feedback posts: validation and receive-time stamping.

A post is accepted when its body (surrounding white space allowed) is a JSON object
whose ``query`` is truthy and whose ``results``, when present, is an array of objects
that each have both ``resultId`` and ``clicked`` keys, whatever their values. Every
reject carries a reason code. Accepted bodies get the server receive time as
``timestamp`` unless the client sent one; every other key keeps its value and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.functions import jsonvalues as jv
from clickworks.functions.times import wall_time

SERVER_ZONE = "+03:00"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _reason(v: Column, query: Column, results: Column, body: Column, allow_zero_query: bool) -> Column:
    """Null for an accepted body, else the first failing check's code."""
    query_ok = jv.truthy(query)
    if allow_zero_query:
        query_ok = query_ok | jv.is_numeric_zero(query)
    shown = F.try_variant_get(results, "$", "array<struct<resultId:variant,clicked:variant>>")
    complete = F.forall(shown, lambda e: jv.present(e["resultId"]) & jv.present(e["clicked"]))
    return (
        F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty_body"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(query.isNull() & ~jv.is_object(v), F.lit("not_an_object"))
        .when(~query_ok, F.lit("falsy_query"))
        .when(jv.present(results) & shown.isNull(), F.lit("results_not_an_array"))
        .when(~complete, F.lit("bad_result_element"))
    )


def validate_feedback(posts: DataFrame, allow_zero_query: bool = False, body: str = "body") -> DataFrame:
    """Every post with ``accepted`` and ``reason`` (null when accepted).

    The body is parsed once into a column; the checks read its members from there.
    """
    cols = posts.columns
    parsed = posts.withColumn("_v", jv.parse(F.col(body)))
    members = parsed.withColumn("_m", jv.members(F.col("_v"), "query", "results"))
    reason = _reason(F.col("_v"), F.col("_m.query"), F.col("_m.results"), F.col(body), allow_zero_query)
    return members.select(*cols, reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def local_time(instant: Column, zone: str = SERVER_ZONE) -> Column:
    """An instant shown as wall-clock text in `zone`, independent of the session zone."""
    return F.date_format(wall_time(instant, zone), STAMP_FORMAT)


def _json_key(k: Column) -> Column:
    quoted = F.to_json(F.array(k))
    return F.substring(quoted, 2, F.length(quoted) - 2)


def with_stamp(df: DataFrame, zone: str = SERVER_ZONE, body: str = "body") -> DataFrame:
    """Adds ``stamped``, ``timestamp`` and ``value`` (the payload to publish) to posts.

    Without a client timestamp the text is spliced: the stamp becomes the first key
    and the rest of the body is kept byte for byte. With one, the object is rebuilt
    with timestamp first and the other keys in their original order; numbers and nested
    values keep their text. A null receive time becomes a null timestamp.
    """
    cols = df.columns
    trimmed = F.btrim(F.col(body), F.lit(" \t\n\r"))
    base = df.withColumn("_text", trimmed).withColumn("_v", jv.parse(F.col("_text")))
    base = base.withColumn("_ts", jv.members(F.col("_v"), "timestamp")["timestamp"])
    text, ts = F.col("_text"), F.col("_ts")
    has_ts = jv.present(ts)
    stamp = local_time(F.col("received_at"), zone)
    inner = F.trim(F.substring(text, 2, F.length(text) - 2))
    spliced = F.concat(
        F.lit('{"timestamp":'),
        F.coalesce(F.concat(F.lit('"'), stamp, F.lit('"')), F.lit("null")),
        F.when(inner == "", F.lit("")).otherwise(F.concat(F.lit(","), inner)),
        F.lit("}"),
    )
    # Columns of their own, as each member would parse the whole object again.
    base = base.withColumns(
        {
            "_texts": F.when(has_ts, F.from_json(jv.mark_numbers(text), "map<string,string>")),
            "_typed": F.when(has_ts, F.try_variant_get(F.col("_v"), "$", "map<string,variant>")),
        }
    )
    texts, typed = F.col("_texts"), F.col("_typed")

    def member(k: Column) -> Column:
        value = F.element_at(typed, k)
        # Strings lose their quotes in `texts`; all else stands there as it was sent.
        return F.when(jv.kind(value).isin("STRING", "VOID"), F.to_json(value)).otherwise(
            jv.unmark_numbers(F.element_at(texts, k))
        )

    others = F.transform(
        F.filter(F.map_keys(texts), lambda k: k != "timestamp"),
        lambda k: F.concat(_json_key(k), F.lit(":"), member(k)),
    )
    rebuilt = F.concat(
        F.lit('{"timestamp":'),
        member(F.lit("timestamp")),
        F.when(F.size(others) > 0, F.concat(F.lit(","), F.array_join(others, ","))).otherwise(F.lit("")),
        F.lit("}"),
    )
    return base.select(
        *cols,
        (~has_ts).alias("stamped"),
        F.when(has_ts, jv.json_string(ts)).otherwise(stamp).alias("timestamp"),
        F.when(has_ts, rebuilt).otherwise(spliced).alias("value"),
    )


def stamp_feedback(accepted: DataFrame, zone: str = SERVER_ZONE, body: str = "body") -> DataFrame:
    """Accepted posts with post_id, stamped, timestamp and the payload to publish."""
    return with_stamp(accepted.select("post_id", "received_at", body), zone, body).select(
        "post_id", "stamped", "timestamp", "value"
    )
