"""Click-log parsing: query lines open result pages, click lines mark them.

Lines are split on tabs after trailing tabs are removed. A line with a field exactly
``Q`` is a query line (``SessionID TimePassed Q QueryID RegionID URL1 .. URLn``);
otherwise one with a field exactly ``C`` is a click line (``SessionID TimePassed C
URLID``). A click belongs to the latest earlier query line of the same file and
session. That match runs within ranges of lines, and each range takes over the last query
line of the ranges before it, so it is exact whatever the file splits are, and a session
of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworks import schemas
from clickworks.runtime import materialize

DECIMAL_INTEGER = r"^-?[0-9]+\z"
#: Lines of a file that are matched together; this bounds what one session puts into a task.
RANGE_LINES = 100_000


def _integer(text: Column) -> Column:
    """A 64-bit signed decimal integer written with ASCII digits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def split_fields(value: Column) -> Column:
    """Trailing tabs removed, then split on every tab; empty fields kept."""
    return F.split(F.regexp_replace(value, "\t+\\z", ""), "\t", -1)


def read_click_log(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "log_file", split_fields(F.col("value")).alias("fields"))


def line_kind(fields: Column) -> Column:
    return (
        F.when(F.array_contains(fields, "Q"), F.lit("query"))
        .when(F.array_contains(fields, "C"), F.lit("click"))
        .otherwise(F.lit("other"))
    )


def classify_log_lines(lines: DataFrame) -> DataFrame:
    return read_click_log(lines).select("line_id", line_kind(F.col("fields")).alias("kind"))


def _tail(fields: Column) -> Column:
    return F.filter(fields, lambda x, i: i >= 5)


def _query_line_parts(fields: Column) -> tuple[Column, Column, Column]:
    query = _integer(F.get(fields, 3))
    tail = _tail(fields)
    ids_ok = F.forall(tail, lambda x: _integer(x).isNotNull())
    valid = query.isNotNull() & ids_ok
    results = F.transform(
        tail, lambda x: F.struct(x.cast("bigint").alias("resultId"), F.lit(False).alias("clicked"))
    )
    return valid, query, results


def _typed_lines(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("value"))
    return lines.select("line_id", "log_file", fields.alias("fields")).withColumn(
        "kind", line_kind(F.col("fields"))
    )


def parse_query_lines(lines: DataFrame) -> DataFrame:
    typed = _typed_lines(lines).where(F.col("kind") == "query")
    valid, query, results = _query_line_parts(F.col("fields"))
    return typed.select(
        "line_id",
        valid.alias("valid"),
        F.when(valid, query).alias("query"),
        F.when(valid, results).cast(schemas.RESULTS).alias("results"),
    )


def parse_click_lines(lines: DataFrame) -> DataFrame:
    typed = _typed_lines(lines).where(F.col("kind") == "click")
    return typed.select(
        "line_id",
        F.get(F.col("fields"), 0).alias("session"),
        _integer(F.get(F.col("fields"), 3)).alias("resultId"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every query and click line with its session, its id (of the query or the clicked result) and a query line's results.

    `reason` says what makes a line bad; it is null for good lines.
    """
    typed = _typed_lines(lines).where(F.col("kind").isin("query", "click"))
    fields, is_query = F.col("fields"), F.col("kind") == "query"
    valid, number, results = _query_line_parts(fields)
    missing, other = F.get(fields, 3).isNull(), number.isNull()
    reason = (
        F.when(is_query & missing, F.lit("missing_query_id"))
        .when(is_query & other, F.lit("bad_query_id"))
        .when(is_query & ~valid, F.lit("bad_result_id"))
        .when(~is_query & missing, F.lit("missing_result_id"))
        .when(~is_query & other, F.lit("bad_result_id"))
    )
    return typed.select(
        "line_id",
        "log_file",
        "kind",
        F.get(fields, 0).alias("session"),
        number.alias("id"),
        F.when(is_query & valid, results).alias("results"),
        reason.alias("reason"),
    )


def match_clicks(parsed: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Each good click of `parse_lines` with the line id of the latest earlier query line of its file and session."""
    key = ["log_file", "session"]
    keyed = parsed.select(*key, "line_id", "kind", "id", F.floor(F.col("line_id") / range_lines).alias("_range"))
    query_line = F.when(F.col("kind") == "query", F.col("line_id"))
    within = Window.partitionBy(*key, "_range").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = keyed.withColumn("_own", F.last(query_line, ignorenulls=True).over(within))
    # One row for each session and range; only sessions that reach over several ranges have anything to take over.
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lasts = keyed.groupBy(*key, "_range").agg(F.max(query_line).alias("_last"))
    taken = lasts.select(*key, "_range", F.max("_last").over(before).alias("_before")).where("_before is not null")
    clicks = opened.where("kind = 'click' and id is not null").join(taken, [*key, "_range"], "left")
    return clicks.select(
        F.col("line_id").alias("click_line_id"), F.coalesce("_own", "_before").alias("query_line_id"), F.col("id").alias("resultId")
    ).where("query_line_id is not null")


def attach_clicks(lines: DataFrame) -> DataFrame:
    """Each usable click with the line id of the latest earlier query line it belongs to."""
    return match_clicks(parse_lines(lines))


def _pages(parsed: DataFrame) -> DataFrame:
    good = parsed.where("kind = 'query' and reason is null")
    return good.select("line_id", F.col("id").alias("query"), "results")


def mark_pages(pages: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sets clicked on every page element whose id was clicked for that page.

    Page elements are joined with the distinct (page, clicked id) pairs and regrouped
    per page, so no group ever holds more than one page's elements.
    """
    hits = clicks.select(F.col("query_line_id").alias("line_id"), "resultId").distinct().withColumn(
        "_hit", F.lit(True)
    )
    elements = pages.select("line_id", "query", F.posexplode_outer("results").alias("_pos", "_r")).select(
        "line_id", "query", "_pos", F.col("_r.resultId").alias("resultId")
    )
    marked = elements.join(hits, ["line_id", "resultId"], "left")
    grouped = marked.groupBy("line_id", "query").agg(
        F.collect_list(
            F.when(
                F.col("_pos").isNotNull(),
                F.struct(
                    F.col("_pos").alias("pos"),
                    F.col("resultId").alias("resultId"),
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("clicked"),
                ),
            )
        ).alias("_els")
    )
    return grouped.select(
        "line_id",
        "query",
        F.transform(F.array_sort("_els"), lambda x: F.struct(x["resultId"], x["clicked"]))
        .cast(schemas.RESULTS)
        .alias("results"),
    )


def _sessions(parsed: DataFrame) -> DataFrame:
    return mark_pages(_pages(parsed), match_clicks(parsed))


def mark_clicks(lines: DataFrame) -> DataFrame:
    return _sessions(parse_lines(lines)).select("line_id", "results")


def _bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason is not null").select("line_id", "log_file", "kind", "reason")


def click_log_bad_lines(lines: DataFrame) -> DataFrame:
    """Query lines with a missing or non-integer id and click lines without a usable id."""
    return _bad_lines(parse_lines(lines))


def parse_click_log(lines: DataFrame, timestamp: str) -> tuple[DataFrame, DataFrame]:
    """(sessions keyed by query line, bad lines). `timestamp` stamps every session.

    The log is read and parsed once, into a table that both results start from.
    """
    parsed = materialize(parse_lines(lines))
    stamp = F.lit(timestamp).cast("string").alias("timestamp")
    return _sessions(parsed).select("line_id", "query", stamp, "results"), _bad_lines(parsed)
