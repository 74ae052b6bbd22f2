"""Session archives: Parquet, JSON lines, and caller-supplied tables.

A session is one query with one ordered result page:
``query bigint, timestamp string, results array<struct<resultId bigint, clicked boolean>>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickworks import schemas
from clickworks.functions import jsonvalues as jv
from clickworks.operators.rows import keep_where

ROW_KEY = "_row_key"


def _with_row_key(df: DataFrame) -> DataFrame:
    """Adds a stable per-row identity (file path and row position) taken at the scan."""
    key = F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    return df.withColumn(ROW_KEY, key)


def read_sessions_parquet(spark: SparkSession, path: str, row_key: bool = False) -> DataFrame:
    """Sessions stored as Parquet, every row and column kept as stored.

    With `row_key`, a ``_row_key`` column identifies each stored row stably across
    re-reads, so ids and random draws derived from it do not change on recomputation.
    """
    df = spark.read.parquet(path)
    return _with_row_key(df) if row_key else df


def conform_sessions(df: DataFrame) -> DataFrame:
    """The caller's table in the session schema, or a SchemaMismatch naming the problem.

    query may be any integer type (widened to bigint); timestamp must be a string;
    results an array of structs with an integer resultId and a boolean clicked.
    Extra columns are dropped, except a row key added by a reader.
    """
    cols = [
        schemas.integral(df, "query"),
        schemas.typed(df, "timestamp", T.StringType),
        schemas.results_column(df, "results"),
    ]
    if ROW_KEY in df.columns:
        cols.append(F.col(ROW_KEY))
    return df.select(*cols)


def _number_text(text: Column, name: str) -> Column:
    """The number in member `name` as it is written in the JSON text."""
    return jv.unmark_numbers(F.from_json(jv.mark_numbers(text), f"{name} string")[name])


def sessions_from_json_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Splits a table of JSON lines into (sessions, rejected lines).

    Lenient decode: query is kept only when it is a JSON integer; timestamp when it
    is a string (or a number, as its JSON text); each result keeps an integer
    resultId and a boolean clicked, nulling anything else; extra keys are dropped.
    Rejected lines are those that do not parse as a JSON object. Every other column
    of `lines` is carried through, so callers keep their offsets or file positions.
    Each line is parsed once into a column.
    """
    keep = [c for c in lines.columns if c != value]
    v = F.col("_v")
    parsed = lines.select(*keep, F.col(value), jv.parse(F.col(value)).alias("_v"))
    members = parsed.select(
        *keep,
        F.col(value),
        jv.is_object(v).alias("_obj"),
        jv.field(v, "query").alias("_q"),
        jv.field(v, "timestamp").alias("_t"),
        jv.field(v, "results").alias("_r"),
    )
    ts_kind = jv.kind(F.col("_t"))
    numeric_ts = (ts_kind == "BIGINT") | ts_kind.startswith("DECIMAL") | (ts_kind == "DOUBLE")
    timestamp = F.coalesce(
        jv.json_string(F.col("_t")), F.when(numeric_ts, _number_text(F.col(value), "timestamp"))
    )

    def element(e: Column) -> Column:
        return F.when(jv.is_json_null(e), F.lit(None).cast(schemas.RESULT)).otherwise(
            F.struct(
                jv.json_integer(jv.field(e, "resultId")).alias("resultId"),
                jv.json_boolean(jv.field(e, "clicked")).alias("clicked"),
            )
        )

    clean = jv.kind(F.col("_r")).isin("ARRAY<OBJECT<clicked: BOOLEAN, resultId: BIGINT>>", "ARRAY<VOID>")
    fast = F.try_variant_get(F.col("_r"), "$", "array<struct<resultId:bigint,clicked:boolean>>")
    results = F.when(clean, fast).otherwise(F.transform(jv.elements(F.col("_r")), element).cast(schemas.RESULTS))
    decoded = members.select(
        *keep,
        F.col(value),
        "_obj",
        jv.json_integer(F.col("_q")).alias("query"),
        timestamp.alias("timestamp"),
        results.alias("results"),
    )
    sessions = keep_where(decoded, "_obj").select(*keep, "query", "timestamp", "results")
    rejected = keep_where(decoded, "_obj", negate=True).select(
        *keep, F.col(value), F.lit("not_a_json_object").alias("reason")
    )
    return sessions, rejected


def read_sessions_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """JSON-lines session files as (sessions, rejected lines with file and reason)."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )
    return sessions_from_json_lines(lines)
