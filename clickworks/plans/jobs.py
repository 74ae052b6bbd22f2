"""Batch jobs: train, retrain, compact, parse logs, and publish.

Jobs raise on failure instead of returning normally, check their inputs' schemas
before any work, and take every location (input, output, store) as a parameter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworks.operators import em
from clickworks.operators.clicklog import parse_click_log
from clickworks.operators.compaction import compact_sessions
from clickworks.operators.history import retrain_counts
from clickworks.operators.messages import advance_rank_counts
from clickworks.operators.model import DECAY, full_model, new_model_rows, retrain_pbm, train_pbm
from clickworks.operators.ranking import Examination, default_pages, request_query
from clickworks.runtime import Intermediates, materialize
from clickworks.sources.models import conform_model, save_model
from clickworks.sources.sessions import conform_sessions, sessions_from_json_lines
from clickworks.sources.versions import load_version, save_version, version_note
from clickworks.streaming.archive import read_archive as read_day_folders


def train_and_publish(
    sessions: DataFrame,
    store,
    iterations: int = em.JOB_ITERATIONS,
    model_path: str | None = None,
) -> DataFrame:
    """Fits the model, publishes attractiveness then examination, optionally saves it.

    Returns the attractiveness table as published.
    """
    em.check_iterations(iterations)
    sessions = conform_sessions(sessions)
    fitted = train_pbm(sessions, iterations)
    store.publish(fitted.attractiveness, fitted.examination)
    if model_path is not None:
        save_model(full_model(new_model_rows(sessions), fitted), model_path)
    attr, _ = store.read(sessions.sparkSession)
    return attr


def retrain_and_publish(
    model: DataFrame,
    sessions: DataFrame,
    store,
    iterations: int = em.JOB_ITERATIONS,
    decay: float = DECAY,
    model_path: str | None = None,
) -> DataFrame:
    """Retrains a loaded model on new sessions, publishes both tables, optionally saves.

    Saving to the path the model was loaded from is safe: the old rows stay readable until
    the new model is complete.
    """
    em.check_iterations(iterations)
    model = conform_model(model)
    sessions = conform_sessions(sessions)
    fitted, rows = retrain_pbm(model, sessions, iterations, decay)
    store.publish(fitted.attractiveness, fitted.examination)
    if model_path is not None:
        save_model(full_model(rows, fitted), model_path)
    attr, _ = store.read(sessions.sparkSession)
    return attr


def retrain_stored_history(
    spark: SparkSession,
    path: str,
    sessions: DataFrame,
    store,
    iterations: int = em.JOB_ITERATIONS,
    decay: float = DECAY,
) -> DataFrame:
    """Retrains from the counts stored at `path`, publishes both tables and stores the new history there.

    Reads one row per result and rank ever shown, whatever the traffic was. Start the store
    with ``save_version(count_impressions(model), path)``. Returns the attractiveness table as
    published.
    """
    fitted, counts = retrain_counts(load_version(spark, path), conform_sessions(sessions), iterations, decay)
    store.publish(fitted.attractiveness, fitted.examination)
    save_version(counts, path)
    attr, _ = store.read(spark)
    return attr


def read_archive(
    spark: SparkSession, path: str, fmt: str = "parquet", bad_lines_path: str | None = None
) -> DataFrame:
    """An archive of sessions as stored (every column kept); an unreadable path is an error.

    JSON lines are decoded to the session columns, without inferring a schema. `payload`
    keeps the line with its other keys, and day folders stay columns. Lines that are not
    JSON objects are left out and written to `bad_lines_path`, if given.
    """
    try:
        if fmt == "json":
            lines = spark.read.text(path)
            df, bad = sessions_from_json_lines(lines.withColumn("payload", F.col("value")))
            if bad_lines_path is not None:
                bad.drop("payload").write.mode("errorifexists").parquet(bad_lines_path)
        else:
            df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise ValueError(f"cannot read session archive at {path!r}: {exc}") from exc
    return df


def write_compacted(compacted: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes compacted sessions to a new location (fails if it exists) and reads them back."""
    spark = compacted.sparkSession
    writer = compacted.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
        schema = compacted.schema
        return spark.read.schema(schema).json(path)
    writer.parquet(path)
    return spark.read.parquet(path)


def compact_archive(
    spark: SparkSession,
    path: str,
    n: int,
    out_path: str,
    in_format: str = "parquet",
    out_format: str = "parquet",
    bad_lines_path: str | None = None,
) -> DataFrame:
    """Writes the newest `n` sessions per query of an archive to a new location."""
    archive = read_archive(spark, path, in_format, bad_lines_path)
    return write_compacted(compact_sessions(archive, n), out_path, out_format)


def compact_new_days(spark: SparkSession, archive_path: str, compacted_path: str, n: int, until: str) -> DataFrame:
    """Merges the archive's day folders before `until` (yyyy-MM-dd) into the compacted sessions stored at `compacted_path`.

    Reads only the folders since the last call and the newest `n` sessions per query so far;
    the result is the same as compacting the whole archive at once. The day reached is stored
    with the sessions, so a call that fails changes nothing and a repeated one adds nothing.
    `until` should be a day whose folder is still being written, or an earlier one. Lines
    that are not JSON objects or have no query are left out.
    """
    reached = version_note(spark, compacted_path)
    day = F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day")))
    lines = read_day_folders(spark, archive_path).where(day < F.lit(until).cast("date"))
    if reached is not None:
        lines = lines.where(day >= F.lit(reached).cast("date"))
    merged, _ = sessions_from_json_lines(lines.withColumn("payload", F.col("value")))
    merged = merged.where("query is not null")
    if reached is not None:
        merged = load_version(spark, compacted_path).drop("rn").unionByName(merged)
    if reached is None or reached < until:
        save_version(compact_sessions(merged, n), compacted_path, until)
    return load_version(spark, compacted_path)


def train_on_archive(
    spark: SparkSession,
    path: str,
    n: int,
    store,
    compacted_path: str,
    bad_lines_path: str,
    iterations: int = em.JOB_ITERATIONS,
) -> DataFrame:
    """Compacts a JSON-lines archive, trains on what is kept and publishes both tables.

    Sessions without a query are left out. Of sessions with equal timestamps, those with
    the greater page are kept first. Returns the attractiveness table as published.
    """
    em.check_iterations(iterations)
    archive = read_archive(spark, path, "json", bad_lines_path).where("query is not null")
    newest = compact_sessions(archive, n, [F.col("results").desc_nulls_last()])
    return train_and_publish(write_compacted(newest, compacted_path), store, iterations)


def refresh_rank_counts(changelog: DataFrame, path: str, offset: str = "msg_offset") -> DataFrame:
    """Current totals per rank, from the snapshot stored at `path` and the changelog records after it.

    Stores the new snapshot there together with the offset it reaches, so the next call skips
    what was read before, and a call that fails changes nothing.
    """
    spark = changelog.sparkSession
    reached = version_note(spark, path)
    before = None
    if reached is not None:
        before = load_version(spark, path)
        changelog = changelog.where(F.col(offset) > F.lit(int(reached)))
    with Intermediates(spark) as tables:
        counts = spark.read.parquet(tables.write(advance_rank_counts(before, changelog, offset), "rank-counts"))
        last = counts.agg(F.max("offset")).first()[0]
        if reached is None or last > int(reached):
            save_version(counts, path, None if last is None else str(last))
    return load_version(spark, path).where("rank is not null").select("rank", "count")


def preview_page_changes(
    model: DataFrame,
    sessions: DataFrame,
    attr: DataFrame,
    exam: DataFrame,
    requests: DataFrame,
    iterations: int = em.JOB_ITERATIONS,
    decay: float = DECAY,
) -> DataFrame:
    """Default pages that would change if the retrained model were published, with the requests that would see it.

    One row per query id whose page under the published parameters `attr` and `exam` differs
    from the one under the retrained model: both pages, how many positions hold another
    result, and the requests without own candidates. Publishes nothing.
    """
    fitted, _ = retrain_pbm(conform_model(model), conform_sessions(sessions), iterations, decay)
    old = default_pages(requests, attr, Examination(exam)).withColumnRenamed("results", "oldResults")
    new = default_pages(requests, fitted.attractiveness, Examination(fitted.examination))
    changed = old.join(new.withColumnRenamed("results", "newResults"), "query").where("oldResults <> newResults")
    asked = requests.where("candidates is null").groupBy(request_query(F.col("text")).alias("query")).agg(
        F.count("*").alias("requests")
    )
    same = F.zip_with("oldResults", "newResults", lambda a, b: a == b)
    return changed.join(asked, "query", "left").select(
        "query",
        "oldResults",
        "newResults",
        F.size(F.filter(same, lambda equal: ~equal)).alias("moved"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
    )


def parse_click_log_job(
    lines: DataFrame, timestamp: str, sessions_path: str, bad_lines_path: str
) -> DataFrame:
    """Parses a log, writes sessions in the session schema and the bad-line report.

    Returns the sessions keyed by the line id of their query line.
    """
    sessions, bad = parse_click_log(lines, timestamp)
    sessions = materialize(sessions)
    sessions.select("query", "timestamp", "results").write.mode("errorifexists").parquet(sessions_path)
    bad.write.mode("errorifexists").parquet(bad_lines_path)
    return sessions


def log_to_published_model(
    lines: DataFrame,
    timestamp: str,
    store,
    bad_lines_path: str,
    iterations: int = em.JOB_ITERATIONS,
) -> DataFrame:
    """Parses a raw log, reports bad lines, fits the model and publishes both tables."""
    em.check_iterations(iterations)
    sessions, bad = parse_click_log(lines, timestamp)
    bad.write.mode("errorifexists").parquet(bad_lines_path)
    fitted = train_pbm(sessions.select("query", "timestamp", "results"), iterations)
    store.publish(fitted.attractiveness, fitted.examination)
    return fitted.attractiveness


def compact_and_retrain(
    archive: DataFrame,
    model: DataFrame,
    n: int,
    store,
    iterations: int = em.JOB_ITERATIONS,
    decay: float = DECAY,
) -> DataFrame:
    """Compacts the archive to the newest N per query, retrains on it and publishes."""
    compacted = compact_sessions(archive, n)
    sessions = conform_sessions(compacted)
    return retrain_and_publish(model, sessions, store, iterations, decay)
