"""Replays of training on archived sessions: does weekly retraining pay, and how much training is enough?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.operators import em, history
from clickworks.operators.compaction import compact_sessions
from clickworks.operators.impressions import usable_sessions
from clickworks.operators.model import DECAY, training_rows
from clickworks.operators.report import START, perplexity
from clickworks.runtime import materialize

SCHEMA = "week date, impressions bigint, clicks bigint, perplexity double, stalePerplexity double"

HELD_OUT_DAYS = 7
SESSIONS_PER_QUERY = (5, 20, 100, 0)


def _day() -> Column:
    """The date that a session's timestamp starts with, or null."""
    text = F.col("timestamp")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10).try_cast("date"))


def weekly_retraining(sessions: DataFrame, iterations: int = em.JOB_ITERATIONS, decay: float = DECAY) -> DataFrame:
    """Per week after the first: how well its clicks were predicted by a model retrained every week, and by the first week's.

    Weeks start on Monday. Sessions count if they are usable, have a result and a timestamp
    that starts with a valid date. The archive is read once, into counts per week; each week
    then adds its counts to the history that the next model is retrained on.
    """
    em.check_iterations(iterations)
    spark = sessions.sparkSession
    dated = usable_sessions(sessions).where("size(results) > 0").withColumn("week", F.date_trunc("week", _day()).cast("date"))
    counts = materialize(history.count_impressions(training_rows(dated.where("week is not null"), "week"), "week"))
    weeks = [row["week"] for row in counts.select("week").distinct().orderBy("week").collect()]
    rows, past, current, first = [], None, None, None
    for week in weeks:
        new = counts.where(F.col("week") == F.lit(week)).drop("week")
        if current is not None:
            total = new.agg(F.sum("impressions"), F.sum("clicks")).first()
            rows.append((week, *total, perplexity(new, current), perplexity(new, first)))
        if week == weeks[-1] and current is not None:
            break
        past = new if past is None else history.merge_counts(history.decay_counts(past, decay), new)
        current = em.fit_counts(past, iterations)
        first = first or current
        past = materialize(history.with_parameters(past, current))
    return spark.createDataFrame(rows, SCHEMA)


def tune_training(
    sessions: DataFrame, sessions_per_query: tuple[int, ...] = SESSIONS_PER_QUERY, iterations: int = em.JOB_ITERATIONS
) -> DataFrame:
    """How well models predict the clicks of the last seven days, by sessions kept per query and iterations.

    One row per number of kept sessions (0 keeps all) and iteration: the sessions trained on and
    the perplexity of held-out clicks, where a pair or rank that the model lacks counts as one
    half. Sessions count if they are usable, have a result and a timestamp that starts with a
    valid date. One fit gives the parameters after all its iterations.
    """
    em.check_iterations(iterations)
    dated = usable_sessions(sessions).where("size(results) > 0").withColumn("day", _day()).where("day is not null")
    last = dated.agg(F.max("day")).first()[0]
    is_new = F.col("day") > F.date_sub(F.lit(last).cast("date"), HELD_OUT_DAYS)
    held_out = materialize(history.count_impressions(training_rows(dated.where(is_new))))
    earlier = dated.where(~is_new).drop("day")
    most = max(sessions_per_query)
    newest = materialize(compact_sessions(earlier, most, [F.col("results").desc_nulls_last()])) if most else None
    found = None
    for n in sessions_per_query:
        kept = newest.where(F.col("rn") <= n) if n else earlier
        quality = _quality_by_iteration(held_out, kept, iterations)
        rows = quality.select(F.lit(n).cast("bigint").alias("sessionsPerQuery"), "iteration", F.lit(kept.count()).cast("bigint").alias("sessions"), "perplexity")
        found = rows if found is None else found.union(rows)
    return found if last is not None else found.limit(0)


def _quality_by_iteration(held_out: DataFrame, kept: DataFrame, iterations: int) -> DataFrame:
    """(iteration, perplexity) on the held-out counts of a model trained on the kept sessions."""
    steps, gammas = em.fit_steps(history.count_impressions(training_rows(kept)), iterations)
    examined = [(k, rank, gamma) for k, by_rank in enumerate(gammas, 1) for rank, gamma in by_rank.items()]
    examination = kept.sparkSession.createDataFrame(examined, "iteration int, rank bigint, gamma double")
    p = F.coalesce(F.get("steps", F.col("iteration") - 1), F.lit(START)) * F.coalesce("gamma", F.lit(START))
    bits = F.col("clicks") * F.log2("p") + (F.col("impressions") - F.col("clicks")) * F.log2(1 - F.col("p"))
    return (
        held_out.join(steps, ["query", "resultId"], "left")
        .withColumn("iteration", F.explode(F.sequence(F.lit(1), F.lit(iterations))))
        .join(examination, ["iteration", "rank"], "left")
        .withColumn("p", p)
        .groupBy("iteration")
        .agg(F.pow(F.lit(2.0), -F.sum(bits) / F.sum("impressions")).alias("perplexity"))
    )
