"""Expectation-maximisation for the position-based click model.

``P(click | q, d, r) = alpha(q, d) * gamma(r)``. Each iteration computes, from the
previous alpha and gamma of every impression, the posteriors a (attractive) and e
(examined), then

    alpha'(q, d) = (1 + sum a) / (2 + n(q, d))      gamma'(r) = (1 + sum e) / (2 + n(r))

Impressions with the same (query, resultId, rank) and click flag share their
posteriors, so the fit runs on *cells*: one row per (query, resultId) holding the
list of (rank, n, c) counts it was shown with. The page length bounds that list,
so a hot query or result never concentrates rows in one task after the first,
partially pre-aggregated, shuffle. Each iteration then

* updates alpha row by row with ``aggregate`` over the cells, gamma passed in as a
  literal map (no shuffle). Higher-order functions are interpreted, so a new gamma
  never triggers code generation and compilation, and
* sums the examination posteriors per rank with a partial aggregate; only gamma,
  one row per rank, reaches the driver.

The first iteration reads per-impression start values, which lets retraining
warm-start old rows while new rows start at one half. The cells and the starting
state are written as tables in the shared checkpoint folder; the iterations run in
a child session (same executors and cache, adaptive execution off, few shuffle
partitions) because every reduction yields one row per rank. Lineage is cut with a
table written to that folder every few iterations; in between the newest state is
cached, so each iteration is a single small job whose plan is built from one SQL
text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickworks.functions.posteriors import (
    attractive_if_unclicked,
    attractive_if_unclicked_sql,
    attractiveness_posterior,
    examination_posterior,
    examined_if_unclicked,
    examined_if_unclicked_sql,
)
from clickworks.runtime import Intermediates, write_table

LIBRARY_ITERATIONS = 50
JOB_ITERATIONS = 20
MIN_ITERATIONS = 2
CHECKPOINT_EVERY = 10
# Largest number of distinct ranks passed to tasks as a literal map; beyond it the
# examination parameters are joined on rank instead.
MAX_LITERAL_RANKS = 10_000

EXAMINATION_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("examNumerator", T.DoubleType()),
        T.StructField("examDenominator", T.LongType()),
        T.StructField("examination", T.DoubleType()),
    ]
)


def check_iterations(iterations: int) -> int:
    if int(iterations) < MIN_ITERATIONS:
        raise ValueError(f"iterations must be at least {MIN_ITERATIONS}, got {iterations}")
    return int(iterations)


@dataclass
class Fit:
    """A fitted model.

    attractiveness: query, resultId, attrNumerator, attrDenominator, attractiveness
    exam: rank -> (examNumerator, examDenominator), one entry per rank
    """

    spark: SparkSession
    attractiveness: DataFrame
    exam: dict[int, tuple[float, int]]

    @property
    def examination(self) -> DataFrame:
        rows = [(r, num, den, num / den) for r, (num, den) in sorted(self.exam.items())]
        return self.spark.createDataFrame(rows, EXAMINATION_SCHEMA)

    def gamma(self) -> dict[int, float]:
        return {r: num / den for r, (num, den) in self.exam.items()}


def rank_map(values: dict[int, float]) -> Column:
    """A literal map rank -> value; its size is the number of ranks, checked by callers."""
    if not values:
        return F.create_map().cast("map<bigint,double>")
    ranks = sorted(values)
    return F.map_from_arrays(
        F.array(*[F.lit(r).cast("bigint") for r in ranks]),
        F.array(*[F.lit(float(values[r])) for r in ranks]),
    )


def _alpha(state: DataFrame) -> Column:
    return F.col("attrNumerator") / (F.col("impressions") + 2).cast("double")


def _cells(rows: DataFrame) -> DataFrame:
    """Iteration 1 from per-row start values, summed per (query, resultId, rank) cell."""
    alpha0 = F.col("attrNumerator") / F.col("attrDenominator").cast("double")
    gamma0 = F.col("examNumerator") / F.col("examDenominator").cast("double")
    clicked = F.col("clicked")
    return rows.groupBy("query", "resultId", "rank").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(clicked, 1).otherwise(0)).cast("bigint").alias("c"),
        F.sum(attractiveness_posterior(clicked, alpha0, gamma0)).alias("sa"),
        F.sum(examination_posterior(clicked, alpha0, gamma0)).alias("se"),
    )


def _counted_cells(counts: DataFrame) -> DataFrame:
    """Iteration 1 from counts of impressions that share their start values."""
    alpha0 = F.col("attrNumerator") / F.col("attrDenominator").cast("double")
    gamma0 = F.col("examNumerator") / F.col("examDenominator").cast("double")
    clicks = F.col("clicks")
    unclicked = F.col("impressions") - clicks
    return counts.groupBy("query", "resultId", "rank").agg(
        F.sum("impressions").alias("n"),
        F.sum(clicks).alias("c"),
        F.sum(clicks + unclicked * attractive_if_unclicked(alpha0, gamma0)).alias("sa"),
        F.sum(clicks + unclicked * examined_if_unclicked(alpha0, gamma0)).alias("se"),
    )


class _Nested:
    """State with an array of (rank, n, c) cells per pair.

    Gamma reaches tasks as a literal map while its size allows, else by a join.
    Each iteration's expressions are built as one SQL text, so constructing the
    plan costs a single parse instead of many round trips to the JVM.
    """

    def build(self, cells: DataFrame) -> DataFrame:
        return cells.groupBy("query", "resultId").agg(
            F.collect_list(F.struct("rank", "n", "c")).alias("cells"),
            F.sum("n").alias("impressions"),
            (F.lit(1.0) + F.sum("sa")).alias("attrNumerator"),
        )

    def sums(self, state: DataFrame, gamma: dict[int, float]) -> dict[int, float]:
        if len(gamma) <= MAX_LITERAL_RANKS:
            g = f"element_at({_map_sql(gamma)}, rank)"
            e = f"c + (n - c) * {examined_if_unclicked_sql('alpha', g)}"
            rows = (
                state.selectExpr(f"{_ALPHA_SQL} AS alpha", "inline(cells)")
                .groupBy("rank")
                .agg(F.expr(f"sum({e})").alias("se"))
                .collect()
            )
            return {int(r["rank"]): float(r["se"]) for r in rows}
        return _exam_sums_joined(state, _gamma_frame(state.sparkSession, gamma))

    def advance(self, state: DataFrame, gamma: dict[int, float]) -> DataFrame:
        if len(gamma) <= MAX_LITERAL_RANKS:
            g = f"element_at({_map_sql(gamma)}, x.rank)"
            a = attractive_if_unclicked_sql(_ALPHA_SQL, g)
            update = f"1.0D + aggregate(cells, 0.0D, (acc, x) -> acc + x.c + (x.n - x.c) * {a})"
            return state.selectExpr(
                *[c for c in state.columns if c not in _STATE],
                "query",
                "resultId",
                "transform(cells, x -> named_struct('rank', x.rank, 'n', x.n, 'c', x.c)) AS cells",
                "impressions",
                f"{update} AS attrNumerator",
            )
        return _advance_joined(state, _gamma_frame(state.sparkSession, gamma))


_STATE = ("query", "resultId", "cells", "impressions", "attrNumerator")
_ALPHA_SQL = "(attrNumerator / CAST(impressions + 2 AS DOUBLE))"


def _map_sql(values: dict[int, float]) -> str:
    """A literal map rank -> value as SQL text; doubles written so they parse back exactly."""
    pairs = ", ".join(f"{int(r)}L, {float(v)!r}D" for r, v in sorted(values.items()))
    return f"map({pairs})"


def _loop_session(spark: SparkSession, ranks: int) -> SparkSession:
    """A child session for the iterations: same executors and cache, its own SQL settings.

    Each iteration's reduction yields one row per rank, so adaptive re-planning only
    adds latency there, and a few shuffle partitions suffice.
    """
    loop = spark.newSession()
    loop.conf.set("spark.sql.adaptive.enabled", "false")
    loop.conf.set("spark.sql.shuffle.partitions", str(max(1, min(ranks, 32))))
    return loop


def _gamma_frame(spark: SparkSession, gamma: dict[int, float]) -> DataFrame:
    return spark.createDataFrame(
        [(int(r), float(g)) for r, g in gamma.items()], "rank bigint, gamma double"
    )


def _exam_sums_joined(state: DataFrame, gamma_df: DataFrame) -> dict[int, float]:
    e = F.col("c") + (F.col("n") - F.col("c")) * examined_if_unclicked(F.col("alpha"), F.col("gamma"))
    rows = (
        state.select(_alpha(state).alias("alpha"), F.inline("cells"))
        .join(gamma_df, "rank")
        .groupBy("rank")
        .agg(F.sum(e).alias("se"))
        .collect()
    )
    return {int(r["rank"]): float(r["se"]) for r in rows}


def _advance_joined(state: DataFrame, gamma_df: DataFrame) -> DataFrame:
    a = F.col("c") + (F.col("n") - F.col("c")) * attractive_if_unclicked(F.col("alpha"), F.col("gamma"))
    kept = [c for c in state.columns if c not in _STATE]
    return (
        state.select(*kept, "query", "resultId", "impressions", _alpha(state).alias("alpha"), F.inline("cells"))
        .join(gamma_df, "rank")
        .groupBy("query", "resultId")
        .agg(
            *[F.first(c).alias(c) for c in kept],
            F.collect_list(F.struct("rank", "n", "c")).alias("cells"),
            F.first("impressions").alias("impressions"),
            (F.lit(1.0) + F.sum(a)).alias("attrNumerator"),
        )
    )


def fit(
    rows: DataFrame,
    iterations: int = LIBRARY_ITERATIONS,
    checkpoint_every: int = CHECKPOINT_EVERY,
    cache: bool = True,
) -> Fit:
    """Runs exactly `iterations` EM updates over impression rows with start values.

    `rows` holds query, rank, resultId, clicked and the four start statistics
    attrNumerator, attrDenominator, examNumerator, examDenominator of each impression.
    Jobs: one pass over the impressions, then one small aggregate per iteration.
    """
    return _fit(_cells(rows), iterations, checkpoint_every, cache)


def fit_counts(counts: DataFrame, iterations: int = LIBRARY_ITERATIONS) -> Fit:
    """The same fit from counts: `impressions` and `clicks` per query, resultId, rank and start statistics."""
    return _fit(_counted_cells(counts), iterations, CHECKPOINT_EVERY, cache=True)


def fit_steps(counts: DataFrame, iterations: int = JOB_ITERATIONS) -> tuple[DataFrame, list[dict[int, float]]]:
    """Parameters after every iteration of `fit_counts`, from one fit.

    Returns (query, resultId, steps), with attractiveness after each iteration in the array
    `steps`, and for each iteration the examination by rank.
    """
    gammas: list[dict[int, float]] = []
    fitted = _fit(_counted_cells(counts), iterations, CHECKPOINT_EVERY, True, gammas)
    steps = F.transform("numerators", lambda x: x / F.col("attrDenominator").cast("double"))
    return fitted.attractiveness.select("query", "resultId", steps.alias("steps")), gammas


def _fit(
    cells: DataFrame, iterations: int, checkpoint_every: int, cache: bool, gammas: list[dict[int, float]] | None = None
) -> Fit:
    """With `gammas`, it takes examination after each iteration, and column `numerators` keeps those of attractiveness."""
    iterations = check_iterations(iterations)
    with Intermediates(cells.sparkSession) as tables:
        return _iterate(cells, iterations, checkpoint_every, cache, tables, gammas)


def _iterate(
    cells: DataFrame,
    iterations: int,
    checkpoint_every: int,
    cache: bool,
    tables: Intermediates,
    gammas: list[dict[int, float]] | None,
) -> Fit:
    spark = cells.sparkSession
    cells_path = tables.write(cells, "em-cells")
    cells = spark.read.parquet(cells_path)
    stats = cells.groupBy("rank").agg(F.sum("n").alias("n"), F.sum("se").alias("se")).collect()
    exam = {int(r["rank"]): (1.0 + float(r["se"]), 2 + int(r["n"])) for r in stats}
    counts = {r: den for r, (_, den) in exam.items()}
    layout = _Nested()
    loop = _loop_session(spark, len(exam))
    start = layout.build(cells)
    if gammas is not None:
        start = start.withColumn("numerators", F.array("attrNumerator"))
    base = tables.write(start, "em-state")
    tables.drop(cells_path)
    state = loop.read.parquet(base)
    previous: DataFrame | None = None
    for k in range(2, iterations + 1):
        gamma = {r: num / den for r, (num, den) in exam.items()}
        if gammas is not None:
            gammas.append(gamma)
        sums = layout.sums(state, gamma)
        if previous is not None:
            previous.unpersist()
            previous = None
        nxt = layout.advance(state, gamma)
        if gammas is not None:
            nxt = nxt.withColumn("numerators", F.concat("numerators", F.array("attrNumerator")))
        if (k - 1) % checkpoint_every == 0:
            written = tables.write(nxt, "em-state")
            if state.is_cached:
                state.unpersist()
            # Cached states are recomputed from the newest table if an executor is lost,
            # so the one before it can go only now.
            tables.drop(base)
            base = written
            nxt = loop.read.parquet(base)
        elif cache:
            nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
            if state.is_cached:
                previous = state
        state = nxt
        exam = {r: (1.0 + sums.get(r, 0.0), counts[r]) for r in counts}
    if previous is not None:
        previous.unpersist()
    final = spark.read.parquet(write_table(state, "em-fitted"))
    if state.is_cached:
        state.unpersist()
    if gammas is not None:
        gammas.append({r: num / den for r, (num, den) in exam.items()})
    attractiveness = final.select(
        *[c for c in final.columns if c not in _STATE],
        "query",
        "resultId",
        "attrNumerator",
        (F.col("impressions") + 2).cast("bigint").alias("attrDenominator"),
        (F.col("attrNumerator") / (F.col("impressions") + 2).cast("double")).alias("attractiveness"),
    )
    return Fit(spark, attractiveness, exam)


def with_examination(rows: DataFrame, fitted: Fit) -> DataFrame:
    """Adds examNumerator and examDenominator of each row's rank."""
    if len(fitted.exam) > MAX_LITERAL_RANKS:
        return rows.join(fitted.examination.select("rank", "examNumerator", "examDenominator"), "rank", "left")
    num = rank_map({r: v[0] for r, v in fitted.exam.items()})
    den = rank_map({r: float(v[1]) for r, v in fitted.exam.items()})
    return rows.withColumns(
        {
            "examNumerator": F.element_at(num, F.col("rank")),
            "examDenominator": F.element_at(den, F.col("rank")).cast("bigint"),
        }
    )


def model_rows(impressions: DataFrame, fitted: Fit) -> DataFrame:
    """The nine-column model: each impression with its pair's and rank's statistics.

    Examination arrives as a literal map (one entry per rank) while its size allows,
    else by a join on rank; attractiveness by an equi-join on (query, resultId),
    which adaptive execution splits when skewed.
    """
    attr = fitted.attractiveness.select("query", "resultId", "attrNumerator", "attrDenominator")
    joined = impressions.select("recordId", "query", "rank", "resultId", "clicked").join(
        attr, ["query", "resultId"], "left"
    )
    with_exam = with_examination(joined, fitted)
    return with_exam.select(
        "recordId",
        "query",
        "rank",
        "resultId",
        "attrNumerator",
        "attrDenominator",
        "examNumerator",
        "examDenominator",
        "clicked",
    )
