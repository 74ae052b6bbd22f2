"""Operations on the nine-column model table and its parameter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks import schemas
from clickworks.functions.posteriors import attractiveness_posterior, examination_posterior
from clickworks.operators import em
from clickworks.operators.impressions import assign_record_ids, explode_impressions, init_priors, usable_sessions

DECAY = 0.95


def decay_model(model: DataFrame, decay: float = DECAY) -> DataFrame:
    """Multiplies both numerators by `decay`; denominators and keys are unchanged.

    Decay only moves the starting point of retraining: every row still counts with
    weight one in the maximisation step.
    """
    return model.select(
        "recordId",
        "query",
        "rank",
        "resultId",
        (F.col("attrNumerator") * F.lit(float(decay))).alias("attrNumerator"),
        "attrDenominator",
        (F.col("examNumerator") * F.lit(float(decay))).alias("examNumerator"),
        "examDenominator",
        "clicked",
    )


def new_model_rows(sessions: DataFrame) -> DataFrame:
    """Usable sessions as model rows with record ids and starting statistics."""
    rows = init_priors(assign_record_ids(usable_sessions(sessions)))
    return rows.select(*schemas.MODEL_COLUMNS)


def merge_history(model: DataFrame, sessions: DataFrame, decay: float = DECAY) -> DataFrame:
    """Decayed old rows plus new impressions at their starting values, all kept."""
    return decay_model(model, decay).unionByName(new_model_rows(sessions))


def attractiveness_params(model: DataFrame) -> DataFrame:
    """One row per (query, resultId); ``first`` of each column takes both statistics
    from the same model row, with primitive buffers for a hash aggregate."""
    return model.groupBy("query", "resultId").agg(
        F.first("attrNumerator").alias("attrNumerator"),
        F.first("attrDenominator").alias("attrDenominator"),
    )


def examination_params(model: DataFrame) -> DataFrame:
    """One row per rank; both statistics come from the same model row."""
    return model.groupBy("rank").agg(
        F.first("examNumerator").alias("examNumerator"),
        F.first("examDenominator").alias("examDenominator"),
    )


def _stored_alpha_gamma(model: DataFrame):
    alpha = F.col("attrNumerator") / F.col("attrDenominator").cast("double")
    gamma = F.col("examNumerator") / F.col("examDenominator").cast("double")
    return alpha, gamma


def e_step_attractiveness(model: DataFrame) -> DataFrame:
    """Posterior that each impression's result was attractive, from its stored values."""
    alpha, gamma = _stored_alpha_gamma(model)
    return model.select(
        "recordId",
        "rank",
        "query",
        "resultId",
        "clicked",
        attractiveness_posterior(F.col("clicked"), alpha, gamma).alias("posterior"),
    )


def e_step_examination(model: DataFrame) -> DataFrame:
    """Posterior that each impression's rank was examined, from its stored values."""
    alpha, gamma = _stored_alpha_gamma(model)
    return model.select(
        "recordId",
        "rank",
        "query",
        "resultId",
        "clicked",
        examination_posterior(F.col("clicked"), alpha, gamma).alias("posterior"),
    )


def train_pbm(sessions: DataFrame, iterations: int = em.LIBRARY_ITERATIONS) -> em.Fit:
    """Fits the model on usable sessions, every parameter starting at one half."""
    em.check_iterations(iterations)
    return em.fit(training_rows(sessions), iterations)


def retrain_pbm(
    model: DataFrame,
    sessions: DataFrame,
    iterations: int = em.LIBRARY_ITERATIONS,
    decay: float = DECAY,
) -> tuple[em.Fit, DataFrame]:
    """Warm-starts from a saved model plus new sessions; returns the fit and the rows.

    Old rows start from their own decayed statistics, new rows at one half; after the
    first iteration every row of a key shares its parameters. No row is dropped.
    """
    em.check_iterations(iterations)
    rows = merge_history(model, sessions, decay)
    return em.fit(rows, iterations), rows


def full_model(rows: DataFrame, fitted: em.Fit) -> DataFrame:
    """Nine-column model of the training rows under the fitted parameters."""
    return em.model_rows(rows, fitted)


def m_step(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One maximisation step from each row's start values: (attractiveness, examination).

    attrNumerator = 1 + sum of attractiveness posteriors per (query, resultId), and
    examNumerator = 1 + sum of examination posteriors per rank; denominators are
    2 plus the impressions of the key.
    """
    alpha0 = F.col("attrNumerator") / F.col("attrDenominator").cast("double")
    gamma0 = F.col("examNumerator") / F.col("examDenominator").cast("double")
    clicked = F.col("clicked")
    posteriors = rows.select(
        "query",
        "resultId",
        "rank",
        attractiveness_posterior(clicked, alpha0, gamma0).alias("_a"),
        examination_posterior(clicked, alpha0, gamma0).alias("_e"),
    )
    attr = posteriors.groupBy("query", "resultId").agg(
        (F.lit(1.0) + F.sum("_a")).alias("attrNumerator"),
        (F.count(F.lit(1)) + 2).cast("bigint").alias("attrDenominator"),
    )
    exam = posteriors.groupBy("rank").agg(
        (F.lit(1.0) + F.sum("_e")).alias("examNumerator"),
        (F.count(F.lit(1)) + 2).cast("bigint").alias("examDenominator"),
    )
    return attr, exam


def training_rows(sessions: DataFrame, *keep: str) -> DataFrame:
    """Impressions of usable sessions with starting statistics and the columns named in `keep`."""
    return init_priors(explode_impressions(usable_sessions(sessions), *keep))
