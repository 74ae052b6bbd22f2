"""Training history as counts.

Impressions of one result at one rank differ only in their click and in the values they
start from, so a model can be retrained from counts as exactly as from single impressions.
A history has one row per (query, resultId, rank) and start values:

``query, resultId, rank, impressions, clicks, attrNumerator, attrDenominator, examNumerator,
examDenominator``

It grows with the results that were ever shown, not with the traffic, and histories of
separate days or regions can be merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.operators import em
from clickworks.operators.model import DECAY, training_rows

KEY = ["query", "resultId", "rank"]
START = ["attrNumerator", "attrDenominator", "examNumerator", "examDenominator"]


def count_impressions(rows: DataFrame, *by: str) -> DataFrame:
    """History of impression rows with start values, such as a nine-column model; one for each value of columns `by`."""
    return rows.groupBy(*by, *KEY, *START).agg(
        F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks")
    )


def merge_counts(*histories: DataFrame) -> DataFrame:
    """One history of all impressions; counts add up where key and start values are equal."""
    together = reduce(DataFrame.unionByName, histories)
    return together.groupBy(*KEY, *START).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def decay_counts(history: DataFrame, decay: float = DECAY) -> DataFrame:
    """Multiplies both start numerators by `decay`; counts keep their weight."""
    numerators = {name: F.col(name) * F.lit(float(decay)) for name in ("attrNumerator", "examNumerator")}
    return history.withColumns(numerators)


def with_parameters(history: DataFrame, fitted: em.Fit) -> DataFrame:
    """The history with the fitted parameters as start values of all impressions."""
    counts = history.groupBy(*KEY).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    attr = fitted.attractiveness.select("query", "resultId", "attrNumerator", "attrDenominator")
    return em.with_examination(counts.join(attr, ["query", "resultId"]), fitted)


def retrain_counts(
    history: DataFrame, sessions: DataFrame, iterations: int = em.LIBRARY_ITERATIONS, decay: float = DECAY
) -> tuple[em.Fit, DataFrame]:
    """Retrains on a history and new sessions; returns the fit and the history for the next time.

    The fit equals that of `retrain_pbm` on the single impressions: old ones start from their
    decayed values, new ones at one half.
    """
    em.check_iterations(iterations)
    counts = merge_counts(decay_counts(history, decay), count_impressions(training_rows(sessions)))
    fitted = em.fit_counts(counts, iterations)
    return fitted, with_parameters(counts, fitted)
