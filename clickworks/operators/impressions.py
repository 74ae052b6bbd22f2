"""From result pages to impressions: one row per shown result with its 1-based rank."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.sources.sessions import ROW_KEY

START_NUMERATOR = 1.0
START_DENOMINATOR = 2


def usable(results: Column) -> Column:
    """A page can be trained on: present, and every element has resultId and clicked."""
    return results.isNotNull() & F.forall(
        results, lambda x: x["resultId"].isNotNull() & x["clicked"].isNotNull()
    )


def explode_impressions(sessions: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each non-null page; rank is the array position from 1.

    `posexplode` numbers elements where they lie, so no shuffle is needed and an id
    shown twice gets two ranks. Extra columns named in `keep` are carried along.
    """
    return sessions.select(
        *keep, "query", F.posexplode("results").alias("_pos", "_r")
    ).select(
        *keep,
        "query",
        (F.col("_pos") + 1).cast("bigint").alias("rank"),
        F.col("_r.resultId").alias("resultId"),
        F.col("_r.clicked").alias("clicked"),
    )


def _uuid_shaped(text: Column) -> Column:
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def record_id(sessions: DataFrame) -> Column:
    """An id per session row, shared by its impressions.

    The id is a UUID-shaped digest of a per-job salt and the row's stable key, or else
    its position in the input. A recomputed task reproduces it (unlike a random UUID),
    and it never repeats across jobs, even if they read the same archive.
    Content is never hashed alone, because identical sessions are separate
    observations.
    """
    row = F.col(ROW_KEY) if ROW_KEY in sessions.columns else F.monotonically_increasing_id().cast("string")
    return _uuid_shaped(F.concat(F.lit(uuid.uuid4().hex + "#"), row))


def assign_record_ids(sessions: DataFrame) -> DataFrame:
    """Impressions with the recordId of their session row."""
    with_ids = sessions.withColumn("recordId", record_id(sessions))
    return explode_impressions(with_ids, "recordId")


def usable_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(usable(F.col("results")))


def init_priors(impressions: DataFrame) -> DataFrame:
    """Starting statistics of the model, one half for both parameters."""
    return impressions.withColumns(
        {
            "attrNumerator": F.lit(START_NUMERATOR),
            "attrDenominator": F.lit(START_DENOMINATOR).cast("bigint"),
            "examNumerator": F.lit(START_NUMERATOR),
            "examDenominator": F.lit(START_DENOMINATOR).cast("bigint"),
        }
    )
