"""Saved models: the nine-column table, checked on load and replaced safely on save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickworks import schemas
from clickworks.sources.versions import load_version, save_version


def conform_model(df: DataFrame) -> DataFrame:
    """The nine model columns with checked types; integer columns widened to bigint."""
    cols = [
        schemas.typed(df, "recordId", T.StringType),
        schemas.integral(df, "query"),
        schemas.integral(df, "rank"),
        schemas.integral(df, "resultId"),
        schemas.typed(df, "attrNumerator", T.DoubleType),
        schemas.integral(df, "attrDenominator"),
        schemas.typed(df, "examNumerator", T.DoubleType),
        schemas.integral(df, "examDenominator"),
        schemas.typed(df, "clicked", T.BooleanType),
    ]
    return df.select(*cols)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Reads a saved model and checks its schema (SchemaMismatch when it does not fit)."""
    return conform_model(load_version(spark, path))


def save_model(model: DataFrame, path: str) -> None:
    """Writes the model as the new version of the target, which `load_model` reads from then on.

    Saving over the path that the model was loaded from is safe, and a save that fails
    midway leaves the former model in place.
    """
    save_version(conform_model(model), path)
