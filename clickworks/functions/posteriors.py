"""Expectation step of the position-based click model.

For an impression with attractiveness alpha and examination gamma, a click means the
result was both attractive and examined. Without a click:

    P(attractive | no click) = (1 - gamma) * alpha / (1 - alpha * gamma)
    P(examined   | no click) = (1 - alpha) * gamma / (1 - alpha * gamma)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attractive_if_unclicked(alpha: Column, gamma: Column) -> Column:
    return (F.lit(1.0) - gamma) * alpha / (F.lit(1.0) - alpha * gamma)


def examined_if_unclicked(alpha: Column, gamma: Column) -> Column:
    return (F.lit(1.0) - alpha) * gamma / (F.lit(1.0) - alpha * gamma)


def attractiveness_posterior(clicked: Column, alpha: Column, gamma: Column) -> Column:
    return F.when(clicked, F.lit(1.0)).otherwise(attractive_if_unclicked(alpha, gamma))


def examination_posterior(clicked: Column, alpha: Column, gamma: Column) -> Column:
    return F.when(clicked, F.lit(1.0)).otherwise(examined_if_unclicked(alpha, gamma))


def attractive_if_unclicked_sql(alpha: str, gamma: str) -> str:
    """The same posterior as SQL text, for expressions built once per iteration."""
    return f"((1.0D - {gamma}) * {alpha} / (1.0D - {alpha} * {gamma}))"


def examined_if_unclicked_sql(alpha: str, gamma: str) -> str:
    return f"((1.0D - {alpha}) * {gamma} / (1.0D - {alpha} * {gamma}))"
