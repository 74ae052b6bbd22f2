"""Keeping rows by a flag computed from expensive expressions.

A plain ``where`` on a computed flag is pushed below the projections that compute
it, so the optimizer evaluates those expressions twice (once to filter, once to
output). Packing each row into a zero-or-one element array and unnesting it keeps
the row selection after the projection, and every expression runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: str, negate: bool = False) -> DataFrame:
    """Rows of `df` whose boolean column `flag` is true (false with `negate`)."""
    packed = F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))

    def test(row):
        value = ~row[flag] if negate else row[flag]
        return F.coalesce(value, F.lit(False))

    return df.select(F.inline(F.filter(packed, test)))
