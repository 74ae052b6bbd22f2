"""Click probability of a candidate: attractiveness times examination, four decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(x: Column) -> Column:
    """Round to the nearest multiple of 0.0001 of the exact binary value, ties to even.

    ``format_number`` rounds half-even on the exact value of the double, except for
    the double nearest 0.00005, which lies just above the midpoint and must go up.
    """
    text = F.regexp_replace(F.format_number(x, 4), ",", "")
    return F.when(x == F.lit(5e-05), F.lit(0.0001)).otherwise(text.cast("double"))


def click_probability(
    attr_num: Column, attr_den: Column, exam_num: Column, exam_den: Column
) -> Column:
    """0.0 when a statistic is missing or a numerator is zero, else rounded alpha*gamma."""
    missing = (
        attr_num.isNull()
        | attr_den.isNull()
        | exam_num.isNull()
        | exam_den.isNull()
        | (attr_num == 0)
        | (exam_num == 0)
    )
    product = F.try_divide(attr_num, attr_den.cast("double")) * F.try_divide(
        exam_num, exam_den.cast("double")
    )
    return F.when(missing, F.lit(0.0)).otherwise(F.coalesce(round4(product), F.lit(0.0)))
