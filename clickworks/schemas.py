"""Schemas shared by files, streams and tables.

Column names are what files, topics and the serving database store, so they are
kept as stored (camelCase for model statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT = T.StructType(
    [
        T.StructField("resultId", T.LongType()),
        T.StructField("clicked", T.BooleanType()),
    ]
)
RESULTS = T.ArrayType(RESULT)

SESSION = T.StructType(
    [
        T.StructField("query", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("results", RESULTS),
    ]
)

IMPRESSION_COLUMNS = ["query", "rank", "resultId", "clicked"]

MODEL = T.StructType(
    [
        T.StructField("recordId", T.StringType()),
        T.StructField("query", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("resultId", T.LongType()),
        T.StructField("attrNumerator", T.DoubleType()),
        T.StructField("attrDenominator", T.LongType()),
        T.StructField("examNumerator", T.DoubleType()),
        T.StructField("examDenominator", T.LongType()),
        T.StructField("clicked", T.BooleanType()),
    ]
)
MODEL_COLUMNS = [f.name for f in MODEL.fields]

ATTRACTIVENESS = T.StructType(
    [
        T.StructField("query", T.LongType()),
        T.StructField("resultId", T.LongType()),
        T.StructField("attrNumerator", T.DoubleType()),
        T.StructField("attrDenominator", T.LongType()),
    ]
)

EXAMINATION = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("examNumerator", T.DoubleType()),
        T.StructField("examDenominator", T.LongType()),
    ]
)

RANKED_CLICK = T.StructType(
    [T.StructField("rank", T.LongType()), T.StructField("clicked", T.BooleanType())]
)
RANK_COUNT = T.StructType(
    [T.StructField("rank", T.LongType()), T.StructField("count", T.LongType())]
)

CLICK_CLAUSE = T.StructType(
    [
        T.StructField("probability", T.DoubleType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("count", T.IntegerType()),
    ]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """Raised when a table does not fit the schema a job needs."""


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise SchemaMismatch(f"missing column '{name}'")


def _require(ok: bool, what: str, found: T.DataType) -> None:
    if not ok:
        raise SchemaMismatch(f"column '{what}' has incompatible type {found.simpleString()}")


def integral(df: DataFrame, name: str) -> F.Column:
    """The column `name` widened to bigint, or an error when it is not an integer type."""
    f = _field(df, name)
    _require(isinstance(f.dataType, _INTEGRAL), name, f.dataType)
    return F.col(name).cast("bigint").alias(name)


def typed(df: DataFrame, name: str, kind: type) -> F.Column:
    f = _field(df, name)
    _require(isinstance(f.dataType, kind), name, f.dataType)
    return F.col(name)


def results_column(df: DataFrame, name: str = "results") -> F.Column:
    """`results` as array<struct<resultId bigint, clicked boolean>>, checked and rebuilt."""
    f = _field(df, name)
    dt = f.dataType
    _require(isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType), name, dt)
    inner = {x.name: x.dataType for x in dt.elementType.fields}
    if "resultId" not in inner:
        raise SchemaMismatch(f"missing field '{name}.resultId'")
    if "clicked" not in inner:
        raise SchemaMismatch(f"missing field '{name}.clicked'")
    _require(isinstance(inner["resultId"], _INTEGRAL), f"{name}.resultId", inner["resultId"])
    _require(isinstance(inner["clicked"], T.BooleanType), f"{name}.clicked", inner["clicked"])
    if dt.elementType == RESULT:
        return F.col(name)
    return F.transform(
        F.col(name),
        lambda x: F.when(x.isNull(), F.lit(None).cast(RESULT)).otherwise(
            F.struct(x["resultId"].cast("bigint").alias("resultId"), x["clicked"].alias("clicked"))
        ),
    ).alias(name)
