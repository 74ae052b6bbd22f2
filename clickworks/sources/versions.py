"""Tables that are replaced as a whole, with the old rows readable until the new ones are complete.

Each save writes its own folder below the table's path and then appends one row to the list
in ``versions``; readers take the folder with the greatest number there. A save that fails
midway adds nothing to the list, so the former version stays current, and a plan that still
reads an older version finds its files. Older folders are kept; delete those you don't need.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LIST = "versions"


def _current(spark: SparkSession, path: str) -> Row | None:
    """Number, folder and note of the newest version, if there is any."""
    try:
        versions = spark.read.schema("number bigint, folder string, note string").parquet(f"{path.rstrip('/')}/{LIST}")
        return versions.orderBy(F.desc("number"), "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _append(spark: SparkSession, root: str, folder: str, note: str | None) -> None:
    """Makes the complete `folder` the newest version."""
    former = _current(spark, root)
    entry = {"number": F.lit(former["number"] + 1 if former else 1).cast("bigint"), "folder": F.lit(folder), "note": F.lit(note).cast("string")}
    spark.range(1).withColumns(entry).drop("id").coalesce(1).write.mode("append").parquet(f"{root}/{LIST}")


def save_version(df: DataFrame, path: str, note: str | None = None) -> None:
    """Writes `df` as the newest version of the table at `path`; `note` is kept with it."""
    root, folder = path.rstrip("/"), f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    _append(df.sparkSession, root, folder, note)


def save_buckets(df: DataFrame, path: str, buckets: int, *keys: str) -> None:
    """Like `save_version`, with the rows divided by a hash of `keys` into files that `load_buckets` tells Spark about."""
    spark, root, name = df.sparkSession, path.rstrip("/"), f"buckets_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    rows.option("path", f"{root}/{name}").saveAsTable(name)
    columns = ", ".join(f"`{column}` {kind}" for column, kind in df.dtypes)
    _append(spark, root, name, f"({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS")


def load_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by `save_buckets`; joins and groups on its keys need no shuffle.

    Spark knows buckets only from its catalog, so the version gets an entry there, if it has none.
    """
    current = _current(spark, path)
    if current is None:
        raise ValueError(f"no table in buckets at {path!r}")
    location = f"{path.rstrip('/')}/{current['folder']}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {current['folder']} {current['note']} LOCATION '{location}'")
    return spark.table(current["folder"])


def version_note(spark: SparkSession, path: str) -> str | None:
    """The note saved with the newest version."""
    current = _current(spark, path)
    return current and current["note"]


def load_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at `path`; a plain Parquet folder is read as it is."""
    current = _current(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/{current['folder']}" if current else path)
