"""Where jobs keep intermediate data, and how they cut lineage.

Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Only when no
folder is configured and Spark runs in local mode does a job create one for itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickworks-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    Later plans start from the written files, so a lost executor recomputes nothing
    before this point and the plan does not grow with iterations. Unlike an eager
    ``checkpoint()``, which runs one job to count and another that recomputes the
    plan to write it, this computes the plan once.
    """
    return df.sparkSession.read.parquet(write_table(df, "table"))


def write_table(df: DataFrame, name: str) -> str:
    """Writes `df` as a Parquet table at a fresh path in the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    _write(df, path)
    return path


def _write(df: DataFrame, path: str) -> None:
    """Writes `df`, then has Spark delete the shuffle files of this write, which no later step reads."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)


class Intermediates:
    """Tables that a job writes for its own use, each deleted after its last one.

    Used as a context: ``drop`` deletes a table once no later step reads it, and leaving the
    context deletes the rest. Results that outlive the job are written with `write_table`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def write(self, df: DataFrame, name: str) -> str:
        """Writes `df` to a fresh path in the shared checkpoint folder; a failed write is deleted with the rest."""
        path = scratch_path(self._spark, name)
        self._paths.append(path)
        _write(df, path)
        return path

    def table(self, df: DataFrame) -> DataFrame:
        """`df` written like `write` does and read back."""
        return self._spark.read.parquet(self.write(df, "table"))

    def drop(self, path: str) -> None:
        self._paths.remove(path)
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> Intermediates:
        return self

    def __exit__(self, *_: object) -> None:
        for path in list(self._paths):
            self.drop(path)
