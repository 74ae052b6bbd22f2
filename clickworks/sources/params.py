"""Publishing and reading the parameter tables that serving reads.

Three stores share one interface. ``JdbcParamStore`` writes to a database with
truncate-and-reload, keeping each table's definition. ``FileParamStore`` keeps each
table as a Parquet folder replaced on publish. ``BucketedParamStore`` also divides
attractiveness into buckets, so that jobs join it without shuffling it. Both tables are computed and written
to the checkpoint folder before either is published, so a publish never mixes two
computations; the gap between the two loads remains (a reader may briefly see new
attractiveness with old examination).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworks.runtime import Intermediates
from clickworks.sources.versions import load_buckets, load_version, save_buckets, save_version


def attractiveness_table(attr: DataFrame) -> DataFrame:
    return attr.select(
        F.col("query").cast("bigint"),
        F.col("resultId").cast("bigint"),
        F.col("attrNumerator").cast("double"),
        F.col("attrDenominator").cast("bigint"),
    )


def examination_table(exam: DataFrame) -> DataFrame:
    """Examination as published: rank as a 32-bit integer."""
    return exam.select(
        F.col("rank").cast("int"),
        F.col("examNumerator").cast("double"),
        F.col("examDenominator").cast("bigint"),
    )


def widen_examination(exam: DataFrame) -> DataFrame:
    return exam.select(F.col("rank").cast("bigint"), "examNumerator", "examDenominator")


def _computed(attr: DataFrame, exam: DataFrame, tables: Intermediates) -> tuple[DataFrame, DataFrame]:
    """Both tables as published, computed once."""
    read = attr.sparkSession.read
    return (
        read.parquet(tables.write(attractiveness_table(attr), "attractiveness")),
        read.parquet(tables.write(examination_table(exam), "examination")),
    )


@dataclass
class JdbcParamStore:
    url: str
    attr_table: str = "pbm.attractiveness"
    exam_table: str = "pbm.examination"
    properties: dict = field(default_factory=dict)
    read_partitions: int = 0

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").option("truncate", "true").jdbc(self.url, table, properties=self.properties)

    def publish(self, attr: DataFrame, exam: DataFrame) -> None:
        with Intermediates(attr.sparkSession) as tables:
            a, e = _computed(attr, exam, tables)
            self._write(a, self.attr_table)
            self._write(e, self.exam_table)

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        reader = spark.read
        if self.read_partitions > 1:
            bounds = reader.jdbc(self.url, f"(SELECT MIN(query) lo, MAX(query) hi FROM {self.attr_table}) b", properties=self.properties).first()
            attr = reader.jdbc(
                self.url,
                self.attr_table,
                column="query",
                lowerBound=int(bounds["lo"] or 0),
                upperBound=int(bounds["hi"] or 0) + 1,
                numPartitions=self.read_partitions,
                properties=self.properties,
            )
        else:
            attr = reader.jdbc(self.url, self.attr_table, properties=self.properties)
        exam = reader.jdbc(self.url, self.exam_table, properties=self.properties)
        return attr, widen_examination(exam)


@dataclass
class FileParamStore:
    attr_path: str
    exam_path: str

    def publish(self, attr: DataFrame, exam: DataFrame) -> None:
        with Intermediates(attr.sparkSession) as tables:
            a, e = _computed(attr, exam, tables)
            a.write.mode("overwrite").parquet(self.attr_path)
            e.write.mode("overwrite").parquet(self.exam_path)

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        attr = spark.read.parquet(self.attr_path)
        exam = spark.read.parquet(self.exam_path)
        return attr, widen_examination(exam)


@dataclass
class BucketedParamStore:
    """Attractiveness in buckets by query and result, for jobs that join it again and again.

    A join on both columns then shuffles only the other side. Each publish adds a version, so
    readers never see half a table. Choose `buckets` so that one bucket fits a task.
    """

    path: str
    buckets: int = 200

    def publish(self, attr: DataFrame, exam: DataFrame) -> None:
        with Intermediates(attr.sparkSession) as tables:
            a, e = _computed(attr, exam, tables)
            save_buckets(a, f"{self.path}/attractiveness", self.buckets, "query", "resultId")
            save_version(e, f"{self.path}/examination")

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        attr = load_buckets(spark, f"{self.path}/attractiveness")
        return attr, widen_examination(load_version(spark, f"{self.path}/examination"))
