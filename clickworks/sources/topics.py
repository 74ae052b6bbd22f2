"""Message topics for streams: Kafka when a broker is configured, files otherwise.

A file topic is a folder of Parquet files with the topic's columns (for example
``msg_offset, broker_ts, value``). Streams read it in arrival order from the first
file, which is the file-source counterpart of Kafka's earliest offset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class FileTopic:
    """A folder of topic files; `glob` limits the topic to matching file names.

    `fmt` is "parquet" (columns as in `schema`), "json" (JSON lines bound to `schema`)
    or "text" (one payload per line, read as a single ``value`` column).
    """

    path: str
    schema: T.StructType
    glob: str | None = None
    max_files_per_trigger: int | None = None
    fmt: str = "parquet"

    def _options(self, reader):
        if self.fmt != "text":
            reader = reader.schema(self.schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader.format(self.fmt)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = self._options(spark.readStream.option("latestFirst", "false"))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._options(spark.read).load(self.path)


@dataclass
class KafkaTopic:
    """A Kafka topic read from its earliest offset; needs the Spark Kafka connector."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
        )
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load().selectExpr(
            "offset AS msg_offset", "timestamp AS broker_ts", "CAST(key AS BINARY) AS key", "CAST(value AS STRING) AS value"
        )

    def write_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic, **self.options}


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def file_topic_for_table(spark: SparkSession, path: str, schema: T.StructType) -> FileTopic:
    """A topic over a Parquet table, whether a folder of files or a single file."""
    clean = path.rstrip("/")
    if is_directory(spark, clean) or "/" not in clean:
        return FileTopic(clean, schema)
    folder, name = clean.rsplit("/", 1)
    return FileTopic(folder, schema, glob=name)
