"""Keyed upserts from micro-batches as a log of batches.

Each micro-batch writes its newest row per key to a folder of its own and touches nothing else,
so its work follows its own size.  Readers take the row with the greatest version per key.  A
batch that is replayed after a failure replaces its own folder with the same rows; a stop at any
point of a write loses only rows that the replay brings back.  ``compact`` writes the current
rows to a new folder when the log has grown long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.operators.documents import latest_version
from reviewlens.sources.tables import is_directory, path_exists

BATCH = "batch_id"


def stream_source(spark: SparkSession, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table path (a folder, or one file inside a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, table):
        return reader.parquet(table)
    # A single file: watch its folder, restricted to that file name.
    folder, name = table.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


class BatchLog:
    """A table kept as batches under ``target``: per ``key`` the row with the greatest ``version`` counts."""

    def __init__(self, target: str, key: str, version: str, schema: T.StructType):
        self.target = target.rstrip("/")
        self.key = key
        self.version = version
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_version(batch.select(*self.schema.names), self.key, self.version)
        newest.write.mode("overwrite").parquet(f"{self.target}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.target):
            return spark.createDataFrame([], self.schema)
        log = spark.read.schema(self.schema).option("basePath", self.target).parquet(self.target)
        return latest_version(log.select(*self.schema.names), self.key, self.version)

    def compact(self, spark: SparkSession, target: str) -> "BatchLog":
        """The current rows as the first batch of a new log at ``target``."""
        log = BatchLog(target, self.key, self.version, self.schema)
        self.read(spark).write.parquet(f"{log.target}/{BATCH}=-1")
        return log
