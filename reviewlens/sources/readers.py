"""Generic readers: JSON-lines documents and named tables in any Spark format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    mode: str = "FAILFAST",
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """One document per line.

    ``mode="FAILFAST"`` aborts the load on a malformed line, as a strict loader does;
    ``"PERMISSIVE"`` keeps going and puts the raw text of bad lines into ``corrupt_column``
    (added to the schema when one is given).  Without a schema the reader infers one,
    which costs an extra pass; production loads should pass the declared schema.
    """
    reader = spark.read.option("mode", mode)
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        if schema is not None and corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a stored collection; per-read options override the session's defaults."""
    return spark.read.format(fmt).options(**options).load(path)
