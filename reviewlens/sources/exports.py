"""Exports: bounded JSON array files and CSV files with headers (optionally sorted)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import rename_parts

# CSV dialect used for every export and read-back: double quotes, a doubled quote inside
# quotes, no trimming of edge spaces, null as an empty field.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


# JSON text keeps timestamps to the microsecond (Spark's default format stops at milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_json_arrays(df: DataFrame, path: str, dense_id: str, max_per_file: int = 10000) -> None:
    """Write ``df`` as text files, each one JSON array of at most ``max_per_file`` objects.

    Rows are sharded by ``(dense_id - 1) / max_per_file`` of a dense 1..N id, so every
    array is bounded exactly and no group grows with the table.  Nulls are omitted.
    """
    shard = F.floor((F.col(dense_id) - F.lit(1)) / F.lit(max_per_file)).cast("bigint")
    obj = F.struct(*[F.col(c) for c in df.columns])
    arrays = df.groupBy(shard.alias("shard")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(dense_id).alias("_k"), obj.alias("_o")))).alias("_items")
    ).select("shard", F.to_json(F.transform(F.col("_items"), lambda e: e["_o"]), JSON_OPTIONS).alias("value"))
    arrays.write.mode("overwrite").partitionBy("shard").text(path)


def read_json_arrays(spark, path: str, schema) -> DataFrame:
    """Read back files written by ``export_json_arrays`` (one JSON array per file)."""
    text = spark.read.text(path)
    parsed = F.from_json(F.col("value"), f"array<{schema.simpleString()}>", JSON_OPTIONS)
    return text.select(F.explode(parsed).alias("o")).select("o.*")


def csv_field(value: Column) -> Column:
    """A value as a CSV field: quoted if it is empty, holds a comma, a quote or a line break,
    or begins or ends with white space.  A null is an empty field."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]|\A\s|\s\z|\A\z'), quoted).otherwise(F.coalesce(text, F.lit("")))


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line in every file; an empty table gives one file with the header alone.

    The lines are made here because Spark's CSV writer leaves edge spaces unquoted.  The header goes in
    front of the first row that a task writes, and a task writes one file, whatever the session's limit
    of records per file is.
    """
    header = ",".join(df.columns)
    first_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns])
    lines = df.select(F.concat(F.when(first_in_task, F.lit(header + "\n")).otherwise(""), line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    rename_parts(df.sparkSession, path, ".txt", ".csv")


def export_csv_sorted(df: DataFrame, path: str, by: Sequence[str], columns: Sequence[str] | None = None) -> None:
    """CSV sorted ascending by ``by`` across all files in file-name order (a range-partitioned sort)."""
    ordered = df.orderBy(*[F.col(c).asc() for c in by])
    out = ordered.select(*columns) if columns else ordered
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path)


def read_csv(spark, path: str, schema: str, header: bool = True) -> DataFrame:
    """Read CSV written by the exports: an unquoted empty field is null, a quoted one ("") is ''.

    The reader's nullValue is set to a control character that never occurs in the data,
    so that only truly empty fields become null.  Quoted values may span lines, so each
    part file is read whole (the writer keeps part files bounded).
    """
    options = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}
    return spark.read.options(**options).option("header", str(header).lower()).schema(schema).csv(path)
