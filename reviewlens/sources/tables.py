"""Reading named tables and writing them safely (load-if-empty, staged overwrite, idempotent append)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table that several steps read, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True for an existing folder on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record that a step finished)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def rename_parts(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Give the part files of a table just written another ending."""
    fs, folder = _fs(spark, path)
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(old):
            fs.rename(status.getPath(), folder.suffix(f"/{name.removesuffix(old)}{new}"))


def has_rows(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> bool:
    """True when the table at ``path`` exists and holds at least one row.

    With a ``schema``, a folder without part files reads as an empty table.

    An existing empty table counts as empty: existence alone says nothing about rows.
    """
    if not path_exists(spark, path):
        return False
    reader = spark.read.format(fmt)
    return not (reader.schema(schema) if schema else reader).load(path).isEmpty()


def load_if_empty(df: DataFrame, path: str, fmt: str = "parquet") -> tuple[bool, int]:
    """Write ``df`` to ``path`` only when the target is absent or has no rows.

    Returns (loaded, row count afterwards).  A single writer is assumed: two concurrent
    loaders could both see an empty table.
    """
    spark = df.sparkSession
    loaded = False
    if not has_rows(spark, path, fmt, df.schema):
        df.write.mode("overwrite").format(fmt).save(path)
        loaded = True
    count = spark.read.format(fmt).schema(df.schema).load(path).count()
    return loaded, count


def overwrite_safely(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df``, even when ``df`` reads from that same table.

    The new rows are written completely to a staging folder next to the target; only
    then is the old folder moved aside and the staged one renamed into place, and the
    moved-aside copy (made by this call) removed.  Until the rename the old table stays
    intact.  The swap is two renames, atomic on HDFS-like stores but not on object
    stores, and assumes a single writer.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{tag}"
    df.write.mode("errorifexists").format(fmt).save(staging)
    fs, target = _fs(spark, path)
    _, staged = _fs(spark, staging)
    if fs.exists(target):
        _, aside = _fs(spark, f"{path.rstrip('/')}.replaced-{tag}")
        if not fs.rename(target, aside):
            raise RuntimeError(f"could not move {path} aside")
        if not fs.rename(staged, target):
            fs.rename(aside, target)
            raise RuntimeError(f"could not move the new table into {path}")
        fs.delete(aside, True)
    elif not fs.rename(staged, target):
        raise RuntimeError(f"could not move the new table into {path}")
    return spark.read.format(fmt).load(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Plain append: running it twice stores the rows twice (see ``overwrite_partitions`` for reruns)."""
    df.write.mode("append").format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay.  Rerunning is idempotent."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )
