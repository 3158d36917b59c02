"""Helpers shared by the corpus operators: Arrow batches, stored intermediate tables, column names, hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.config import work_dir


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that what a task makes of them stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; a null is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back: it is computed once and outlives lost executors."""
    path = work_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_names(df: DataFrame) -> DataFrame:
    """The table with its columns named by position, since ``mapInArrow`` can't read names with dots."""
    return df.toDF(*[f"column{i}" for i in range(len(df.columns))])


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores in front until no column of the table has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)
