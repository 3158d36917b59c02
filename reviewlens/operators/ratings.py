"""Typed rating triples and label pairs from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.documents import require_columns


def to_ratings(df: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """(user INT, item INT, rating DOUBLE) from document fields; a missing or non-numeric value fails the job.

    Text ratings such as "4" or "4.0" are cast; the error message names the bad field.
    """
    require_columns(df, user, item, rating)

    def strict(c: str, to: str):
        value = F.col(c).try_cast(to)
        return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"bad {c}: "), F.coalesce(F.col(c).cast("string"), F.lit("null"))))).otherwise(value)

    return df.select(
        strict(user, "int").alias("user"), strict(item, "int").alias("item"), strict(rating, "double").alias("rating")
    )


def to_labels(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id INT, name STRING) label pairs from documents."""
    require_columns(df, id_col, name_col)
    return df.select(F.col(id_col).cast("int").alias("id"), F.col(name_col).alias("name"))
