"""Factors for users that a trained implicit model has not seen, from the model's item factors.

This is the user step of the training: the least-squares solution for a user's own ratings while
all item factors stay as they are.  Users don't affect each other, and a user of the training gets
the trained factors again, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.operators.model import AlsSettings


def products(features: Column, rank: int, weight: Column) -> list[Column]:
    """Sums of the weighted products of each two factors, the lower triangle row by row."""
    return [F.sum(weight * features[i] * features[j]).alias(f"p{i}_{j}") for i in range(rank) for j in range(i + 1)]


def fold_in_users(ratings: DataFrame, items: DataFrame, settings: AlsSettings) -> DataFrame:
    """(user, features) for every user of ``ratings`` (user, item, rating) with an item in ``items`` (item, features).

    Items that the model lacks are ignored.  A user's sums are partial aggregates of fixed size, so one
    with very many ratings is no burden for a single task.
    """
    if not settings.implicit:
        raise ValueError("the model must be trained on implicit preferences")
    spark = ratings.sparkSession
    ship_package(spark)
    rank = settings.rank
    factors = items.select("item", F.col("features").cast("array<double>").alias("features"))
    everywhere = factors.agg(*products(F.col("features"), rank, F.lit(1.0))).first()
    lower = np.tril_indices(rank)

    def square(rows: np.ndarray) -> np.ndarray:
        """Whole symmetric matrices from their lower triangles."""
        found = np.zeros((len(rows), rank, rank))
        found[:, lower[0], lower[1]] = found[:, lower[1], lower[0]] = rows
        return found

    # A confidence of 1 belongs to every item; ratings add to it.
    shared = square(np.array([[x or 0.0 for x in everywhere]]))
    more = settings.alpha * F.abs("rating")
    liked = F.when(F.col("rating") > 0, more + 1).otherwise(0.0)
    sums = (
        ratings.join(factors, "item")
        .groupBy("user")
        .agg(
            F.sum(F.when(F.col("rating") > 0, 1.0).otherwise(0.0)).alias("n"),
            *[F.sum(liked * F.col("features")[i]).alias(f"b{i}") for i in range(rank)],
            *products(F.col("features"), rank, more),
        )
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
                right, left = np.stack(columns[:rank], 1), square(np.stack(columns[rank:], 1)) + shared
                left += (settings.reg * n)[:, None, None] * np.eye(rank)
                # A user who likes nothing has no regularisation, and the zero vector as solution.
                left[n == 0] = np.eye(rank)
                found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["user", "features"])

    return sums.mapInArrow(solve, f"user {ratings.schema['user'].dataType.simpleString()}, features array<double>")
