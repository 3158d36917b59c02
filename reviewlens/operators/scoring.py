"""Scoring rated pairs with factor tables, and error figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.documents import require_columns


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, in double precision, JVM-side."""
    return F.aggregate(
        F.zip_with(a.cast("array<double>"), b.cast("array<double>"), lambda x, y: x * y),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def score_pairs(users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score (user, item) pairs by factor dot product; pairs lacking either factor are dropped.

    ``users``: (user, features); ``items``: (item, features); ``pairs``: (user, item, ...).
    Inner joins on the factor tables, which are one row per id.
    """
    require_columns(pairs, "user", "item")
    u = users.select("user", F.col("features").alias("_uf"))
    i = items.select("item", F.col("features").alias("_if"))
    joined = pairs.join(u, "user").join(i, "item")
    return joined.withColumn("score", dot(F.col("_uf"), F.col("_if"))).drop("_uf", "_if")


def join_predictions(ratings: DataFrame, scores: DataFrame) -> DataFrame:
    """Actual rating beside predicted score on (user, item); err = rating - score."""
    joined = ratings.select("user", "item", "rating").join(scores.select("user", "item", "score"), ["user", "item"])
    return joined.withColumn("err", F.col("rating") - F.col("score"))


def mse(pairs: DataFrame) -> DataFrame:
    """One row (n, mse) over joined (rating, score) pairs."""
    err = F.col("rating") - F.col("score")
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))


def mse_by_user(pairs: DataFrame) -> DataFrame:
    """Per user (user, n, mse); partial aggregation keeps heavy users cheap."""
    err = F.col("rating") - F.col("score")
    return pairs.groupBy("user").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
