"""Matrix factorisation with Spark's ALS, and factor tables as plain DataFrames.

Every ALS setting is passed explicitly: the library defaults of ``pyspark.ml`` differ
from the classic three-argument training calls (regularisation 0.01, alpha 1.0).
Block counts follow the number of ratings and never the cluster's size, because factors depend on
them even with a fixed seed.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_root
from reviewlens.operators.documents import require_columns


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 10
    iterations: int = 10
    reg: float = 0.01
    alpha: float = 1.0
    implicit: bool = False
    seed: int = 42
    user_blocks: int = 10  # at least
    item_blocks: int = 10  # at least
    ratings_per_block: int = 2_000_000
    checkpoint_interval: int = 10

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


EXPLICIT = AlsSettings()
IMPLICIT = AlsSettings(implicit=True)


def block_counts(n_ratings: int, settings: AlsSettings) -> tuple[int, int]:
    """User and item blocks for a number of ratings; a task trains one block at a time."""
    needed = math.ceil(n_ratings / settings.ratings_per_block)
    return max(settings.user_blocks, needed), max(settings.item_blocks, needed)


def train(ratings: DataFrame, settings: AlsSettings) -> ALSModel:
    """Fit ALS on (user INT, item INT, rating DOUBLE).  Empty input raises an error.

    The ratings are counted first, so pass a stored table.
    """
    require_columns(ratings, "user", "item", "rating")
    user_blocks, item_blocks = block_counts(ratings.count(), settings)
    checkpoint_root(ratings.sparkSession)  # long lineages are cut in the shared folder
    als = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.reg,
        alpha=settings.alpha,
        implicitPrefs=settings.implicit,
        seed=settings.seed,
        numUserBlocks=user_blocks,
        numItemBlocks=item_blocks,
        checkpointInterval=settings.checkpoint_interval,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=False,
    )
    return als.fit(ratings.select("user", "item", "rating"))


def train_explicit(ratings: DataFrame, settings: AlsSettings = EXPLICIT) -> ALSModel:
    """Factors whose dot product approximates the rating."""
    return train(ratings, settings)


def train_implicit(ratings: DataFrame, settings: AlsSettings = IMPLICIT) -> ALSModel:
    """Factors approximating a 0/1 preference, with the rating as confidence."""
    return train(ratings, settings)


def factor_rows(model: ALSModel) -> DataFrame:
    """Both factor tables as one DataFrame (side, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("int").alias("user"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("int").alias("item"), "features")


def save_model(model: ALSModel, path: str, settings: AlsSettings | None = None) -> None:
    """Store factors and metadata; the settings go beside them as JSON text."""
    model.write().overwrite().save(path)
    if settings is not None:
        spark = model.userFactors.sparkSession
        spark.createDataFrame([(settings.to_json(),)], "settings string").coalesce(1).write.mode(
            "overwrite"
        ).text(path.rstrip("/") + "_settings")


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)
