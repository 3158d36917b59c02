"""Model jobs: train explicit and implicit ALS, evaluate on training and held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import model as als
from reviewlens.plans import common


def _store(spark: SparkSession, job: str, out_dir: str | None, fitted, settings) -> str:
    path = common.output_dir(spark, job, out_dir) + "/model"
    als.save_model(fitted, path, settings)
    return path


def train_explicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(side, id, features) of an explicit ALS model on R; factors and settings are stored."""
    common.start(spark)
    out = common.output_dir(spark, "train_explicit", out_dir)
    fitted = als.train_explicit(common.written(common.ratings(spark, data_dir), f"{out}/ratings"))
    path = _store(spark, "train_explicit", out, fitted, als.EXPLICIT)
    return als.factor_rows(als.load_model(path))


def train_implicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(side, id, features) of an implicit-feedback ALS model on R; factors and settings are stored."""
    common.start(spark)
    out = common.output_dir(spark, "train_implicit", out_dir)
    fitted = als.train_implicit(common.written(common.ratings(spark, data_dir), f"{out}/ratings"))
    path = _store(spark, "train_implicit", out, fitted, als.IMPLICIT)
    return als.factor_rows(als.load_model(path))


def _predictions(fitted, ratings: DataFrame) -> DataFrame:
    return fitted.transform(ratings).select("user", "item", "rating", F.col("prediction").cast("double").alias("score"))


def train_and_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row (n, mse, reload_equal): training error of explicit ALS and a save/load check."""
    common.start(spark)
    out = common.output_dir(spark, "train_and_evaluate", out_dir)
    common.ratings(spark, data_dir).write.mode("overwrite").parquet(f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    fitted = als.train_explicit(ratings)
    path = _store(spark, "train_and_evaluate", out, fitted, als.EXPLICIT)
    reloaded = als.load_model(path)
    before = _predictions(fitted, ratings)
    after = _predictions(reloaded, ratings).select("user", "item", F.col("score").alias("_reloaded"))
    err = F.col("rating") - F.col("score")
    compared = before.join(after, ["user", "item"], "full")
    same = F.coalesce(F.col("score") == F.col("_reloaded"), F.lit(False))
    return compared.agg(
        F.count(F.col("score")).alias("n"),
        F.avg(err * err).alias("mse"),
        F.bool_and(same).alias("reload_equal"),
    )


def _fold(folds: int) -> Column:
    """A fold of each rating, from 0, that needs no random seed."""
    return F.pmod(F.col("user").cast("bigint") * 31 + F.col("item"), F.lit(folds))


def select_regularization(
    spark: SparkSession, data_dir: str, candidates: Sequence[float] = (0.01, 0.1, 0.3), folds: int = 5, out_dir: str | None = None
) -> DataFrame:
    """(regularization, n_scored, rmse, chosen): cross-validated error of explicit ALS for each regularization.

    The model with the lowest error (of equal ones, the largest regularization) is trained on all of R and
    saved.  Pairs whose user or item the other folds lack are not scored.
    """
    common.start(spark)
    out = common.output_dir(spark, "select_regularization", out_dir)
    ratings = common.written(common.ratings(spark, data_dir).withColumn("fold", _fold(folds)), f"{out}/ratings")
    squared = (F.col("rating") - F.col("score")) ** 2
    found = []
    for reg in candidates:
        settings = replace(als.EXPLICIT, reg=reg)
        scored, error = 0, 0.0
        for fold in range(folds):
            fitted = als.train_explicit(ratings.filter(F.col("fold") != fold), settings)
            part = _predictions(fitted, ratings.filter(F.col("fold") == fold)).agg(F.count(F.lit(1)), F.sum(squared)).first()
            scored, error = scored + part[0], error + (part[1] or 0.0)
        found.append((float(reg), scored, (error / scored) ** 0.5 if scored else None))
    best = min(found, key=lambda row: (row[2] is None, row[2], -row[0]))[0]
    settings = replace(als.EXPLICIT, reg=best)
    _store(spark, "select_regularization", out, als.train_explicit(ratings, settings), settings)
    rows = [(*row, row[0] == best) for row in found]
    return spark.createDataFrame(rows, "regularization double, n_scored bigint, rmse double, chosen boolean")


def als_holdout_evaluation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """One row (n_train, n_test, rmse): explicit ALS error on held-out pairs.

    A pair is held out when (user * 31 + item) mod ``folds`` is 0, a deterministic split
    that needs no random seed; held-out pairs of unseen users or items are not scored.
    """
    common.start(spark)
    ratings = common.ratings(spark, data_dir)
    held = _fold(folds) == 0
    out = common.output_dir(spark, "als_holdout_evaluation", None)
    ratings.withColumn("_test", held).write.mode("overwrite").parquet(f"{out}/split")
    tagged = spark.read.parquet(f"{out}/split")
    train = tagged.filter(~F.col("_test")).drop("_test")
    test = tagged.filter(F.col("_test")).drop("_test")
    fitted = als.train_explicit(train)
    scored = _predictions(fitted, test)
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    err = F.col("rating") - F.col("score")
    summary = scored.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse"))
    row_train = n_train.first()["n_train"]
    return summary.select(F.lit(row_train).cast("bigint").alias("n_train"), "n_test", "rmse")
