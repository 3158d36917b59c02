"""Training invariants: ids, finite factors, error below variance, repeatability, save and load."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import model as als
from reviewlens.operators import recommend, scoring
from reviewlens.plans import common, training
from reviewlens.plans.training import als_holdout_evaluation, train_and_evaluate, train_explicit, train_implicit


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings from a planted rank-2 matrix, observed on a random half of the cells."""
    rng = random.Random(11)
    users = {u: [rng.uniform(0.5, 1.5), rng.uniform(0.5, 1.5)] for u in range(1, 41)}
    items = {i: [rng.uniform(0.5, 1.5), rng.uniform(0.5, 1.5)] for i in range(1, 31)}
    data = [
        (u, i, float(np.dot(users[u], items[i])))
        for u in users for i in items if rng.random() < 0.5
    ]
    return spark.createDataFrame(data, "user int, item int, rating double")


def test_explicit_recovers_planted_matrix(planted):
    fitted = als.train_explicit(planted)
    users, items = als.user_factors(fitted), als.item_factors(fitted)
    err = scoring.mse(scoring.score_pairs(users, items, planted)).first()["mse"]
    variance = planted.agg(F.var_pop("rating")).first()[0]
    assert err < variance / 10
    factors = als.factor_rows(fitted).collect()
    assert {r["id"] for r in factors if r["side"] == "user"} == {r["user"] for r in planted.select("user").distinct().collect()}
    assert all(len(r["features"]) == 10 and all(math.isfinite(x) for x in r["features"]) for r in factors)


def test_equal_settings_give_equal_factors(planted):
    a = sorted(tuple(r) for r in als.factor_rows(als.train_implicit(planted)).collect())
    b = sorted(tuple(r) for r in als.factor_rows(als.train_implicit(planted.repartition(3))).collect())
    assert a == b


def test_implicit_ranks_rated_items_higher(spark, sf001):
    ratings = common.ratings(spark, sf001)
    fitted = als.train_implicit(ratings)
    users, items = als.user_factors(fitted), als.item_factors(fitted)
    rated = scoring.score_pairs(users, items, ratings).groupBy("user").agg(F.avg("score").alias("rated"))
    unseen = scoring.score_pairs(users, items, recommend.candidates_unseen(ratings)).groupBy("user").agg(
        F.avg("score").alias("unseen")
    )
    diff = rated.join(unseen, "user").agg(F.avg(F.col("rated") - F.col("unseen"))).first()[0]
    assert diff > 0


def test_save_and_load_round_trip(spark, sf001, tmp_dir):
    row = train_and_evaluate(spark, sf001, out_dir=tmp_dir).first()
    ratings = common.ratings(spark, sf001)
    variance = ratings.agg(F.var_pop("rating")).first()[0]
    assert row["reload_equal"] is True
    assert row["n"] == ratings.count()
    assert row["mse"] < variance


def test_holdout_error_is_bounded(spark, sf001):
    row = als_holdout_evaluation(spark, sf001).first()
    ratings = common.ratings(spark, sf001).collect()
    train = [r for r in ratings if (r["user"] * 31 + r["item"]) % 5]
    users, items = {r["user"] for r in train}, {r["item"] for r in train}
    scored = [r["rating"] for r in ratings if (r["user"] * 31 + r["item"]) % 5 == 0 and r["user"] in users and r["item"] in items]
    assert (row["n_train"], row["n_test"]) == (len(train), len(scored))
    assert row["rmse"] < math.sqrt(sum(x * x for x in scored) / len(scored)), "better than predicting 0 everywhere"


def test_empty_ratings_raise(spark):
    empty = spark.createDataFrame([], "user int, item int, rating double")
    with pytest.raises(Exception):
        als.train_explicit(empty)


def test_blocked_top_k_agrees_with_spark_recommender(spark, sf001):
    from reviewlens.operators import blocks

    ratings = common.ratings(spark, sf001)
    fitted = als.train_implicit(ratings)
    users, items = als.user_factors(fitted), als.item_factors(fitted)
    ours = {}
    for r in blocks.top_k_by_dot(users, items, 10).collect():
        ours.setdefault(r["user"], {})[r["item"]] = r["score"]
    theirs = {
        r["user"]: {e["item"]: e["rating"] for e in r["recommendations"]}
        for r in fitted.recommendForAllUsers(10).collect()
    }
    assert set(ours) == set(theirs)
    for user, mine in ours.items():
        other = theirs[user]
        cut = min(mine.values())
        for item in set(mine) ^ set(other):
            # Only near-ties at the cut may differ (single against double precision dot products).
            score = mine.get(item, other.get(item))
            assert abs(score - cut) < 1e-4


def test_block_counts_do_not_follow_the_cluster():
    assert (als.IMPLICIT.user_blocks, als.IMPLICIT.item_blocks) == (10, 10)


def test_stored_models_are_the_operators_models(spark, sf001):
    ratings = common.ratings(spark, sf001)
    for job, train in ((train_explicit, als.train_explicit), (train_implicit, als.train_implicit)):
        assert job(spark, sf001).count() == als.factor_rows(train(ratings)).count()


def test_regularization_with_the_lowest_error_is_chosen(spark, sf001, tmp_dir):
    rows = training.select_regularization(spark, sf001, candidates=(0.01, 0.3), out_dir=tmp_dir).collect()
    (ratings,) = common.ratings(spark, sf001).selectExpr("sqrt(avg(rating * rating)) AS size").collect()
    assert [r["regularization"] for r in rows] == [0.01, 0.3] and all(r["rmse"] < ratings["size"] for r in rows)
    (best,) = [r for r in rows if r["chosen"]]
    assert best["rmse"] == min(r["rmse"] for r in rows)
    settings = spark.read.text(f"{tmp_dir}/model_settings").first()[0]
    assert json.loads(settings)["reg"] == best["regularization"] and als.load_model(f"{tmp_dir}/model").rank == 10
    held_out = training.als_holdout_evaluation(spark, sf001).first()
    assert held_out["n_test"] < rows[0]["n_scored"]
