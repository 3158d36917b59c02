"""Fold-in of new users: trained users keep their factors, and users don't affect each other."""

import random
from datetime import datetime, timezone

import numpy as np
import pytest

from reviewlens.operators import model as als
from reviewlens.operators.fold_in import fold_in_users
from reviewlens.plans import recommend


@pytest.fixture(scope="module")
def ratings(spark):
    r = random.Random(8)
    rows = {(u, i): float(r.randrange(1, 6)) for u in range(60) for i in range(25) if r.random() < 0.3}
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], "user int, item int, rating double").cache()


def factors(df):
    return {row["user"]: np.array(row["features"]) for row in df.collect()}


def test_trained_users_keep_their_factors(ratings):
    fitted = als.train_implicit(ratings)
    trained, folded = factors(als.user_factors(fitted)), factors(fold_in_users(ratings, als.item_factors(fitted), als.IMPLICIT))
    assert trained.keys() == folded.keys()
    assert all(np.allclose(trained[u], folded[u], atol=1e-4) for u in trained)


def test_users_are_independent_and_unknown_items_ignored(spark, ratings):
    items = als.item_factors(als.train_implicit(ratings))
    rows = [(1, 3, 5.0), (1, 4, 2.0), (1, 999, 5.0), (2, 999, 4.0), (3, 5, 0.0)]
    schema = "user int, item int, rating double"
    found = factors(fold_in_users(spark.createDataFrame(rows, schema), items, als.IMPLICIT))
    alone = factors(fold_in_users(spark.createDataFrame(rows[:2], schema), items, als.IMPLICIT))
    assert found.keys() == {1, 3} and np.allclose(found[1], alone[1]) and not found[3].any()
    assert fold_in_users(spark.createDataFrame([], schema), items, als.IMPLICIT).collect() == []
    with pytest.raises(ValueError):
        fold_in_users(ratings, items, als.EXPLICIT)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_for_new_users(spark, data_root, folder, tmp_dir):
    cut = datetime(2018, 1, 1, tzinfo=timezone.utc)
    rows = recommend.fold_in_new_users(spark, f"{data_root}/{folder}", cut, out_dir=tmp_dir).collect()
    users = {row["user_id"]: row["user_int_id"] for row in spark.read.parquet(f"{tmp_dir}/user_ids").collect()}
    made = spark.read.parquet(f"{tmp_dir}/ratings")
    old = {row["user"] for row in made.where(made["date"] < cut).select("user").distinct().collect()}
    assert rows and not {users[row["user_id"]] for row in rows} & old
    lists = {}
    for row in rows:
        lists.setdefault(row["user_id"], []).append((row["rank"], -row["score"], row["business_id"]))
    for found in lists.values():
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, 11)) and [x[1:] for x in found] == sorted(x[1:] for x in found)


def test_more_ratings_give_more_blocks():
    assert als.block_counts(1_000, als.IMPLICIT) == (10, 10)
    assert als.block_counts(90_000_000, als.IMPLICIT) == (45, 45)
