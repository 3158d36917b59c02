"""A small hand-computed case: four users, four businesses, six reviews, fixed factors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import blocks, scoring
from reviewlens.operators.documents import delete_where, not_in


@pytest.fixture(scope="module")
def case(spark):
    users = spark.createDataFrame(
        [(1, "uc", "Cy", 201), (2, "ua", "Al", 200), (3, "ub", "Bo", None), (4, "ud", "Di", 0)],
        "seq int, user_id string, name string, fans int",
    )
    businesses = spark.createDataFrame(
        [(1, "b1", "Café Un", "Montreal", "QC", 1), (2, "b2", "Smith, DDS", "Montréal", "QC", 1),
         (3, "b3", "1234", "Montreal", "QC", None), (4, "b4", "Café Un", "Toronto", "ON", 0)],
        "seq int, business_id string, name string, city string, state string, is_open int",
    )
    base = dt.datetime(2015, 1, 1)
    reviews = spark.createDataFrame(
        [(seq, f"r{seq}", u, b, float(s), base + dt.timedelta(days=seq))
         for seq, u, b, s in [(1, "uc", "b1", 5), (2, "uc", "b1", 1), (3, "ua", "b1", 4),
                              (4, "ua", "b2", 3), (5, "ub", "b3", 2), (6, "ub", "b2", 4)]],
        "seq int, review_id string, user_id string, business_id string, stars double, date timestamp",
    )
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "user int, features array<double>")
    itf = spark.createDataFrame([(1, [4.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0, 1.0])], "item int, features array<double>")
    return users, businesses, reviews, uf, itf


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_filters(case):
    users, businesses, _, _, _ = case
    assert ids(businesses.filter(F.col("city") == "Montreal"), "business_id") == ["b1", "b3"]
    assert ids(users.filter(F.col("fans") > 200), "user_id") == ["uc"]
    assert ids(delete_where(businesses, F.col("is_open") == 0), "business_id") == ["b1", "b2", "b3"]
    assert ids(businesses.filter(not_in(F.col("is_open"), [0])), "business_id") == ["b1", "b2", "b3"]


def test_sample_semi_joins(case):
    users, businesses, reviews, _, _ = case
    chosen = businesses.filter(F.col("business_id").isin("b1", "b3")).select("business_id")
    sample = reviews.join(chosen, "business_id", "left_semi")
    assert ids(sample, "seq") == [1, 2, 3, 5]
    authors = users.join(sample.select("user_id"), "user_id", "left_semi")
    assert ids(authors, "user_id") == ["ua", "ub", "uc"]


def test_dense_grid(spark, case):
    users, businesses, reviews, _, _ = case
    first = reviews.groupBy("user_id", "business_id").agg(F.min_by("stars", "seq").alias("value"))
    grid = blocks.dense_grid(
        users.select(F.col("user_id").alias("user")), businesses.select(F.col("business_id").alias("item")),
        first.select(F.col("user_id").alias("user"), F.col("business_id").alias("item"), "value"),
    )
    values = [r["value"] for r in grid.collect()]
    assert len(values) == 16
    assert sum(1 for v in values if v != 0) == 5
    assert sum(values) == 18


def pairs_by_user(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["user"], set()).add(r["item"])
    return out


def test_scores(case):
    _, _, _, uf, itf = case
    pairs = uf.select("user").crossJoin(itf.select("item"))
    got = {(r["user"], r["item"]): r["score"] for r in scoring.score_pairs(uf, itf, pairs).collect()}
    assert [got[(1, i)] for i in (1, 2, 3)] == [4, 1, 3]
    assert [got[(2, i)] for i in (1, 2, 3)] == [2, 2, 1]
    assert [got[(3, i)] for i in (1, 2, 3)] == [6, 3, 4]


def ranked(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["user"], r["rank"])):
        out.setdefault(r["user"], []).append(r["item"])
    return out
