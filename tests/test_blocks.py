"""Blocked scoring against brute force, with ties, heavy users and several block layouts."""

import random

import numpy as np
import pandas as pd
import pytest

from reviewlens.operators import blocks, recommend


def make_case(spark, n_users=60, n_items=40, seed=7):
    rng = random.Random(seed)
    # Small integer factors make many exact ties.
    uf = [(u, [float(rng.randint(-2, 2)) for _ in range(3)]) for u in range(1, n_users + 1)]
    itf = [(i, [float(rng.randint(-2, 2)) for _ in range(3)]) for i in range(1, n_items + 1)]
    ratings = set()
    for u in range(1, n_users + 1):
        for i in rng.sample(range(1, n_items + 1), rng.randint(1, 5)):
            ratings.add((u, i, float(rng.randint(1, 5))))
    for i in range(1, n_items):  # one heavy user rates almost everything
        ratings.add((1, i, 3.0))
    ratings.add((2, n_items, 4.0))  # an item rated only by user 2
    r = spark.createDataFrame(sorted(ratings), "user int, item int, rating double")
    return (
        r,
        spark.createDataFrame(uf, "user int, features array<double>"),
        spark.createDataFrame(itf, "item int, features array<double>"),
        dict(uf), dict(itf), ratings,
    )


def brute_top_k(uf, itf, ratings, k, rule):
    rated = {}
    raters = {}
    for u, i, _ in ratings:
        rated.setdefault(u, set()).add(i)
        raters.setdefault(i, set()).add(u)
    items = sorted(raters)
    out = {}
    for u in sorted(rated):
        if rule == recommend.UNSEEN:
            cands = [i for i in items if i not in rated[u]]
        else:
            cands = [i for i in items if raters[i] - {u}]
        scored = sorted(((-float(np.dot(uf[u], itf[i])), i) for i in cands))
        out[u] = [i for _, i in scored[:k]]
    return {u: v for u, v in out.items() if v}


def ranked(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["user"], r["rank"])):
        out.setdefault(r["user"], []).append(r["item"])
    return out


@pytest.mark.parametrize("layout", [(1, 1), (3, 2), (7, 5)])
@pytest.mark.parametrize("rule", [recommend.UNSEEN, recommend.RATED_BY_OTHERS])
def test_top_k_matches_brute_force(spark, layout, rule):
    r, u, i, uf, itf, ratings = make_case(spark)
    rated_users = r.select("user").distinct()
    if rule == recommend.UNSEEN:
        items = i.join(r.select("item").distinct(), "item", "left_semi")
        got = blocks.top_k_by_dot(u.join(rated_users, "user", "left_semi"), items, 10,
                                  exclude=r.select("user", "item"), blocks=layout)
    else:
        items = i.join(recommend.items_with_solo_rater(r), "item")
        got = blocks.top_k_by_dot(u.join(rated_users, "user", "left_semi"), items, 10, blocks=layout)
    assert ranked(got) == brute_top_k(uf, itf, ratings, 10, rule)


def test_candidate_pairs_match_brute_force(spark):
    r, _, _, _, _, ratings = make_case(spark, 30, 20, seed=3)
    users = sorted({u for u, _, _ in ratings})
    items = sorted({i for _, i, _ in ratings})
    rated = {(u, i) for u, i, _ in ratings}
    got = {(x["user"], x["item"]) for x in recommend.candidates_unseen(r).collect()}
    assert got == {(u, i) for u in users for i in items if (u, i) not in rated}
    raters = {}
    for u, i in rated:
        raters.setdefault(i, set()).add(u)
    got = {(x["user"], x["item"]) for x in recommend.candidates_rated_by_others(r).collect()}
    assert got == {(u, i) for u in users for i in items if raters[i] - {u}}


def test_user_without_ratings_gets_nothing(spark):
    r, u, i, _, _, _ = make_case(spark, 10, 10)
    got = recommend.top_k_for_user(999, r, u, i, 10)
    assert got.count() == 0


def test_select_top_k_against_sorting():
    from reviewlens.operators.blocks import _select_top_k

    rng = np.random.default_rng(1)
    for _ in range(300):
        n, m, k = rng.integers(1, 20), rng.integers(1, 30), rng.integers(1, 12)
        scores = rng.integers(-3, 4, size=(n, m)).astype(float)  # many exact ties
        scores[rng.random((n, m)) < 0.2] = -np.inf  # excluded pairs
        rows, cols = _select_top_k(scores, k)
        for r in range(n):
            expected = sorted(range(m), key=lambda c: (-scores[r, c], c))[: min(k, m)]
            assert list(cols[rows == r]) == expected


def test_subset_equals_all_users_rows(spark):
    r, u, i, _, _, _ = make_case(spark, 40, 25, seed=13)
    everyone = ranked(recommend.top_k_per_user(r, u, i, 5))
    chosen = spark.createDataFrame([(1,), (7,), (40,), (999,)], "user int")
    subset = ranked(recommend.top_k_for_users(chosen, r, u, i, 5))
    assert subset == {x: everyone[x] for x in (1, 7, 40) if x in everyone}
    assert ranked(recommend.top_k_for_user(7, r, u, i, 5)) == {7: everyone[7]}


def test_items_too_short_to_reach_a_list_are_not_scored():
    users = np.array([[3.0, 4.0], [1.0, 0.0]])
    long_items = (0, 5.0, np.array([7, 9]), np.array([[3.0, 4.0], [5.0, 0.0]]))
    short_items = (2, 0.5, np.array([1, 2]), None)  # multiplying with None would fail
    nothing = np.zeros(0, np.int64)
    items, scores = blocks._best_items(users, np.array([5.0, 1.0]), [long_items, short_items], (nothing, nothing), 2)
    assert items.tolist() == [[7, 9], [9, 7]] and scores.tolist() == [[25.0, 15.0], [5.0, 3.0]]


def test_items_in_another_direction_are_not_scored():
    users = np.array([[3.0, 4.0], [4.0, 3.0]])
    near, far, last = (np.array([[3.0, 4.0], [4.0, 3.0]]), None, np.array([[6.0, 8.0], [0.0, 1.0]]))  # multiplying with None would fail
    slices = [(0, np.array([5.0, 5.0]), np.array([7, 9]), near), (2, np.array([-4.0, 0.5]), np.array([1, 2]), far), (4, np.array([10.0, 10.0]), np.array([3, 5]), last)]
    nothing = np.zeros(0, np.int64)
    items, scores = blocks._best_items(users, np.array([5.0, 5.0]), slices, (nothing, nothing), 2)
    assert items.tolist() == [[3, 7], [3, 9]] and scores.tolist() == [[50.0, 25.0], [48.0, 25.0]]


def test_groups_hold_every_row_once_and_only_the_last_is_not_full():
    groups = blocks._near_together(np.random.default_rng(2).normal(size=(1003, 3)), 50)
    assert sorted(np.concatenate(groups)) == list(range(1003)) and [len(rows) for rows in groups] == [50] * 20 + [3]


def test_cell_of_many_groups_matches_brute_force(monkeypatch):
    monkeypatch.setattr(blocks, "USERS_TOGETHER", 16)
    monkeypatch.setattr(blocks, "ITEMS_TOGETHER", 8)
    r = np.random.default_rng(3)
    U, V = r.integers(-3, 4, (100, 3)).astype(float), r.integers(-2, 3, (301, 3)).astype(float)  # many equal scores, and vectors of zeros
    seen = {(int(u), int(i)) for u, i in zip(r.integers(0, 100, 900), r.integers(0, 301, 900), strict=True)}
    left = pd.DataFrame([(0, u, 0, list(U[u])) for u in range(100)] + [(1, u, i, None) for u, i in seen], columns=["_kind", "user", "item", "features"])
    found = blocks._top_k_cell(5)(left, pd.DataFrame({"item": range(301), "features": list(V), "solo_user": np.nan}))
    scores = U @ V.T
    for user, own in found.groupby("user"):
        best = sorted((-scores[user, i], i) for i in range(301) if (user, i) not in seen)[:5]
        assert [(-s, i) for s, i in zip(own["score"], own["item"], strict=True)] == best
    assert found["user"].nunique() == 100


def test_small_cells_are_not_joined_in_one_task(spark):
    users = spark.range(1, 41).selectExpr("cast(id as int) as user", "array(1.0D, id / 7) as features")
    items = spark.range(1, 31).selectExpr("cast(id as int) as item", "array(id / 3, 1.0D) as features")
    plan = blocks.top_k_by_dot(users, items, 3, blocks=(4, 2))._jdf.queryExecution().executedPlan().toString()
    cells = [line for line in plan.splitlines() if "Exchange hashpartitioning(_ub" in line]
    assert len(cells) == 2 and all("REPARTITION_BY_NUM" in line for line in cells)
