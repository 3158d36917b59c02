"""Similar items against brute force, in one block and across several."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.operators import overlap


def brute_force(pairs, k):
    users = defaultdict(set)
    for user, item in pairs:
        users[item].add(user)
    found = set()
    for item, own in users.items():
        others = [(-len(own & u) / len(own | u), other, len(own & u)) for other, u in users.items() if other != item and own & u]
        found |= {(item, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(sorted(others)[:k], 1)}
    return found


@pytest.mark.parametrize("block,together", [(2048, 2_000_000), (7, 50)])
def test_similar_items_match_brute_force(spark, monkeypatch, block, together):
    monkeypatch.setattr(overlap, "BLOCK", block)
    monkeypatch.setattr(overlap, "PRODUCTS_TOGETHER", together)
    monkeypatch.setattr(overlap, "PAIRS_WORTH_A_TASK", 100)
    r = random.Random(4)
    pairs = {(r.randrange(80), min(r.randrange(1, 41), r.randrange(1, 41))) for _ in range(400)}
    pairs |= {(500, item) for item in range(1, 41)} | {(u, 1) for u in range(600, 700)} | {(999, 41)}
    sizes = defaultdict(int)
    for _, item in pairs:
        sizes[item] += 1
    frame = spark.createDataFrame([(u, i, sizes[i]) for u, i in pairs], "user int, item int, n_users long")
    assert {tuple(x) for x in overlap.similar_items(frame, 5).collect()} == brute_force(pairs, 5)
    assert overlap.similar_items(frame.limit(0), 5).count() == 0


def test_a_cell_keeps_counts_only_of_items_that_share_a_user(monkeypatch):
    monkeypatch.setattr(overlap, "PRODUCTS_TOGETHER", 3)
    shared = overlap.SharedUsers(2048)
    # The first user has items 5 and 9 on the left and 7 on the right, the second 5, and 7 and 2000.
    overlap.count_pairs(shared, (np.array([5, 9, 5]), np.array([2, 1])), (np.array([7, 7, 2000]), np.array([1, 2])))
    codes, counts = shared.settle()
    assert codes.tolist() == [5 * 2048 + 7, 5 * 2048 + 2000, 9 * 2048 + 7] and counts.tolist() == [2, 1, 1]
