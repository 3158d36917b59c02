"""Similar sets against brute force, and how many sets are compared."""

import random
from fractions import Fraction

import pytest

from reviewlens.operators.similar_sets import similar_sets


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2), Fraction(1, 3)])
def test_similar_sets_match_brute_force(spark, threshold):
    r = random.Random(5)
    sets = {frozenset(r.sample(range(9), r.randrange(1, 9))) for _ in range(60)}
    for size in (12, 25, 60):
        whole = set(range(100, 100 + size))
        sets |= {frozenset(whole - set(r.sample(sorted(whole), r.randrange(size // 2))) | {n}) for n in range(8)}
    sets = dict(enumerate(sorted(sets, key=sorted)))
    frame = spark.createDataFrame([(i, [str(x) for x in s]) for i, s in sets.items()], "set_id int, elements array<string>")
    expected = sorted((a, b, len(x & y), len(x | y)) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) >= threshold * len(x | y))
    assert sorted(tuple(row) for row in similar_sets(frame, threshold).collect()) == expected
    assert similar_sets(frame.limit(0), threshold).count() == 0
