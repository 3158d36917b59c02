"""Periodic runs against brute force, on random words over few letters and on odd rows."""

import random

import pytest

from reviewlens.llm.periodic_runs import find_runs, runs_of_texts

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def brute_force(words, min_length, min_repeats):
    """Every maximal stretch with a period, tried period by period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= 2 * period:
                found.setdefault((begin, length), period)
            begin = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(min_length, min_repeats * p))


@pytest.mark.parametrize("min_length,min_repeats", [(1, 2), (4, 3), (10, 4), (24, 3)])
def test_runs_equal_brute_force(min_length, min_repeats):
    r = random.Random(min_length)
    for _ in range(300):
        texts = []
        for _ in range(r.randrange(1, 5)):
            words = [r.choice("abc"[: r.randrange(1, 4)]).encode() for _ in range(r.randrange(40))]
            period = r.randrange(1, 7)
            texts.append(words + words[-period:] * r.randrange(9))
        for words, found in zip(texts, runs_of_texts(texts, min_length, min_repeats), strict=True):
            assert [tuple(row) for row in found.tolist()] == sorted(brute_force(words, min_length, min_repeats), key=lambda x: (x[0], x[2]))


def test_long_repetition_is_one_run():
    (found,) = runs_of_texts([[b"a", b"b", b"a"] * 100_000])
    assert found.tolist() == [[0, 300_000, 3]]


def test_odd_rows(spark):
    chorus = "la la  land\n" * 9
    rows = [(1, "so\tthey sang " + chorus + "and left", "x", 1), (1, "so\tthey sang " + chorus + "and left", "x", 1), (2, None, None, None), (3, "", "", 0), (None, " \n", "", 0), (4, "Été 日本 " * 3, "", 0)]
    found = find_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] == 1:
            assert [tuple(r) for r in row["runs"]] == [(3, 27, 3)] and row["collapsed"] == "so they sang la la land and left"
        else:
            assert row["runs"] == [] and row["collapsed"] == {4: "Été 日本 Été 日本 Été 日本"}.get(row["doc_id"], "")
    assert find_runs(spark.createDataFrame([], SCHEMA)).collect() == []
