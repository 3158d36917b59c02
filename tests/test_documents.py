"""Document operators on odd rows: null keys, null and empty arrays, repeated keys."""

from pyspark.sql import functions as F

from reviewlens.operators.documents import collapse_copies, latest_version, lookup_nested, union_by_key, unwind
from reviewlens.plans.nested import seed_pairs_grouped, seed_rows, unwound_pairs
from reviewlens import schemas


def test_unwind_null_and_empty_arrays(spark):
    docs = spark.createDataFrame(
        [
            ("d1", [{"user_id": "u1"}, None, {"user_id": None}], [{"business_id": "b1"}, {"business_id": "b2"}]),
            ("d2", None, [{"business_id": "b1"}]),
            ("d3", [], [{"business_id": "b1"}]),
            ("d4", [{"user_id": "u1"}], []),
            ("d5", [{"user_id": "u1"}, {"user_id": "u1"}], [{"business_id": None}]),
        ],
        schemas.PAIR_DOC,
    )
    rows = sorted((r["doc_id"], r["user_id"] or "", r["business_id"] or "") for r in unwound_pairs(docs).collect())
    assert rows == sorted([
        ("d1", "u1", "b1"), ("d1", "u1", "b2"), ("d1", "", "b1"), ("d1", "", "b2"), ("d1", "", "b1"), ("d1", "", "b2"),
        ("d5", "u1", ""), ("d5", "u1", ""),
    ])
    seeds = seed_rows(unwound_pairs(docs))
    assert seeds.count() == 5  # (u1,b1) (u1,b2) (null,b1) (null,b2) (u1,null)
    grouped = seed_pairs_grouped(seeds, 3).collect()
    assert sum(len(r["result"]) for r in grouped) == 5


def test_unwind_keeps_generic_product(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"]), (2, None, ["a"])], "id int, xs array<int>, ys array<string>")
    assert unwind(df, "xs", "ys").count() == 6


def test_lookup_null_key_gets_empty_array(spark):
    left = spark.createDataFrame([("r1", "b1"), ("r2", None), ("r3", "zz"), ("r1", "b1")], "review_id string, business_id string")
    right = spark.createDataFrame([("b1", "One"), ("b1", "One"), ("b2", "Two")], "business_id string, name string")
    out = {(r["review_id"], len(r["businesses"])) for r in lookup_nested(left, right, "business_id", "business_id", "businesses", ["business_id", "name"]).collect()}
    assert out == {("r1", 2), ("r2", 0), ("r3", 0)}
    assert lookup_nested(left, right, "business_id", "business_id", "businesses", ["business_id", "name"]).count() == 4


def test_semi_join_never_matches_null(spark):
    reviews = spark.createDataFrame([("r1", "b1"), ("r2", None)], "review_id string, business_id string")
    chosen = spark.createDataFrame([("b1",), (None,)], "business_id string")
    assert [r["review_id"] for r in reviews.join(chosen, "business_id", "left_semi").collect()] == ["r1"]


def test_union_by_key_skips_present_keys(spark):
    target = spark.createDataFrame([("r1", 1), ("r2", 2)], "review_id string, v int")
    incoming = spark.createDataFrame([("r2", 20), ("r3", 3), ("r3", 3)], "review_id string, v int")
    got = sorted(tuple(r) for r in union_by_key(target, incoming, "review_id").collect())
    assert got == [("r1", 1), ("r2", 2), ("r3", 3), ("r3", 3)]


def test_latest_version_and_copies(spark):
    df = spark.createDataFrame(
        [("r1", 1, "old"), ("r1", 3, "new"), ("r1", 3, "new"), ("r2", 2, None)], "review_id string, t int, text string"
    )
    got = sorted(tuple(r) for r in latest_version(df, "review_id", "t").collect())
    assert got == [("r1", 3, "new"), ("r2", 2, None)]
    docs = spark.createDataFrame([("b1", {"k": "v"}), ("b1", {"k": "v"}), ("b2", None)], "business_id string, extras map<string,string>")
    assert collapse_copies(docs, "business_id").count() == 2
    assert latest_version(df, "review_id", "t").filter(F.col("text").isNull()).count() == 1


def test_latest_version_random_against_brute_force(spark):
    import random

    rng = random.Random(21)
    rows = []
    for _ in range(2000):
        key = f"r{rng.randint(0, 150)}"
        version = rng.randint(0, 40)
        # Rows equal in (key, version) are identical copies, as in the review log.
        rows.append((key, version, f"{key}-{version}", None if version % 7 == 0 else float(version % 5)))
    rows += rows[:300]  # re-deliveries
    df = spark.createDataFrame(rows, "review_id string, t int, text string, stars double")
    expected = {}
    for key, version, text, stars in rows:
        if key not in expected or version > expected[key][0]:
            expected[key] = (version, text, stars)
    got = {r["review_id"]: (r["t"], r["text"], r["stars"]) for r in latest_version(df, "review_id", "t").collect()}
    assert got == expected


def test_seed_array_empty_input_gives_no_row(spark, tmp_dir):
    import os

    from reviewlens.plans.nested import seed_pairs_array

    folder = os.path.join(tmp_dir, "data")
    spark.createDataFrame([("d1", [], [{"business_id": "b1"}])], schemas.PAIR_DOC).write.parquet(
        os.path.join(folder, "pair_docs.parquet")
    )
    assert seed_pairs_array(spark, folder).count() == 0
