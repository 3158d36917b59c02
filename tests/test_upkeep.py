"""The history of businesses, and that erased users are gone for good."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import ingest, upkeep


def test_versions_of_a_document(spark):
    rows = [("a", "x", {"k": "1", "l": "2"}, None), ("a", "x", {"l": "2", "k": "1"}, 3), ("a", None, {"k": "1"}, 5), ("a", None, {"k": "1"}, 6), ("a", "x", {"k": "1"}, 9), ("b", "y", None, 4)]
    documents = spark.createDataFrame(rows, "business_id string, name string, extras map<string,string>, seq long")
    found = upkeep.document_versions(documents, ["business_id", "name", "extras"]).orderBy("business_id", "version").collect()
    assert [(r["business_id"], r["version"], r["valid_from"], r["valid_to"], r["changed"]) for r in found] == [
        ("a", 1, None, 5, None), ("a", 2, 5, 9, ["extras", "name"]), ("a", 3, 9, None, ["name"]), ("b", 1, 4, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_versions_are_the_merged_businesses(spark, data_root, folder, tmp_dir):
    data_dir = f"{data_root}/{folder}"
    upkeep.business_history(spark, data_dir, out_dir=tmp_dir)
    history = spark.read.parquet(f"{tmp_dir}/history").where("valid_to is null")
    merged = ingest.merge_business_feed(spark, data_dir)
    plain = [F.to_json(F.array_sort(F.map_entries(c))).alias(c) if c == "extras" else F.col(c) for c in merged.columns]
    history, merged = history.select(*plain), merged.select(*plain)
    assert history.count() == merged.count() and history.exceptAll(merged).isEmpty()


def test_erased_users_are_gone(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/odd"
    busiest = upkeep.busiest_user(spark, data_dir)
    first = upkeep.erase_users(spark, data_dir, busiest, out_dir=tmp_dir).collect()
    assert any(row["n_deleted"] for row in first)
    for name in ("user_docs", "review_docs", "pair_docs"):
        text = spark.read.parquet(f"{tmp_dir}/{name}").select(F.to_json(F.struct("*")).alias("row"))
        assert text.where(F.col("row").contains(busiest[0])).isEmpty()
    again = upkeep.erase_users(spark, data_dir, busiest, out_dir=tmp_dir).collect()
    assert [(row["n_deleted"], row["n_changed"]) for row in again] == [(0, 0)] * 3
    assert [row["n_left"] for row in again] == [row["n_left"] for row in first]
