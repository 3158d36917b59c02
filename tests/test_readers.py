"""Generic readers, typed triples and ad hoc SQL."""

import os

import pytest
from pyspark.sql import types as T

from reviewlens.operators.documents import sql_query
from reviewlens.operators.ratings import to_labels, to_ratings
from reviewlens.sources.readers import read_jsonl, scan_table

SCHEMA = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("stars", T.DoubleType())])


def write_lines(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def test_read_jsonl_strict_and_permissive(spark, tmp_dir):
    path = os.path.join(tmp_dir, "docs")
    # Made-up documents for the test; the second line is cut short on purpose.
    write_lines(path, ['{"business_id": "b1", "stars": 4.5}', '{"business_id": "b2", "sta'])
    with pytest.raises(Exception):
        read_jsonl(spark, path, SCHEMA).collect()
    rows = read_jsonl(spark, path, SCHEMA, mode="PERMISSIVE").collect()
    assert rows[0]["business_id"] == "b1" and rows[0]["_corrupt_record"] is None
    assert rows[1]["_corrupt_record"].startswith('{"business_id": "b2"')


def test_scan_table_and_sql(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.createDataFrame([("b1", "Montreal", 1), ("b2", "Laval", 0)], "business_id string, city string, is_open int").write.parquet(path)
    df = scan_table(spark, path)
    out = sql_query("SELECT business_id FROM businesses WHERE city = 'Montreal'", businesses=df).collect()
    assert [r["business_id"] for r in out] == ["b1"]


def test_to_ratings_casts_and_fails_on_missing(spark):
    docs = spark.createDataFrame([("1", "2", "4.0"), ("3", "4", "5")], "u string, i string, s string")
    assert sorted(tuple(r) for r in to_ratings(docs, "u", "i", "s").collect()) == [(1, 2, 4.0), (3, 4, 5.0)]
    bad = spark.createDataFrame([("1", "2", None)], "u string, i string, s string")
    with pytest.raises(Exception, match="bad s"):
        to_ratings(bad, "u", "i", "s").collect()
    labels = to_labels(spark.createDataFrame([("7", "Café")], "id string, name string"), "id", "name")
    assert [tuple(r) for r in labels.collect()] == [(7, "Café")]
