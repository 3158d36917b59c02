"""Round trips for table writes and exports."""

import glob
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas

from reviewlens.plans.exports import export_business_labels_csv, export_ratings_csv_sorted, export_users_json_array
from reviewlens.plans.ingest import append_review_batch, load_businesses_if_empty
from reviewlens.plans.prepare import business_labels, number_users, prepare_ratings
from reviewlens.sources import exports
from reviewlens.sources.tables import load_if_empty, overwrite_safely, read_table
from tests.helpers import rows


def test_overwrite_table_from_itself(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id int, is_open int").write.parquet(path)
    current = spark.read.parquet(path)
    kept = overwrite_safely(current.filter(~F.coalesce(F.col("is_open") == 0, F.lit(False))), path)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]
    assert not glob.glob(path + ".*"), "staging and replaced copies are cleaned up"


def test_load_if_empty_treats_empty_table_as_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.createDataFrame([], "id int").write.parquet(path)
    df = spark.createDataFrame([(1,), (2,)], "id int")
    assert load_if_empty(df, path) == (True, 2)
    assert load_if_empty(df, path) == (False, 2)


def test_load_businesses_twice(spark, sf001, tmp_dir):
    target = os.path.join(tmp_dir, "businesses")
    first = load_businesses_if_empty(spark, sf001, target=target).first()
    second = load_businesses_if_empty(spark, sf001, target=target).first()
    assert first["loaded"] and not second["loaded"]
    assert first["row_count"] == second["row_count"] > 0


def test_append_review_batch_idempotent(spark, sf001, tmp_dir):
    target = os.path.join(tmp_dir, "reviews")
    log = read_table(spark, sf001, "review_docs")
    days = sorted(r["d"] for r in log.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    # Out of order, the same day twice, then every day at once.
    for day in [days[-1], days[0], days[0]]:
        append_review_batch(spark, sf001, day=day, target=target)
    once = append_review_batch(spark, sf001, day=days[0], target=target).count()
    expected_day0 = log.filter(F.to_date("ingested_at") == F.lit(days[0])).dropDuplicates(["review_id", "ingested_at"])
    expected_last = log.filter(F.to_date("ingested_at") == F.lit(days[-1])).dropDuplicates(["review_id", "ingested_at"])
    assert once == expected_day0.count() + (expected_last.count() if days[-1] != days[0] else 0)
    full = append_review_batch(spark, sf001, target=target)
    distinct = log.select("review_id", "user_id", "business_id", "stars", "date", "ingested_at").dropDuplicates(
        ["review_id", "ingested_at"]
    )
    assert rows(full.collect()) == rows(distinct.collect())


def test_csv_round_trip_with_quotes(spark, tmp_dir):
    # Made-up names for the test: commas, quotes, edge spaces, digits only, null, empty.
    data = [(1, "Smith, DDS"), (2, 'Le "Petit"'), (3, "  edge  "), (4, "1234"), (5, None), (6, ""), (7, "Café"),
            (8, "two\nlines")]
    df = spark.createDataFrame(data, "businessIntId int, name string")
    path = os.path.join(tmp_dir, "labels")
    exports.export_csv(df, path)
    files = [r["value"] for r in spark.read.text(path, wholetext=True).collect() if r["value"]]
    text = "".join(files)
    assert all(f.startswith("businessIntId,name\n") for f in files)
    assert '3,"  edge  "\n' in text and "4,1234\n" in text and "5,\n" in text
    back = exports.read_csv(spark, path, "businessIntId int, name string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(data, key=lambda r: r[0])
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "*.csv"))))
    assert text.startswith("businessIntId,name")
    assert '"Smith, DDS"' in text and '"Le ""Petit"""' in text


def test_every_csv_file_has_a_header(spark, tmp_dir):
    df = spark.range(20).selectExpr("id", "concat(' ', id) AS name").repartition(3)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        exports.export_csv(df, f"{tmp_dir}/some")
        exports.export_csv(df.where("id < 0"), f"{tmp_dir}/none")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for name, count in (("some", 20), ("none", 0)):
        files = glob.glob(f"{tmp_dir}/{name}/*.csv")
        assert files and all(open(f).readline() == "id,name\n" for f in files)
        assert exports.read_csv(spark, f"{tmp_dir}/{name}", "id long, name string").count() == count


def test_export_labels_equals_labels(spark, sf001, tmp_dir):
    back = export_business_labels_csv(spark, sf001, out_dir=tmp_dir)
    labels = business_labels(spark, sf001)
    assert rows(back.collect()) == rows(labels.collect())


def test_json_arrays_bounded_and_complete(spark, sf001, tmp_dir):
    back = export_users_json_array(spark, sf001, out_dir=tmp_dir, max_per_file=100)
    users = number_users(spark, sf001)
    assert rows(back.collect()) == rows(users.select("user_id", "user_int_id").collect())
    files = [f for f in glob.glob(os.path.join(tmp_dir, "json", "**", "part-*"), recursive=True)]
    sizes = []
    for f in files:
        text = open(f, encoding="utf-8").read().strip()
        if text:
            for line in text.splitlines():
                sizes.append(len(json.loads(line)))
    assert sum(sizes) == users.count() and max(sizes) <= 100
    # Every object read back equals its row, timestamps to the microsecond.
    schema = T.StructType(schemas.USER.fields + [T.StructField("user_int_id", T.IntegerType())])
    full = exports.read_json_arrays(spark, os.path.join(tmp_dir, "json"), schema)
    stored = spark.read.parquet(os.path.join(tmp_dir, "dictionary", "user_ids")).select(*full.columns)
    assert full.exceptAll(stored).count() == 0 and stored.exceptAll(full).count() == 0


def test_sorted_ratings_export(spark, sf001, tmp_dir):
    back = export_ratings_csv_sorted(spark, sf001, out_dir=tmp_dir)
    lines = []
    for f in sorted(glob.glob(os.path.join(tmp_dir, "ratings", "part-*.csv"))):
        with open(f, encoding="utf-8") as fh:
            content = fh.read().splitlines()
        assert content[0] == "userIntId,busninessIntId,stars"
        lines.extend(content[1:])
    parsed = [(int(a), int(b), float(c)) for a, b, c in (ln.split(",") for ln in lines)]
    assert parsed == sorted(parsed, key=lambda t: (t[0], t[1]))
    by_pos = [(r["userIntId"], r["busninessIntId"], r["stars"]) for r in back.orderBy("pos").collect()]
    assert by_pos == parsed
    assert back.count() == prepare_ratings(spark, sf001).count()
