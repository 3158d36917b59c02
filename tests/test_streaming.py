"""Streaming jobs: restart from saved progress gives the batch result, with nothing applied twice."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens import schemas
from reviewlens.plans import common
from reviewlens.plans.ingest import append_review_batch, merge_business_feed
from reviewlens.sources.tables import read_table
from reviewlens.streaming.businesses import business_log, run_feed_stream, stream_merge_business_feed
from reviewlens.streaming.reviews import BusinessFigures, review_log, run_figure_stream, run_review_stream, stream_business_review_stats, stream_ingest_reviews
from tests.helpers import rows


def split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in arrival order; returns their paths in that order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"written{p:02d}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        paths.append(os.path.join(out, name))
    return paths


def arrive(path, source, n):
    """Move one staged file into the watched folder under an arrival-ordered name."""
    os.rename(path, os.path.join(source, f"batch{n:02d}.parquet"))


def business_figures(reviews):
    """The figures of businesses, computed at once from current reviews."""
    return reviews.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("stars").alias("n_rated"), F.avg("stars").alias("avg_stars")
    )


def test_review_stream_restart(spark, sf001, tmp_dir):
    log = read_table(spark, sf001, "review_docs")
    staged = split_into_files(log, "ingested_at", os.path.join(tmp_dir, "staged"), 4)
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    target, progress = (os.path.join(tmp_dir, x) for x in ("reviews", "progress"))
    # First run sees half of the files, one file per micro-batch; then the stream stops.
    for n, path in enumerate(staged[:2]):
        arrive(path, source, n)
    run_review_stream(spark, source, target, progress, max_files_per_trigger=1).awaitTermination()
    # The rest arrives; a restart from the same progress continues, and a replay changes nothing.
    for n, path in enumerate(staged[2:], start=2):
        arrive(path, source, n)
    run_review_stream(spark, source, target, progress, max_files_per_trigger=1).awaitTermination()
    run_review_stream(spark, source, target, progress).awaitTermination()
    got = review_log(target).read(spark).select(*schemas.REVIEW_COLUMNS)
    expected = common.current_reviews(spark, sf001)
    assert rows(got.collect()) == rows(expected.collect())


def test_figure_stream_restart(spark, sf001, tmp_dir):
    staged = split_into_files(read_table(spark, sf001, "review_docs"), "ingested_at", os.path.join(tmp_dir, "staged"), 4)
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    target, progress = (os.path.join(tmp_dir, x) for x in ("figures", "progress"))
    # The newest file comes second: its versions must not be replaced by older ones.
    for n, part in enumerate((0, 3)):
        arrive(staged[part], source, n)
    run_figure_stream(spark, source, target, progress, max_files_per_trigger=1).awaitTermination()
    for n, part in enumerate((1, 2), start=2):
        arrive(staged[part], source, n)
    run_figure_stream(spark, source, target, progress, max_files_per_trigger=1).awaitTermination()
    run_figure_stream(spark, source, target, progress).awaitTermination()
    assert rows(BusinessFigures(target).read(spark).collect()) == rows(business_figures(common.current_reviews(spark, sf001)).collect())


def test_a_revision_replaces_earlier_figures_after_a_restart(spark, tmp_dir):
    # A revision moves r1 to another business, r2 arrives again, r6 leaves b3 without reviews; r3 has no stars, r4 no business.
    first = [("r1", "b1", 4.0, 1), ("r2", "b1", 2.0, 1), ("r3", "b2", None, 1), ("r4", None, 5.0, 1), ("r6", "b3", 1.0, 1), ("r7", "b4", 1.0, 1)]
    second = [("r1", "b2", 5.0, 2), ("r2", "b1", 2.0, 1), ("r5", "b1", 3.0, 2), ("r6", None, 1.0, 2), ("r5", "b1", 1.0, 1)]
    source, target, progress = (os.path.join(tmp_dir, x) for x in ("source", "figures", "progress"))
    for part in (first, second):
        made_up_reviews(spark, part).coalesce(1).write.mode("append").parquet(source)
        run_figure_stream(spark, source, target, progress).awaitTermination()
    stored = spark.read.parquet(f"{target}/batch_id=1")
    touched = stored.collect()
    assert {r["business_id"] for r in touched} == {"b1", "b2", "b3"}
    figures = BusinessFigures(target)
    figures.write(spark.createDataFrame(touched, stored.schema), 1)  # the same batch again
    for log in (figures, figures.compact(spark, os.path.join(tmp_dir, "compacted"))):
        got = {r["business_id"]: (r["n_reviews"], r["n_rated"], r["avg_stars"]) for r in log.read(spark).collect()}
        assert got == {"b1": (2, 2, 2.5), "b2": (2, 1, 5.0), "b4": (1, 1, 1.0)}


def test_feed_stream_equals_batch_merge(spark, sf001, tmp_dir):
    feed = read_table(spark, sf001, "business_feed")
    staged = split_into_files(feed, "seq", os.path.join(tmp_dir, "staged"), 3)
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    target, quarantine, progress = (os.path.join(tmp_dir, x) for x in ("businesses", "quarantine", "progress"))
    # Later files first: a line must never override a line with a higher seq.
    arrive(staged[2], source, 0)
    arrive(staged[0], source, 1)
    run_feed_stream(spark, sf001, source, target, quarantine, progress, max_files_per_trigger=1).awaitTermination()
    arrive(staged[1], source, 2)
    run_feed_stream(spark, sf001, source, target, quarantine, progress, max_files_per_trigger=1).awaitTermination()
    got = business_log(target).read(spark).select(*schemas.BUSINESS_COLUMNS)
    batch = merge_business_feed(spark, sf001, out_dir=os.path.join(tmp_dir, "batch"))
    assert rows(got.collect()) == rows(batch.collect())


def made_up_reviews(spark, rows):
    """Made-up reviews for the tests: (review_id, business_id, stars, hour received)."""
    t0 = dt.datetime(2019, 1, 1)
    full = [(rid, "u", b, s, t0, "", 0, 0, 0, "review", t0 + dt.timedelta(hours=h)) for rid, b, s, h in rows]
    return spark.createDataFrame(full, schemas.REVIEW)


def test_a_batch_writes_only_its_own_rows_and_replays(spark, tmp_dir):
    # A revision that moves a review to another business, a re-delivery, and reviews without stars or business.
    first = made_up_reviews(spark, [("r1", "b1", 4.0, 1), ("r2", "b1", 2.0, 1), ("r3", "b2", None, 1), ("r4", None, 5.0, 1)])
    second = made_up_reviews(spark, [("r1", "b2", 5.0, 2), ("r2", "b1", 2.0, 1), ("r5", "b1", 3.0, 2)])
    log = review_log(os.path.join(tmp_dir, "reviews"))
    log.write(first, 0)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{log.target}/batch_id=0/*")}
    # A stop in the middle of the second batch's write leaves no whole batch; the replay brings all of it.
    os.makedirs(f"{log.target}/batch_id=1/_temporary")
    assert log.read(spark).count() == 4
    log.write(second, 1)
    log.write(second, 1)
    assert before == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{log.target}/batch_id=0/*")}
    for state in (log, log.compact(spark, os.path.join(tmp_dir, "compacted"))):
        got = {r["business_id"]: (r["n_reviews"], r["n_rated"], r["avg_stars"]) for r in business_figures(state.read(spark)).collect()}
        assert got == {"b1": (2, 2, 2.5), "b2": (2, 1, 5.0)}
        assert state.read(spark).count() == 5


def test_streams_start_from_empty_tables(spark, sf001, tmp_dir):
    for name in ("business_docs", "review_docs"):
        read_table(spark, sf001, name).limit(0).coalesce(1).write.parquet(f"{tmp_dir}/{name}.parquet")
    read_table(spark, sf001, "business_feed").write.parquet(f"{tmp_dir}/business_feed.parquet")
    assert stream_merge_business_feed(spark, tmp_dir).count() == merge_business_feed(spark, tmp_dir).count() > 0
    assert stream_ingest_reviews(spark, tmp_dir).count() == 0
    assert stream_business_review_stats(spark, tmp_dir).count() == 0
    assert append_review_batch(spark, tmp_dir).count() == 0


def test_figures_are_kept_without_a_call_for_every_review(spark, tmp_dir):
    made_up_reviews(spark, [("r1", "b1", 4.0, 1)]).write.parquet(f"{tmp_dir}/source")
    query = run_figure_stream(spark, f"{tmp_dir}/source", f"{tmp_dir}/figures", f"{tmp_dir}/progress")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan
