"""Continuous review ingest: an upserted review table and per-business review figures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import schemas
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import path_exists, table_path
from reviewlens.streaming.upsert import BATCH, BatchLog, stream_source


def review_log(target: str) -> BatchLog:
    return BatchLog(target, "review_id", "ingested_at", schemas.REVIEW)


# What a batch adds to the figures of a business (or takes off).
CHANGE = "business_id string, n_reviews long, n_rated long, sum_stars double"


def figure_changes(reviews: DataFrame) -> DataFrame:
    """What each batch of a review stream changes: the newest version of a review counts, and the one that counted before no longer does.

    Each version is remembered with the time of the batch that brought it, the same for a whole batch and for its replay.
    Of equally new versions the first delivery counts, so a re-delivery changes nothing.
    """
    received = F.coalesce(F.unix_micros("ingested_at"), F.lit(-(2**63)))
    stars = F.nanvl("stars", F.lit(None).cast("double"))
    batch = -F.unix_micros(F.current_timestamp())
    versions = reviews.select("review_id", F.struct(received.alias("received"), batch.alias("batch"), "business_id", stars.alias("stars")).alias("version"))
    known = versions.groupBy("review_id").agg(F.collect_set("version").alias("versions")).withColumn("batch", batch)
    new = F.array_max("versions")
    old = F.array_max(F.filter("versions", lambda version: version["batch"] != F.col("batch")))
    changed = known.select("batch", new.alias("new"), old.alias("old")).where("new.batch = batch")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("of")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("of")))
    rated = F.col("of.stars").isNotNull().cast("long")
    return changed.select(F.inline(signed)).where("of.business_id is not null").select(
        "of.business_id", F.col("sign").cast("long").alias("n_reviews"), (F.col("sign") * rated).alias("n_rated"),
        (F.col("sign") * F.coalesce("of.stars", F.lit(0.0))).alias("sum_stars"),
    )


class BusinessFigures:
    """Review figures per business as a log of changes: a batch adds a row for each business it touches.

    A replayed batch replaces its own rows.  ``compact`` writes the sums to a new folder when the log has grown long.
    """

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        summed(changes).write.mode("overwrite").parquet(f"{self.target}/{BATCH}={batch_id}")

    def sums(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.target):
            return spark.createDataFrame([], CHANGE)
        return summed(spark.read.schema(CHANGE).option("basePath", self.target).parquet(self.target))

    def read(self, spark: SparkSession) -> DataFrame:
        """(business_id, n_reviews, n_rated, avg_stars) of businesses with reviews."""
        average = F.when(F.col("n_rated") > 0, F.col("sum_stars") / F.col("n_rated"))
        return self.sums(spark).where("n_reviews > 0").select("business_id", "n_reviews", "n_rated", average.alias("avg_stars"))

    def compact(self, spark: SparkSession, target: str) -> BusinessFigures:
        """The current sums as the first batch of a new log at ``target``."""
        log = BusinessFigures(target)
        log.write(self.sums(spark), -1)
        return log


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("business_id").agg(*[F.sum(c).alias(c) for c in ("n_reviews", "n_rated", "sum_stars")])


def started(stream: DataFrame, write: Callable[[DataFrame, int], None], progress: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def run_review_stream(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the review stream from ``source`` into ``target``; progress is saved in ``progress``.

    Returns the StreamingQuery.  With ``available_now`` the query processes what is
    there and stops; a later start with the same ``progress`` resumes where it stopped.
    """
    common.start(spark)
    stream = stream_source(spark, source, schemas.REVIEW, max_files_per_trigger)
    return started(stream, review_log(target).write, progress, available_now)


def run_figure_stream(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the review figures of businesses in ``target``; arguments as for ``run_review_stream``.

    The stream remembers the versions of each review, so a revision replaces it in the figures of its
    business without reading earlier reviews.  This state is saved in ``progress`` too.
    """
    common.start(spark)
    reviews = stream_source(spark, source, schemas.REVIEW, max_files_per_trigger)
    return started(figure_changes(reviews), BusinessFigures(target).write, progress, available_now, "update")


def stream_ingest_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review table keyed by review_id after streaming the whole review log (latest version wins)."""
    out = common.output_dir(spark, "stream_ingest_reviews", out_dir)
    run_review_stream(spark, table_path(data_dir, "review_docs"), f"{out}/reviews", f"{out}/progress").awaitTermination()
    return review_log(f"{out}/reviews").read(spark).select(*schemas.REVIEW_COLUMNS)


def stream_business_review_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(business_id, n_reviews, n_rated, avg_stars) over current reviews, maintained by the stream."""
    out = common.output_dir(spark, "stream_business_review_stats", out_dir)
    run_figure_stream(spark, table_path(data_dir, "review_docs"), f"{out}/figures", f"{out}/progress").awaitTermination()
    return BusinessFigures(f"{out}/figures").read(spark)


# Reference query (DuckDB) for the figures the stream maintains.
BUSINESS_REVIEW_STATS_SQL = with_(sql.CURRENT_REVIEWS) + """
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS avg_stars
FROM current_reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""
