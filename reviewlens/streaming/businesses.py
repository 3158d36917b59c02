"""Business feed as a stream of upserts to the business table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.plans import common
from reviewlens.sources import lines
from reviewlens.sources.tables import path_exists, table_path
from reviewlens.streaming.upsert import BATCH, BatchLog, stream_source

SEQ = "feed_seq"  # seq of the line a stored document came from; stored documents start below any line


def business_log(target: str) -> BatchLog:
    return BatchLog(target, "business_id", SEQ, T.StructType([*schemas.BUSINESS.fields, T.StructField(SEQ, T.LongType())]))


class FeedSink:
    """foreachBatch handler: quarantine bad lines, log valid documents by business_id.

    A line never overrides a line with a higher seq, whatever order batches arrive in.
    Quarantine rows of a batch go to their own folder, rewritten on replay.  Lines are parsed once
    for both: the batch is kept in memory or on disk of the executors, and parsed anew if they are lost.
    """

    def __init__(self, target: str, quarantine: str):
        self.businesses = business_log(target)
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = lines.check_business_lines(batch).persist()
        parsed = lines.split_checked(checked)
        parsed.quarantine.write.mode("overwrite").parquet(f"{self.quarantine}/{BATCH}={batch_id}")
        self.businesses.write(parsed.rows.withColumnRenamed("seq", SEQ), batch_id)
        checked.unpersist()


def seed_business_table(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the stored business documents (repeats collapsed) as the log's first batch, once."""
    if not path_exists(spark, f"{target}/{BATCH}=-1/_SUCCESS"):
        stored = common.businesses(spark, data_dir).select(*schemas.BUSINESS_COLUMNS)
        business_log(target).write(stored.withColumn(SEQ, F.lit(-1).cast("bigint")), -1)


def run_feed_stream(
    spark: SparkSession,
    data_dir: str,
    source: str,
    target: str,
    quarantine: str,
    progress: str,
    max_files_per_trigger: int | None = None,
):
    """Start the feed stream (available-now trigger); returns the StreamingQuery."""
    common.start(spark)
    seed_business_table(spark, data_dir, target)
    stream = stream_source(spark, source, schemas.TEXT_LINES, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(FeedSink(target, quarantine))
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )


def stream_merge_business_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Business table after streaming the whole feed as upserts over the stored documents."""
    out = common.output_dir(spark, "stream_merge_business_feed", out_dir)
    run_feed_stream(
        spark, data_dir, table_path(data_dir, "business_feed"), f"{out}/businesses", f"{out}/quarantine",
        f"{out}/progress",
    ).awaitTermination()
    return business_log(f"{out}/businesses").read(spark).select(*schemas.BUSINESS_COLUMNS)
