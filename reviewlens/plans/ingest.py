"""Loading jobs: parse incoming lines, load and merge tables, keep the review log current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators.documents import latest_version
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources import lines
from reviewlens.sources.tables import (
    has_rows,
    load_if_empty,
    overwrite_partitions,
    overwrite_safely,
    read_table,
    written,
)

RAW_TABLES = [
    "business_docs", "business_feed", "user_docs", "review_docs",
    "rating_lines", "label_lines", "pair_docs", "messages",
]


def parse_feed(spark: SparkSession, data_dir: str, checked: str | None = None) -> lines.Parsed:
    """Valid documents and quarantine of the feed; with a path, checked lines are stored there, so that several steps parse them once."""
    found = lines.check_business_lines(read_table(spark, data_dir, "business_feed"))
    return lines.split_checked(written(found, checked) if checked else found)


def ingest_business_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid business documents of the feed, typed by the declared schema.

    Writes the valid rows, the quarantine (seq, line, reason) and the line counts
    (valid, skipped, quarantined) under ``out_dir`` and returns the valid rows.
    """
    common.start(spark)
    out = common.output_dir(spark, "ingest_business_feed", out_dir)
    feed = read_table(spark, data_dir, "business_feed")
    parsed = parse_feed(spark, data_dir, f"{out}/checked")
    parsed.rows.write.mode("overwrite").parquet(f"{out}/businesses")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    lines.line_counts(feed, parsed).coalesce(1).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/businesses")


def load_businesses_if_empty(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the parsed feed into ``target`` only if it is absent or empty; one row (loaded, row_count)."""
    common.start(spark)
    target = target or common.output_dir(spark, "load_businesses_if_empty", None) + "/businesses"
    rows = parse_feed(spark, data_dir).rows.drop("seq")
    loaded, count = load_if_empty(rows, target)
    return spark.createDataFrame([(loaded, count)], "loaded boolean, row_count bigint")


def merged_businesses(stored: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Upsert: per business_id the feed document with the highest seq replaces the stored one."""
    newest = latest_version(feed_rows, "business_id", "seq").drop("seq")
    kept = stored.select(*schemas.BUSINESS_COLUMNS).join(newest.select("business_id"), "business_id", "left_anti")
    return kept.unionByName(newest.select(*schemas.BUSINESS_COLUMNS))


def merge_business_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Business table after applying the feed (newest line per business_id wins).

    The merged table replaces the previous one only after it is completely written;
    rerunning with the same feed gives the same table.
    """
    common.start(spark)
    out = common.output_dir(spark, "merge_business_feed", out_dir)
    parsed = parse_feed(spark, data_dir, f"{out}/checked")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    table = f"{out}/businesses"
    base = spark.read.parquet(table) if has_rows(spark, table) else common.businesses(spark, data_dir)
    return overwrite_safely(merged_businesses(base, parsed.rows), table)


def current_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per review_id, the version with the latest ingested_at; written as a table."""
    common.start(spark)
    out = common.output_dir(spark, "current_reviews", out_dir)
    common.current_reviews(spark, data_dir).write.mode("overwrite").parquet(f"{out}/reviews")
    return spark.read.parquet(f"{out}/reviews")


APPEND_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "ingested_at"]


def append_review_batch(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | str | None = None,
    target: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Append the reviews ingested on ``day`` (UTC) to ``target``; rerunning a day adds nothing.

    Each ingest day is one partition of the target, written with dynamic partition
    overwrite, so a rerun (after a failure or not) replaces that day's partition with
    the same rows.  ``day=None`` appends every day of the log in one job.  Returns the target table.
    """
    common.start(spark)
    target = target or common.output_dir(spark, "append_review_batch", None) + "/reviews"
    log = read_table(spark, data_dir, "review_docs")
    batch = log.withColumn("ingest_day", F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int")))
    if day is not None:
        start = dt.datetime.fromisoformat(str(day)[:10]).replace(tzinfo=dt.timezone.utc)
        batch = batch.filter((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(days=1))))
    batch = collapse_copies_pair(batch.select(*APPEND_COLUMNS, "ingest_day"))
    overwrite_partitions(cluster_by_day(batch, rows_per_file), target, ["ingest_day"])
    return spark.read.schema(batch.schema).parquet(target).select(*APPEND_COLUMNS)


def cluster_by_day(batch: DataFrame, rows_per_file: int) -> DataFrame:
    """Route each day's rows to ceil(n_day / rows_per_file) tasks, so every task writes one file.

    A day is never forced into a single task (a busy day would become one huge file and
    one slow task), and a quiet day does not spread into one small file per task.  The
    per-day row counts are one row per day, small enough to broadcast.
    """
    per_day = batch.groupBy("ingest_day").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_files")
    )
    salted = batch.join(F.broadcast(per_day), "ingest_day").withColumn(
        "_salt", F.pmod(F.xxhash64("review_id"), F.col("_files"))
    )
    return salted.repartition("ingest_day", "_salt").drop("_files", "_salt")


def collapse_copies_pair(df: DataFrame) -> DataFrame:
    """Rows equal in (review_id, ingested_at) are identical copies; keep one."""
    return df.dropDuplicates(["review_id", "ingested_at"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_count) of every raw collection, repeats and nulls included."""
    common.start(spark)
    parts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, key_value, n_reviews): current-review keys without a user or business document."""
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, ["user_id", "business_id"])
    known_users = read_table(spark, data_dir, "user_docs").select("user_id")
    known_biz = read_table(spark, data_dir, "business_docs").select("business_id")
    # Aggregate first (partial counts), then anti-join the much smaller key lists.
    by_user = reviews.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    by_biz = reviews.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    users = by_user.join(known_users, "user_id", "left_anti").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("key_value"), "n_reviews"
    )
    biz = by_biz.join(known_biz, "business_id", "left_anti").select(
        F.lit("business").alias("kind"), F.col("business_id").alias("key_value"), "n_reviews"
    )
    return users.unionByName(biz)


def read_ratings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(seq, user, item, rating) per valid rating line; invalid lines are written to a quarantine."""
    common.start(spark)
    out = common.output_dir(spark, "read_ratings_csv", out_dir)
    parsed = lines.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return parsed.rows


def read_labels_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(item, name), one per item (lowest seq); invalid lines are written to a quarantine."""
    common.start(spark)
    out = common.output_dir(spark, "read_labels_csv", out_dir)
    parsed = lines.parse_label_lines(read_table(spark, data_dir, "label_lines"))
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return lines.first_label_per_item(parsed.rows)


# Reference queries (DuckDB) stating what the jobs above return.
CURRENT_REVIEWS_SQL = with_(sql.CURRENT_REVIEWS) + "SELECT * FROM current_reviews"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
)

ORPHAN_REVIEW_KEYS_SQL = with_(sql.CURRENT_REVIEWS) + """
SELECT 'user' AS kind, user_id AS key_value, count(*) AS n_reviews FROM current_reviews
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_docs WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*) FROM current_reviews
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM business_docs WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

VALID_RATING_LINES_SQL = with_(sql.RATINGS) + 'SELECT seq, "user", item, rating FROM rating_rows'

ITEM_LABELS_SQL = with_(sql.LABELS) + "SELECT item, name FROM labels"
