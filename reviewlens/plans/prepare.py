"""Preparation jobs: id dictionaries, integer rating triples, first ratings and the dense matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import work_dir
from reviewlens.operators import blocks
from reviewlens.operators.keys import assign_dense_ids
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_


def numbered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents plus user_int_id 1..N in byte-wise user_id order."""
    return assign_dense_ids(common.users(spark, data_dir), ["user_id"], "user_int_id")


def numbered_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business documents plus business_int_id 1..N in byte-wise business_id order."""
    return assign_dense_ids(common.businesses(spark, data_dir), ["business_id"], "business_int_id")


def number_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user dictionary: every user document with its dense id, stored as a table."""
    common.start(spark)
    out = common.output_dir(spark, "number_users", out_dir)
    numbered_users(spark, data_dir).write.mode("overwrite").parquet(f"{out}/user_ids")
    cols = ["user_id", "name", "fans", "friends", "review_count", "average_stars", "member_since", "user_int_id"]
    return spark.read.parquet(f"{out}/user_ids").select(*cols)


def number_businesses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The business dictionary (business_id, name, city, is_open, business_int_id), stored as a table."""
    common.start(spark)
    out = common.output_dir(spark, "number_businesses", out_dir)
    numbered_businesses(spark, data_dir).write.mode("overwrite").parquet(f"{out}/business_ids")
    return spark.read.parquet(f"{out}/business_ids").select("business_id", "name", "city", "is_open", "business_int_id")


def business_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item label table (item, name) from the business numbering; names kept exactly, null included."""
    common.start(spark)
    return numbered_businesses(spark, data_dir).select(F.col("business_int_id").alias("item"), "name")


def usable_reviews(reviews: DataFrame, user_ids: DataFrame, business_ids: DataFrame) -> DataFrame:
    """Current reviews with a reason column: null when usable, else why the review is dropped."""
    u = user_ids.select("user_id", F.col("user_int_id").alias("user"))
    b = business_ids.select("business_id", F.col("business_int_id").alias("item"))
    joined = reviews.join(u, "user_id", "left").join(b, "business_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("business_id").isNull(), F.lit("null business_id"))
        .when(F.col("user").isNull(), F.lit("unknown user_id"))
        .when(F.col("item").isNull(), F.lit("unknown business_id"))
        .when(F.col("stars").isNull(), F.lit("null stars"))
    )
    return joined.withColumn("drop_reason", reason)


def first_per_pair(reviews: DataFrame, keys: list[str], value: str = "stars", alias: str = "first") -> DataFrame:
    """Every row beside the ``value`` of its pair's earliest row (by date, then review_id).

    A partial aggregate finds the earliest row per pair and a many-to-one join brings it
    back.  The aggregate is stored first: both sides of the join are then plain shuffles, so
    Spark can split a pair that holds a large share of the rows.
    """
    earliest = reviews.groupBy(*keys).agg(F.min_by(F.col(value), F.struct("date", "review_id")).alias(alias))
    return reviews.join(common.written(earliest, work_dir(reviews.sparkSession, "first-per-pair")), keys)


def ratings_from_reviews(usable: DataFrame) -> DataFrame:
    """(review_id, user, item, rating): every usable review, rating from the pair's earliest review."""
    ok = usable.filter(F.col("drop_reason").isNull()).select("review_id", "user", "item", "stars", "date")
    return first_per_pair(ok, ["user", "item"], alias="rating").select("review_id", "user", "item", "rating")


def prepare_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integer (review_id, user, item, rating) triples from the current reviews.

    Writes both id dictionaries, the ratings table and a report of dropped reviews by
    reason under ``out_dir``; the dictionaries stay beside the ratings because any
    model trained on the triples is only meaningful with them.
    """
    common.start(spark)
    out = common.output_dir(spark, "prepare_ratings", out_dir)
    numbered_users(spark, data_dir).write.mode("overwrite").parquet(f"{out}/user_ids")
    numbered_businesses(spark, data_dir).write.mode("overwrite").parquet(f"{out}/business_ids")
    user_ids = spark.read.parquet(f"{out}/user_ids")
    business_ids = spark.read.parquet(f"{out}/business_ids")
    usable = usable_reviews(common.current_reviews(spark, data_dir, common.REVIEW_KEYS), user_ids, business_ids)
    usable.write.mode("overwrite").parquet(f"{out}/classified_reviews")
    classified = spark.read.parquet(f"{out}/classified_reviews")
    classified.filter(F.col("drop_reason").isNotNull()).groupBy("drop_reason").agg(
        F.count(F.lit(1)).alias("n_reviews")
    ).write.mode("overwrite").parquet(f"{out}/dropped")
    ratings_from_reviews(classified).write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings").select(
        "review_id", F.col("user").cast("int"), F.col("item").cast("int"), F.col("rating").cast("double")
    )


def first_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review with both keys, beside the stars of its pair's earliest review."""
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS).filter(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    return first_per_pair(reviews, ["user_id", "business_id"], alias="first_stars").select(
        "review_id", "user_id", "business_id", "stars", "first_stars"
    )


def _sample(spark: SparkSession, data_dir: str):
    """Sample businesses, reviews and user ids, each materialised once in the checkpoint folder.

    The grid job runs several actions (block sizing, block positions, the write); without
    this each of them would redo the latest-version reduction of the whole review log.
    """
    sb = common.sample_businesses(spark, data_dir).select("business_id").checkpoint(eager=True)
    sr = common.current_reviews(spark, data_dir, common.REVIEW_KEYS).join(sb, "business_id", "left_semi")
    sr = sr.checkpoint(eager=True)
    su = common.sample_users(spark, data_dir, sr).select("user_id").checkpoint(eager=True)
    return sb, sr, su


def _filling_reviews(sample_reviews: DataFrame, sample_user_ids: DataFrame) -> DataFrame:
    """Per sample pair, the earliest review with stars: (user_id, business_id, review_id, stars)."""
    rated = sample_reviews.filter(F.col("stars").isNotNull()).join(sample_user_ids, "user_id", "left_semi")
    first = F.min_by(F.struct("review_id", "stars"), F.struct("date", "review_id"))
    return rated.groupBy("user_id", "business_id").agg(first.alias("_f")).select(
        "user_id", "business_id", F.col("_f.review_id").alias("review_id"), F.col("_f.stars").alias("stars")
    )


def dense_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(user_id, business_id, stars) for every sample user and sample business, 0 when unrated.

    The grid is |users| x |businesses| by definition; it is produced block by block
    (see ``operators.blocks.dense_grid``) and written as a table.
    """
    common.start(spark)
    out = common.output_dir(spark, "dense_matrix", out_dir)
    sb, sr, su = _sample(spark, data_dir)
    values = _filling_reviews(sr, su).select(
        F.col("user_id").alias("user"), F.col("business_id").alias("item"), F.col("stars").alias("value")
    )
    grid = blocks.dense_grid(su.select(F.col("user_id").alias("user")), sb.select(F.col("business_id").alias("item")),
                             values, fill=0.0)
    grid.select(F.col("user").alias("user_id"), F.col("item").alias("business_id"), F.col("value").alias("stars")).write.mode(
        "overwrite"
    ).parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix")


def unconsumed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample reviews that fill no matrix cell: later or unrated reviews of a pair, and off-grid reviews."""
    common.start(spark)
    _, sr, su = _sample(spark, data_dir)
    consumed = _filling_reviews(sr, su).select("review_id")
    return sr.join(consumed, "review_id", "left_anti").select("review_id", "user_id", "business_id", "stars")


# Reference queries (DuckDB) stating what the jobs above return.
USER_DICTIONARY_SQL = with_(sql.USERS) + """
SELECT user_id, name, fans, friends, review_count, average_stars, member_since,
       CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS user_int_id
FROM users
"""

BUSINESS_DICTIONARY_SQL = with_(sql.BUSINESSES) + """
SELECT business_id, name, city, is_open,
       CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS business_int_id
FROM businesses
"""

BUSINESS_LABELS_SQL = with_(sql.BUSINESSES) + """
SELECT CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS item, name FROM businesses
"""

REVIEW_RATINGS_SQL = with_(sql.CURRENT_REVIEWS, sql.USERS, sql.BUSINESSES) + """
, uid AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS "user" FROM users)
, bid AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS item FROM businesses)
, usable AS (
  SELECT r.review_id, r.date, r.stars, u."user", b.item
  FROM current_reviews r JOIN uid u ON r.user_id = u.user_id JOIN bid b ON r.business_id = b.business_id
  WHERE r.stars IS NOT NULL
)
SELECT review_id, "user", item,
       first_value(stars) OVER (PARTITION BY "user", item ORDER BY date, review_id) AS rating
FROM usable
"""

FIRST_RATING_PER_PAIR_SQL = with_(sql.CURRENT_REVIEWS) + """
SELECT review_id, user_id, business_id, stars,
       first_value(stars) OVER (PARTITION BY user_id, business_id ORDER BY date, review_id) AS first_stars
FROM current_reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

_SAMPLE = with_(
    sql.CURRENT_REVIEWS, sql.BUSINESSES, sql.USERS, sql.SAMPLE_BUSINESSES, sql.SAMPLE_REVIEWS, sql.SAMPLE_USERS
) + """
, filling AS (
  SELECT user_id, business_id, arg_min(review_id, (date, review_id)) AS review_id,
         arg_min(stars, (date, review_id)) AS stars
  FROM sample_reviews
  WHERE stars IS NOT NULL AND user_id IN (SELECT user_id FROM sample_users)
  GROUP BY user_id, business_id
)
"""

DENSE_MATRIX_SQL = _SAMPLE + """
SELECT u.user_id, b.business_id, coalesce(f.stars, 0.0) AS stars
FROM sample_users u CROSS JOIN sample_businesses b
LEFT JOIN filling f ON f.user_id = u.user_id AND f.business_id = b.business_id
"""

UNCONSUMED_REVIEWS_SQL = _SAMPLE + """
SELECT review_id, user_id, business_id, stars FROM sample_reviews
WHERE review_id NOT IN (SELECT review_id FROM filling)
"""
