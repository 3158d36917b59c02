"""Selections and the consistent sample: sample businesses, their reviews, their authors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import fold_city
from reviewlens.operators.documents import delete_where, latest_version, not_in
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import overwrite_safely, read_table


def sample_related(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sample reviews (review_id, user_id, business_id, stars) of the sample-city businesses.

    Writes three tables under ``out_dir``: sample businesses, sample reviews and sample
    users.  Both steps are semi-joins, so a business or user appears at most once however
    many reviews point at it.
    """
    common.start(spark)
    out = common.output_dir(spark, "sample_related", out_dir)
    common.sample_businesses(spark, data_dir).write.mode("overwrite").parquet(f"{out}/businesses")
    sb = spark.read.parquet(f"{out}/businesses").select("business_id")
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS).join(sb, "business_id", "left_semi")
    reviews.select("review_id", "user_id", "business_id", "stars", "date").write.mode("overwrite").parquet(
        f"{out}/reviews"
    )
    sample = spark.read.parquet(f"{out}/reviews")
    common.sample_users(spark, data_dir, sample).write.mode("overwrite").parquet(f"{out}/users")
    return sample.select("review_id", "user_id", "business_id", "stars")


def sample_for_city(spark: SparkSession, data_dir: str, city: str = "Toronto", out_dir: str | None = None) -> DataFrame:
    """(kind, id, user_id, business_id, stars): a city's businesses, their current reviews and these reviews' authors.

    The whole documents are written as three tables under ``out_dir``.
    """
    common.start(spark)
    out = common.output_dir(spark, "sample_for_city", out_dir)

    matching = fold_city(F.col("city")) == fold_city(F.lit(city))
    businesses = common.written(common.businesses(spark, data_dir).filter(matching), f"{out}/businesses")
    # Only reviews that named one of these businesses in some version are compared in full.
    log, keys = read_table(spark, data_dir, "review_docs"), businesses.select("business_id")
    ever = log.join(log.join(keys, "business_id", "left_semi").select("review_id"), "review_id", "left_semi")
    reviews = common.written(latest_version(ever, "review_id", "ingested_at").join(keys, "business_id", "left_semi"), f"{out}/reviews")
    users = common.written(common.sample_users(spark, data_dir, reviews), f"{out}/users")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("user_id", "string"), ("business_id", "string"), ("stars", "double"))]
    return (
        businesses.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), *none)
        .unionByName(reviews.select(F.lit("review").alias("kind"), F.col("review_id").alias("id"), "user_id", "business_id", "stars"))
        .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), *none))
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, name, fans, n_sample_reviews) for the authors of sample reviews."""
    common.start(spark)
    counts = (
        common.sample_reviews(spark, data_dir)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_sample_reviews"))
    )
    return common.users(spark, data_dir).join(counts, "user_id").select("user_id", "name", "fans", "n_sample_reviews")


def count_sample_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row (n_distinct, n_rows) over the sample-city business rows, repeats included."""
    common.start(spark)
    rows = read_table(spark, data_dir, "business_docs").filter(common.in_sample_city())
    return rows.agg(F.count_distinct("business_id").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows"))


def filter_city_exact(spark: SparkSession, data_dir: str, city: str = "Montreal") -> DataFrame:
    """Business rows whose city equals ``city`` exactly (case, accents and spaces count)."""
    common.start(spark)
    df = read_table(spark, data_dir, "business_docs")
    return df.filter(F.col("city") == F.lit(city)).select("business_id", "name", "city", "state")


def businesses_in_state(spark: SparkSession, data_dir: str, state: str = "QC") -> DataFrame:
    """Business rows whose state equals ``state`` exactly (repeats kept, null never matches)."""
    common.start(spark)
    df = read_table(spark, data_dir, "business_docs")
    return df.filter(F.col("state") == F.lit(state)).select("business_id", "name", "city", "state")


def users_with_many_fans(spark: SparkSession, data_dir: str, bound: int = 200) -> DataFrame:
    """User rows with strictly more than ``bound`` fans; null fans never qualify."""
    common.start(spark)
    df = read_table(spark, data_dir, "user_docs")
    return df.filter(F.col("fans") > F.lit(bound)).select("user_id", "name", "fans")


def cross_pair_count(spark: SparkSession, data_dir: str, state: str = "QC", bound: int = 200) -> DataFrame:
    """Number of (business in ``state``, user with > ``bound`` fans) pairs, from the two counts.

    The pair count is the product of the two row counts; no pair is materialised.
    """
    common.start(spark)
    b = read_table(spark, data_dir, "business_docs").filter(F.col("state") == F.lit(state))
    u = read_table(spark, data_dir, "user_docs").filter(F.col("fans") > F.lit(bound))
    counts = b.agg(F.count(F.lit(1)).alias("n")).select(F.lit("b").alias("side"), "n").unionByName(
        u.agg(F.count(F.lit(1)).alias("n")).select(F.lit("u").alias("side"), "n")
    )
    # Two one-row aggregates folded into one row; no pair is materialised.
    folded = counts.groupBy().agg(
        F.sum(F.when(F.col("side") == "b", F.col("n"))).alias("n_businesses"),
        F.sum(F.when(F.col("side") == "u", F.col("n"))).alias("n_users"),
    )
    return folded.select(
        (F.col("n_businesses") * F.col("n_users")).cast("bigint").alias("pairs"),
        F.col("n_businesses").cast("bigint"), F.col("n_users").cast("bigint"),
    )


def delete_closed_businesses(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Business rows except closed ones (is_open = 0); a missing flag keeps the row.

    The filtered rows replace ``table`` (by default a working copy of business_docs) from
    itself: they are staged completely before the old table is swapped out.
    """
    common.start(spark)
    if table is None:
        table = common.output_dir(spark, "delete_closed_businesses", None) + "/businesses"
        read_table(spark, data_dir, "business_docs").write.parquet(table)
    current = spark.read.parquet(table)
    kept = delete_where(current, F.col("is_open") == F.lit(0))
    return overwrite_safely(kept, table).select("business_id", "name", "city", "is_open")


def review_of_user_for_business(
    spark: SparkSession, data_dir: str, user_id: str | None = None, business_id: str | None = None
) -> DataFrame:
    """Current reviews whose user_id and business_id both equal the parameters.

    Without parameters the pair of the most recently ingested review with both keys is used.
    """
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS)
    if user_id is None or business_id is None:
        pick = (
            reviews.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .orderBy(F.col("ingested_at").desc(), F.col("review_id"))
            .select("user_id", "business_id")
            .first()
        )
        if pick is None:
            return reviews.select("review_id", "user_id", "business_id", "stars", "date").limit(0)
        user_id, business_id = pick["user_id"], pick["business_id"]
    cond = (F.col("user_id") == F.lit(user_id)) & (F.col("business_id") == F.lit(business_id))
    # Only reviews that had the pair in some version can have it in their latest one.
    log = read_table(spark, data_dir, "review_docs").select(*common.REVIEW_KEYS)
    ever = log.join(log.filter(cond).select("review_id"), "review_id", "left_semi")
    return latest_version(ever, "review_id", "ingested_at").filter(cond).select("review_id", "user_id", "business_id", "stars", "date")


def reviews_excluding_businesses(
    spark: SparkSession, data_dir: str, business_ids: Sequence[str] | None = None
) -> DataFrame:
    """Review rows whose business_id is null or none of ``business_ids`` (null-safe NOT IN).

    Without a list, the sample-city businesses are excluded.
    """
    common.start(spark)
    df = read_table(spark, data_dir, "review_docs")
    if business_ids is None:
        sb = common.sample_businesses(spark, data_dir).select("business_id")
        kept = df.join(sb, "business_id", "left_anti")
    else:
        kept = df.filter(not_in(F.col("business_id"), list(business_ids)))
    return kept.select("review_id", "business_id", "ingested_at")


# Reference queries (DuckDB) stating what the jobs above return.
_SAMPLE = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES, sql.USERS, sql.SAMPLE_BUSINESSES, sql.SAMPLE_REVIEWS)

SAMPLE_REVIEWS_SQL = _SAMPLE + "SELECT review_id, user_id, business_id, stars FROM sample_reviews"

SAMPLE_USERS_SQL = _SAMPLE + """
SELECT u.user_id, u.name, u.fans, c.n AS n_sample_reviews
FROM users u JOIN (
  SELECT user_id, count(*) AS n FROM sample_reviews WHERE user_id IS NOT NULL GROUP BY user_id
) c ON u.user_id = c.user_id
"""

COUNT_SAMPLE_BUSINESSES_SQL = """
SELECT count(DISTINCT business_id) AS n_distinct, count(*) AS n_rows FROM business_docs
WHERE lower(strip_accents(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) = 'montreal'
"""

CITY_EXACT_SQL = "SELECT business_id, name, city, state FROM business_docs WHERE city = 'Montreal'"

STATE_EXACT_SQL = "SELECT business_id, name, city, state FROM business_docs WHERE state = 'QC'"

MANY_FANS_SQL = "SELECT user_id, name, fans FROM user_docs WHERE fans > 200"

CROSS_PAIR_COUNT_SQL = """
SELECT b.n * u.n AS pairs, b.n AS n_businesses, u.n AS n_users
FROM (SELECT count(*) AS n FROM business_docs WHERE state = 'QC') b,
     (SELECT count(*) AS n FROM user_docs WHERE fans > 200) u
"""

OPEN_OR_UNKNOWN_BUSINESSES_SQL = """
SELECT business_id, name, city, is_open FROM business_docs WHERE is_open IS NULL OR is_open <> 0
"""

REVIEWS_OUTSIDE_SAMPLE_SQL = with_(sql.BUSINESSES, sql.SAMPLE_BUSINESSES) + """
SELECT review_id, business_id, ingested_at FROM review_docs
WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM sample_businesses)
"""

LATEST_PAIR_REVIEWS_SQL = with_(sql.CURRENT_REVIEWS) + """
, pick AS (
  SELECT user_id, business_id FROM current_reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  ORDER BY ingested_at DESC, review_id LIMIT 1
)
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.date
FROM current_reviews r JOIN pick p ON r.user_id = p.user_id AND r.business_id = p.business_id
"""
