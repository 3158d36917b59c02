"""Inputs shared by many jobs: current reviews, parsed ratings and labels, the sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import configure, work_dir
from reviewlens.functions.text import fold_city
from reviewlens.operators.documents import collapse_copies, latest_version
from reviewlens.sources import lines
from reviewlens.sources.tables import read_table, written

SAMPLE_CITY = "montreal"


def start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business documents with identical re-deliveries collapsed."""
    return collapse_copies(read_table(spark, data_dir, "business_docs"), "business_id")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents with identical re-deliveries collapsed."""
    return collapse_copies(read_table(spark, data_dir, "user_docs"), "user_id")


# Review columns most jobs need; the free text is by far the widest column and is left out.
REVIEW_KEYS = ["review_id", "user_id", "business_id", "stars", "date", "ingested_at"]


def current_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The latest version (greatest ingested_at) of every review_id.

    ``columns`` selects what to carry.  The projection happens before the reduction
    because Catalyst cannot prune fields out of the aggregated struct: without it the
    shuffle would move every review's text even when the job needs only its keys.
    """
    raw = read_table(spark, data_dir, "review_docs")
    if columns is not None:
        keep = ["review_id", "ingested_at"] + [c for c in columns if c not in ("review_id", "ingested_at")]
        raw = raw.select(*keep)
    return latest_version(raw, "review_id", "ingested_at")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: valid rating lines, one (user, item, rating) per pair from its lowest seq."""
    parsed = lines.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return lines.first_line_per_pair(parsed.rows)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item labels: valid CSV label lines, one name per item from its lowest seq."""
    parsed = lines.parse_label_lines(read_table(spark, data_dir, "label_lines"))
    return lines.first_label_per_item(parsed.rows)


def in_sample_city(city_col=None):
    return fold_city(F.col("city") if city_col is None else city_col) == F.lit(SAMPLE_CITY)


def sample_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose folded city is the sample city (repeats collapsed)."""
    return businesses(spark, data_dir).filter(in_sample_city())


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews of sample businesses (a semi-join: each review at most once)."""
    sb = sample_businesses(spark, data_dir).select("business_id")
    return current_reviews(spark, data_dir, REVIEW_KEYS).join(sb, "business_id", "left_semi")


def sample_users(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    """User documents (repeats collapsed) that wrote at least one sample review."""
    reviews = reviews if reviews is not None else sample_reviews(spark, data_dir)
    authors = reviews.select("user_id").filter(F.col("user_id").isNotNull())
    return users(spark, data_dir).join(authors, "user_id", "left_semi")
