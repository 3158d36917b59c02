"""Jobs over the dates of reviews: stars before each review, bursts of reviews, reviewers in spans of days.

A business may hold a large share of all reviews, so its reviews are never sorted in one task.  They
are dealt by day first; what a day needs to know of the days before it comes from one row per
business and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import read_table

MICROS_A_DAY = 86_400_000_000
BURST_REVIEWS = 5
BURST_GAP = 4  # a burst's reviews follow each other at least this many times faster than usual

DEFAULT_SPANS = (*((date(year, 1, 1), date(year, 12, 31)) for year in range(2014, 2019)), (date(2014, 1, 1), date(2018, 12, 31)))


def utc_day(moment: Column) -> Column:
    """Days since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(moment) / MICROS_A_DAY).cast("int")


def _dated_reviews(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Current reviews of a business with the day and the microsecond of their date; stored, since days are joined back to them."""
    reviews = common.current_reviews(spark, data_dir, ["business_id", "stars", "date"]).where("business_id is not null")
    columns = ["review_id", "business_id", "stars", "date", utc_day(F.col("date")).alias("day"), F.unix_micros("date").alias("at")]
    return common.written(reviews.select(*columns), f"{common.output_dir(spark, job, None)}/reviews")


def stars_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, business_id, stars, n_before, mean_before): the ratings that a business had before each of its reviews.

    Only reviews with stars and a strictly earlier date count.
    """
    common.start(spark)
    reviews = _dated_reviews(spark, data_dir, "stars_before_review")
    earlier_days = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = reviews.groupBy("business_id", "day").agg(F.count("stars").alias("n"), F.sum("stars").alias("total"))
    before = days.select("business_id", "day", F.sum("n").over(earlier_days).alias("n_days"), F.sum("total").over(earlier_days).alias("total_days"))
    before = common.written(before, f"{common.output_dir(spark, 'stars_before_review', None)}/days")
    earlier = Window.partitionBy("business_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    placed = reviews.select("*", F.count("stars").over(earlier).alias("n_day"), F.sum("stars").over(earlier).alias("total_day")).join(before, ["business_id", "day"])
    n, total = (F.coalesce(f"{x}_days", F.lit(0)) + F.coalesce(f"{x}_day", F.lit(0)) for x in ("n", "total"))
    return placed.select("review_id", "business_id", "stars", n.alias("n_before"), F.when(n > 0, total / n).alias("mean_before"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, first_date, last_date, n_reviews, avg_stars): periods with reviews much faster than a business's usual pace.

    The usual gap is the time from its first to its last review, divided by its number of reviews less one.  A
    burst is a longest run of BURST_REVIEWS or more, each at most a quarter of that gap after the one before.
    """
    common.start(spark)
    out = common.output_dir(spark, "review_bursts", None)
    reviews = _dated_reviews(spark, data_dir, "review_bursts")
    by_day = Window.partitionBy("business_id").orderBy("day")
    whole = Window.partitionBy("business_id")
    days = reviews.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    paces = days.select(
        "business_id", "day", F.lag("last").over(by_day).alias("previous"), (F.max("last").over(whole) - F.min("first").over(whole)).alias("time"),
        F.sum("n").over(whole).alias("reviews"),
    )
    paces = common.written(paces, f"{out}/paces")
    within = Window.partitionBy("business_id", "day").orderBy("at", "review_id")
    gap = F.col("at") - F.coalesce(F.lag("at").over(within), "previous")
    # Whole numbers, so that a gap of exactly a quarter counts.
    slow = (gap * BURST_GAP).cast("decimal(38,0)") * (F.col("reviews") - 1) > F.col("time")
    starts = F.coalesce(slow, F.lit(True)).cast("int")
    marked = reviews.join(paces, ["business_id", "day"]).withColumn("starts", starts).withColumn("run_of_day", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    marked = common.written(marked.select("business_id", "day", "date", "stars", "starts", "run_of_day"), f"{out}/runs")
    runs = marked.groupBy("business_id", "day").agg(F.sum("starts").alias("n"))
    runs = common.written(runs.select("business_id", "day", F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("runs_before")), f"{out}/days")
    grouped = marked.join(runs, ["business_id", "day"]).groupBy("business_id", (F.col("runs_before") + F.col("run_of_day")).alias("run"))
    found = grouped.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))
    return found.where(F.col("n_reviews") >= BURST_REVIEWS).drop("run")


def store_daily_reviewers(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store a sketch of the users who wrote reviews on each day (day, reviewers); its size doesn't grow with them."""
    reviews = read_table(spark, data_dir, "review_docs").where("user_id is not null")
    days = reviews.groupBy(F.date_from_unix_date(utc_day(F.col("date"))).alias("day")).agg(F.hll_sketch_agg("user_id", 14).alias("reviewers"))
    days.write.mode("overwrite").parquet(path)


def reviewers_between(days: DataFrame, spans: Sequence[tuple[date, date]]) -> DataFrame:
    """(first_day, last_day, approx_users) for each distinct span, both days included, from the stored sketches ``days``."""
    asked = days.sparkSession.createDataFrame(sorted(set(spans)), "first_day date, last_day date")
    merged = asked.join(days, F.col("day").between(F.col("first_day"), F.col("last_day")), "left").groupBy("first_day", "last_day")
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("reviewers")), F.lit(0)).alias("approx_users"))


def reviewers_between_days(
    spark: SparkSession, data_dir: str, spans: Sequence[tuple[date, date]] = DEFAULT_SPANS, out_dir: str | None = None
) -> DataFrame:
    """(first_day, last_day, approx_users): estimated distinct reviewers in spans of UTC days, within about 2 %.

    The reviews are read once, for the daily sketches; any span is answered from these.
    """
    common.start(spark)
    path = f"{common.output_dir(spark, 'reviewers_between_days', out_dir)}/daily_reviewers"
    store_daily_reviewers(spark, data_dir, path)
    return reviewers_between(spark.read.parquet(path), spans)


# Reference queries (DuckDB) stating what the jobs above return.
STARS_BEFORE_REVIEW_SQL = with_(sql.CURRENT_REVIEWS) + """
SELECT r.review_id, r.business_id, r.stars, count(e.stars) AS n_before, avg(e.stars) AS mean_before
FROM current_reviews r LEFT JOIN current_reviews e ON e.business_id = r.business_id AND e.date < r.date
WHERE r.business_id IS NOT NULL
GROUP BY r.review_id, r.business_id, r.stars
"""

REVIEW_BURSTS_SQL = with_(sql.CURRENT_REVIEWS) + """
, ordered AS (
  SELECT business_id, date, stars, review_id, epoch_us(date) AS at,
         epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY business_id ORDER BY date, review_id) AS gap,
         count(*) OVER (PARTITION BY business_id) AS n,
         max(epoch_us(date)) OVER (PARTITION BY business_id) - min(epoch_us(date)) OVER (PARTITION BY business_id) AS time
  FROM current_reviews WHERE business_id IS NOT NULL
)
, runs AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR CAST(gap AS HUGEINT) * 4 * (n - 1) > time)
            OVER (PARTITION BY business_id ORDER BY date, review_id ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
)
SELECT business_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM runs GROUP BY business_id, run HAVING count(*) >= 5
"""
