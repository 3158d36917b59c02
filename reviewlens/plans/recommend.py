"""Recommendation jobs: candidates, named top-10 lists for every user, reports."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import model as als
from reviewlens.operators import recommend as rec
from reviewlens.operators import scoring
from reviewlens.operators.blocks import top_k_by_dot
from reviewlens.operators.fold_in import fold_in_users
from reviewlens.operators.keys import assign_dense_ids
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.plans.ingest import merged_businesses, parse_feed
from reviewlens.plans.prepare import usable_reviews
from reviewlens.sources import report
from reviewlens.sources.tables import load_if_empty

TOP_K = 10


def _stored_ratings(spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None) -> DataFrame:
    """R, parsed once and written for the steps that read it."""
    path = f"{common.output_dir(spark, job, out_dir)}/ratings"
    common.ratings(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def candidates_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item): every item of R the user has not rated."""
    common.start(spark)
    return rec.candidates_unseen(_stored_ratings(spark, data_dir, "candidates_unseen"))


def candidates_rated_by_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item): every item of R rated by some other user, rated or not by the user."""
    common.start(spark)
    return rec.candidates_rated_by_others(_stored_ratings(spark, data_dir, "candidates_rated_by_others"))


def _implicit_factors(ratings: DataFrame):
    fitted = als.train_implicit(ratings)
    return als.user_factors(fitted), als.item_factors(fitted)


def _recommend_from_lines(
    spark: SparkSession, data_dir: str, candidates: str, job: str, out_dir: str | None
) -> DataFrame:
    out = common.output_dir(spark, job, out_dir)
    ratings = common.ratings(spark, data_dir)
    ratings.write.mode("overwrite").parquet(f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    users, items = _implicit_factors(ratings)
    recs = rec.recommend_all(ratings, users, items, common.labels(spark, data_dir), TOP_K, candidates)
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    stored = spark.read.parquet(f"{out}/recommendations")
    report.write_report(report.format_report(stored), f"{out}/report")
    return stored


def recommend_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(user, rank, item, score, name, mse): ten named unseen items per user from implicit ALS.

    Writes the recommendations table and the text report under ``out_dir``.
    """
    common.start(spark)
    return _recommend_from_lines(spark, data_dir, rec.UNSEEN, "recommend_all", out_dir)


def recommend_all_rated_by_others(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like recommend_all, with candidates rated by another user (rated items included)."""
    common.start(spark)
    return _recommend_from_lines(spark, data_dir, rec.RATED_BY_OTHERS, "recommend_all_rated_by_others", out_dir)


def recommend_for_user(
    spark: SparkSession, data_dir: str, user: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """(rank, item, score, name) for one user (default: the smallest user id of R).

    The model is trained on all of R exactly as for every user, so the rows equal that
    user's rows of recommend_all; only the user's own blocks are scored.
    """
    common.start(spark)
    out = common.output_dir(spark, "recommend_for_user", out_dir)
    common.ratings(spark, data_dir).write.mode("overwrite").parquet(f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    if user is None:
        first = ratings.agg(F.min("user").alias("u")).first()
        user = first["u"] if first and first["u"] is not None else 0
    users, items = _implicit_factors(ratings)
    return rec.recommend_for_user(int(user), ratings, users, items, common.labels(spark, data_dir), TOP_K)


def recommend_for_users(
    spark: SparkSession, data_dir: str, users: list[int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """(user, rank, item, score, name) for a list of users (default: all who rated the most-rated item).

    The model is trained on all of R, so the rows equal these users' rows of recommend_all.
    """
    common.start(spark)
    ratings = _stored_ratings(spark, data_dir, "recommend_for_users", out_dir)
    if users is None:
        most_rated = ratings.groupBy("item").count().orderBy(F.desc("count"), "item").limit(1)
        chosen = ratings.join(F.broadcast(most_rated), "item", "left_semi").select("user")
    else:
        chosen = spark.createDataFrame([(int(u),) for u in users], "user int")
    user_factors, item_factors = _implicit_factors(ratings)
    top = rec.top_k_for_users(chosen, ratings, user_factors, item_factors, TOP_K)
    return rec.attach_labels(top, common.labels(spark, data_dir)).select("user", "rank", "item", "score", "name")


def recommend_all_explicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(user, rank, item, score, name, mse): ten named unseen items per user with the highest predicted stars.

    ``mse`` is the model's error over all ratings, the same in every row.  The model is saved.
    """
    common.start(spark)
    out = common.output_dir(spark, "recommend_all_explicit", out_dir)
    ratings = _stored_ratings(spark, data_dir, "recommend_all_explicit", out)
    fitted = als.train_explicit(ratings)
    als.save_model(fitted, f"{out}/model", als.EXPLICIT)
    users, items = als.user_factors(fitted), als.item_factors(fitted)
    top = rec.attach_labels(rec.top_k_per_user(ratings, users, items, TOP_K), common.labels(spark, data_dir))
    error = scoring.mse(scoring.score_pairs(users, items, ratings)).first()["mse"]
    return top.select("user", "rank", "item", "score", "name", F.lit(error).alias("mse"))


class ReviewRatings(NamedTuple):
    """Ratings made of reviews, with the tables that lead back to the string ids; all stored."""

    user_ids: DataFrame
    business_ids: DataFrame
    reviewed: DataFrame  # (user, item) of every review, with stars or not
    ratings: DataFrame  # (user, item, rating, date) of each pair's earliest review with stars


def _ratings_of_reviews(users: DataFrame, businesses: DataFrame, reviews: DataFrame, out: str) -> ReviewRatings:
    user_ids = common.written(assign_dense_ids(users, ["user_id"], "user_int_id"), f"{out}/user_ids")
    business_ids = common.written(assign_dense_ids(businesses, ["business_id"], "business_int_id"), f"{out}/business_ids")
    classified = common.written(usable_reviews(reviews, user_ids, business_ids), f"{out}/classified_reviews")
    earliest = F.min_by(F.struct(F.col("stars").alias("rating"), "date"), F.struct("date", "review_id"))
    pairs = classified.filter(F.col("drop_reason").isNull()).groupBy("user", "item").agg(earliest.alias("first"))
    ratings = common.written(pairs.select("user", "item", "first.rating", "first.date"), f"{out}/ratings")
    reviewed = classified.filter(F.col("user").isNotNull() & F.col("item").isNotNull()).select("user", "item").distinct()
    return ReviewRatings(user_ids, business_ids, reviewed, ratings)


def _all_ratings_of_reviews(spark: SparkSession, data_dir: str, out: str) -> ReviewRatings:
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS)
    # Of the documents only ids and names are numbered, sorted and stored.
    users, businesses = common.users(spark, data_dir).select("user_id", "name"), common.businesses(spark, data_dir).select("business_id", "name")
    return _ratings_of_reviews(users, businesses, reviews, out)


def _recommend_unreviewed(made: ReviewRatings, out: str) -> DataFrame:
    """(user, rank, item, score): ten unreviewed businesses per user with a rating; the implicit model is saved."""
    fitted = als.train_implicit(made.ratings)
    als.save_model(fitted, f"{out}/model", als.IMPLICIT)
    # A review without stars is no rating, but its business is still not recommended to its author.
    return rec.top_k_per_user(made.ratings, als.user_factors(fitted), als.item_factors(fitted), TOP_K, exclude=made.reviewed)


def recommend_businesses_from_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(user_id, rank, business_id, score, name): ten unreviewed businesses per reviewing user.

    Ratings come from the current reviews through the id dictionaries, one per pair
    (that of its earliest review).  The dictionaries are stored beside the model
    and the recommendations table is written under ``out_dir``.
    """
    common.start(spark)
    out = common.output_dir(spark, "recommend_businesses_from_reviews", out_dir)
    made = _all_ratings_of_reviews(spark, data_dir, out)
    named = (
        _recommend_unreviewed(made, out)
        .join(made.user_ids.select(F.col("user_int_id").alias("user"), "user_id"), "user")
        .join(made.business_ids.select(F.col("business_int_id").alias("item"), "business_id", "name"), "item")
        .select("user_id", "rank", "business_id", "score", "name")
    )
    return common.written(named, f"{out}/recommendations")


def _by_popularity(ratings: DataFrame, out: str) -> DataFrame:
    """(item, raters, place): every rated item with its number of users, and its place from 1 by that number, then item."""
    raters = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("raters")).withColumn("fewer", -F.col("raters"))
    return common.written(assign_dense_ids(raters, ["fewer", "item"], "place").drop("fewer"), f"{out}/popularity")


def _popular_for(users: DataFrame, reviewed: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """(user, rank, item, score): the k most popular items that each of ``users`` (user) has not reviewed.

    Of the first k + n places, a user who reviewed n items has at least k left, so no user meets more places than that.
    """
    own = reviewed.join(users, "user", "left_semi").join(popular, "item").select("user", "place")
    counted = users.join(own.groupBy("user").agg(F.count(F.lit(1)).alias("n")), "user", "left")
    places = counted.select("user", F.explode(F.sequence(F.lit(1), (k + F.coalesce("n", F.lit(0))).cast("int"))).alias("place"))
    rank = F.row_number().over(Window.partitionBy("user").orderBy("place"))
    free = places.join(own, ["user", "place"], "left_anti").withColumn("rank", rank).filter(F.col("rank") <= k)
    return free.join(popular, "place").select("user", "rank", "item", F.col("raters").cast("double").alias("score"))


def recommend_to_every_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(user_id, user_name, rank, business_id, business_name, score, source): ten unreviewed businesses per registered user.

    Users with a rating get the model's choice (source 'model'), the others the businesses that most users
    rated (source 'popular', the score being their number).  The table is written under ``out_dir``.
    """
    common.start(spark)
    out = common.output_dir(spark, "recommend_to_every_user", out_dir)
    made = _all_ratings_of_reviews(spark, data_dir, out)
    chosen = _recommend_unreviewed(made, out).withColumn("source", F.lit("model"))
    others = made.user_ids.select(F.col("user_int_id").alias("user")).join(made.ratings, "user", "left_anti")
    popular = _popular_for(others, made.reviewed, _by_popularity(made.ratings, out), TOP_K).withColumn("source", F.lit("popular"))
    named = (
        chosen.unionByName(popular)
        .join(made.user_ids.select(F.col("user_int_id").alias("user"), "user_id", F.col("name").alias("user_name")), "user")
        .join(made.business_ids.select(F.col("business_int_id").alias("item"), "business_id", F.col("name").alias("business_name")), "item")
        .select("user_id", "user_name", "rank", "business_id", "business_name", "score", "source")
    )
    return common.written(named, f"{out}/recommendations")


def evaluate_top_ten(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row (n_users, model_hits, popular_hits): how often a top ten holds the business a user rated last.

    That business is held out for every user with two or more.  The implicit model, trained on the remaining
    pairs, is compared with the list of the businesses that most users rated.
    """
    common.start(spark)
    out = common.output_dir(spark, "evaluate_top_ten", out_dir)
    ratings = _all_ratings_of_reviews(spark, data_dir, out).ratings
    last = ratings.groupBy("user").agg(F.max(F.struct("date", "item")).alias("last"), F.count(F.lit(1)).alias("n"))
    held = common.written(last.filter("n > 1").select("user", "last.item"), f"{out}/held_out")
    rest = common.written(ratings.join(held, ["user", "item"], "left_anti"), f"{out}/remaining")
    users, items = _implicit_factors(rest)
    chosen = rec.top_k_for_users(held, rest, users, items, TOP_K).select("user", "item", F.lit(1).alias("chosen"))
    # The popular list holds the business if fewer than ten places before it are not the user's own.
    popular = _by_popularity(rest, out).select("item", "place")
    placed = held.join(popular, "item")
    own = rest.join(popular, "item").select("user", F.col("place").alias("own_place")).join(placed, "user").filter("own_place < place")
    before = own.groupBy("user").agg(F.count(F.lit(1)).alias("own_before"))
    listed = placed.join(before, "user", "left").filter(F.col("place") - F.coalesce("own_before", F.lit(0)) <= TOP_K)
    hits = held.join(chosen, ["user", "item"], "left").join(listed.select("user", F.lit(1).alias("listed")), "user", "left")
    return hits.agg(F.count(F.lit(1)).alias("n_users"), F.count("chosen").alias("model_hits"), F.count("listed").alias("popular_hits"))


def fold_in_new_users(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2018, 1, 1, tzinfo=timezone.utc), out_dir: str | None = None
) -> DataFrame:
    """(user_id, rank, business_id, name, score): ten unreviewed businesses for each user whose first rating is not before ``cut``.

    The implicit model is trained on the ratings before ``cut`` and stored beside the id dictionaries.
    New users get factors from the stored model and their own ratings; it is not trained again.
    """
    common.start(spark)
    out = common.output_dir(spark, "fold_in_new_users", out_dir)
    made = _all_ratings_of_reviews(spark, data_dir, out)
    before = F.col("date") < F.lit(cut)
    als.save_model(als.train_implicit(made.ratings.where(before)), f"{out}/model", als.IMPLICIT)
    items = als.item_factors(als.load_model(f"{out}/model"))
    new = made.ratings.join(made.ratings.where(before).select("user"), "user", "left_anti")
    users = common.written(fold_in_users(new, items, als.IMPLICIT), f"{out}/new_user_factors")
    top = top_k_by_dot(users, items, TOP_K, exclude=made.reviewed.join(users, "user", "left_semi"))
    return (
        top.join(made.user_ids.select(F.col("user_int_id").alias("user"), "user_id"), "user")
        .join(made.business_ids.select(F.col("business_int_id").alias("item"), "business_id", "name"), "item")
        .select("user_id", "rank", "business_id", "name", "score")
    )


def reviews_to_report_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain: load, sample, number, prepare, train, recommend, name, report.

    1. Load the business feed into a fresh businesses table (only when empty) and merge
       it over the stored business documents.
    2. Sample: sample-city businesses, their current reviews, and those reviews' authors.
    3. Number sample users and businesses densely; prepare integer ratings.
    4. Train implicit ALS; recommend ten named unseen businesses per user.
    5. Write the recommendations and the text report.
    Returns (user_id, rank, business_id, score, name, mse).
    """
    common.start(spark)
    out = common.output_dir(spark, "reviews_to_report_end_to_end", out_dir)
    feed = parse_feed(spark, data_dir, f"{out}/checked_feed")
    load_if_empty(feed.rows.drop("seq"), f"{out}/loaded_feed")
    merged = merged_businesses(common.businesses(spark, data_dir), feed.rows)
    merged.write.mode("overwrite").parquet(f"{out}/businesses")
    businesses = spark.read.parquet(f"{out}/businesses")
    sample_biz = businesses.filter(common.in_sample_city())
    common.current_reviews(spark, data_dir, common.REVIEW_KEYS).join(
        sample_biz.select("business_id"), "business_id", "left_semi"
    ).write.mode("overwrite").parquet(f"{out}/sample_reviews")
    sample_reviews = spark.read.parquet(f"{out}/sample_reviews")
    sample_users = common.users(spark, data_dir).join(
        sample_reviews.select("user_id").filter(F.col("user_id").isNotNull()), "user_id", "left_semi"
    )
    made = _ratings_of_reviews(sample_users, sample_biz, sample_reviews, out)
    users, items = _implicit_factors(made.ratings)
    labels = made.business_ids.select(F.col("business_int_id").alias("item"), "name")
    recs = rec.recommend_all(made.ratings, users, items, labels, TOP_K, exclude=made.reviewed)
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    stored = spark.read.parquet(f"{out}/recommendations")
    report.write_report(report.format_report(stored), f"{out}/report")
    return (
        stored.join(made.user_ids.select(F.col("user_int_id").alias("user"), "user_id"), "user")
        .join(made.business_ids.select(F.col("business_int_id").alias("item"), "business_id"), "item")
        .select("user_id", "rank", "business_id", "score", "name", "mse")
    )


# Reference queries (DuckDB) stating what the candidate jobs return.
CANDIDATES_UNSEEN_SQL = with_(sql.RATINGS) + """
SELECT u."user", i.item
FROM (SELECT DISTINCT "user" FROM ratings) u CROSS JOIN (SELECT DISTINCT item FROM ratings) i
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r."user" = u."user" AND r.item = i.item)
"""

CANDIDATES_RATED_BY_OTHERS_SQL = with_(sql.RATINGS) + """
SELECT DISTINCT u."user", r.item
FROM (SELECT DISTINCT "user" FROM ratings) u JOIN ratings r ON r."user" <> u."user"
"""
