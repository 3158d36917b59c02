"""Full-text search of reviews: a stored word index, and searches that read only the words they need."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import words
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_

SEARCHES = ("cold soup", "friendly staff", "crème brûlée")
TOP_K = 10
REPEATS, LENGTH = 1.2, 0.75  # how soon repeats of a word stop to count (k1), and how much long reviews lose (b)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct word of each review (review, words), with its repeats and the review's length."""
    for batch in batches:
        found = batch.column("words")
        row = pc.list_parent_indices(found)
        length = found.value_lengths().take(row)
        table = pa.table({"review": batch.column("review").take(row), "length": length, "word": found.flatten()})
        counted = table.group_by(["word", "review", "length"]).aggregate([([], "count_all")]).rename_columns(["word", "review", "length", "repeats"])
        # In order, so that the shuffle compresses well.
        yield from counted.sort_by([("word", "ascending"), ("review", "ascending")]).cast(pa.schema([("word", pa.string()), ("review", pa.int64()), ("length", pa.int32()), ("repeats", pa.int32())])).to_batches()


def index_reviews(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store for every word of the current reviews where it occurs, sorted by word, and the number and mean length of the reviews.

    Places name a review by a number; the table of reviews leads from it to the ids.
    """
    reviews = common.current_reviews(spark, data_dir, ["business_id", "text"]).select("review_id", "business_id", words(F.col("text")).alias("words"))
    reviews = common.written(reviews.where(F.size("words") > 0).withColumn("review", F.monotonically_increasing_id()), f"{path}/reviews")
    reviews.agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(F.size("words")).alias("mean_length")).write.mode("overwrite").parquet(f"{path}/totals")
    places = reviews.select("review", "words").mapInArrow(_word_counts, "word string, review long, length int, repeats int")
    # Sorted, so that a search skips the files and row groups of other words; a very common word may fill many files.
    places.repartitionByRange("word", "review").sortWithinPartitions("word", "review").write.mode("overwrite").parquet(f"{path}/places")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], k: int = TOP_K) -> DataFrame:
    """(search, rank, review_id, business_id, score): the ``k`` best reviews for each search, from a stored index.

    A review needs one of the words; rare words, repeats and short reviews raise the score (BM25).
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = [row["word"] for row in asked.select("word").distinct().collect()]
    places = spark.read.parquet(f"{path}/places").where(F.col("word").isin(wanted))
    totals = spark.read.parquet(f"{path}/totals")
    known = places.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weights = known.crossJoin(F.broadcast(totals)).select("word", "mean_length", F.log(1 + (F.col("n_reviews") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    f = F.col("repeats")
    part = F.col("weight") * (REPEATS + 1) * f / (f + REPEATS * (1 - LENGTH) + REPEATS * LENGTH * F.col("length") / F.col("mean_length"))
    found = places.join(F.broadcast(weights), "word").join(F.broadcast(asked), "word")  # a row for each word searched for
    # Added in the order of the words, so that equal reviews get equal scores.
    parts = F.array_sort(F.collect_list(F.struct("word", part.alias("part"))))
    scored = found.groupBy("search", "review").agg(F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
    # Only the best reviews, with all that are equal to the last of them, are looked up.
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("search").orderBy(F.desc("score")))).where(F.col("place") <= k)
    named = best.join(spark.read.parquet(f"{path}/reviews").select("review", "review_id", "business_id"), "review")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "review_id"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("search", "rank", "review_id", "business_id", "score")


def search_reviews(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, out_dir: str | None = None) -> DataFrame:
    """Index the words of all current reviews, then find the ten best reviews for each search from the stored index."""
    common.start(spark)
    path = f"{common.output_dir(spark, 'search_reviews', out_dir)}/index"
    index_reviews(spark, data_dir, path)
    return search_index(spark, path, searches)


# Reference query (DuckDB) stating what search_reviews returns.
SEARCH_REVIEWS_SQL = with_(sql.CURRENT_REVIEWS) + """
, reviews AS (
  SELECT review_id, business_id, regexp_extract_all(lower(strip_accents(text)), '[\\p{L}\\p{Nd}]+') AS words FROM current_reviews
)
, known AS (SELECT *, len(words) AS length FROM reviews WHERE len(words) > 0)
, totals AS (SELECT count(*) AS n_reviews, avg(length) AS mean_length FROM known)
, places AS (
  SELECT word, review_id, business_id, length, count(*) AS f
  FROM (SELECT review_id, business_id, length, unnest(words) AS word FROM known) GROUP BY ALL
)
, sizes AS (SELECT word, count(*) AS n FROM places GROUP BY word)
, asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(strip_accents(search)), '[\\p{L}\\p{Nd}]+')) AS word
  FROM (VALUES ('cold soup'), ('friendly staff'), ('crème brûlée')) s(search)
)
, scored AS (
  SELECT search, review_id, business_id,
         round(sum(ln(1 + (n_reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 12) AS score
  FROM asked JOIN places USING (word) JOIN sizes USING (word) CROSS JOIN totals GROUP BY ALL
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, review_id) AS rank FROM scored)
SELECT search, CAST(rank AS INTEGER) AS rank, review_id, business_id, score FROM ranked WHERE rank <= 10
"""
