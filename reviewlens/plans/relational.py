"""Counting, lookup and union jobs over the review and business collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.text import fold_city, strip_whitespace
from reviewlens.operators.documents import lookup_nested, sql_query, union_by_key
from reviewlens.operators.keys import assign_dense_ids
from reviewlens.operators.overlap import similar_items
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import read_table

# Ad hoc summary over the registered collections: open businesses and their current
# reviews per (state, city), cities exactly as stored.
CITY_SUMMARY_SQL = """
SELECT b.state, b.city,
       COUNT(DISTINCT b.business_id) AS n_businesses,
       COUNT(r.review_id) AS n_reviews
FROM businesses b
LEFT JOIN current_reviews r ON r.business_id = b.business_id
WHERE b.is_open = 1
GROUP BY b.state, b.city
HAVING COUNT(DISTINCT b.business_id) > 0
"""


def lookup_review_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with the sorted array of business documents sharing its business_id."""
    common.start(spark)
    reviews = read_table(spark, data_dir, "review_docs").select("review_id", "business_id", "ingested_at")
    biz = read_table(spark, data_dir, "business_docs").select("business_id", "name", "city")
    return lookup_nested(reviews, biz, "business_id", "business_id", "businesses", ["business_id", "name", "city"])


def distinct_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_rows) for every non-null business_id in the review log."""
    common.start(spark)
    df = read_table(spark, data_dir, "review_docs").filter(F.col("business_id").isNotNull())
    return df.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, number) of current reviews, 0 for businesses without reviews."""
    common.start(spark)
    counts = (
        common.current_reviews(spark, data_dir, common.REVIEW_KEYS)
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("number"))
    )
    ids = read_table(spark, data_dir, "business_docs").select("business_id").distinct()
    return ids.join(counts, "business_id", "full").select("business_id", F.coalesce("number", F.lit(0)).alias("number"))


def review_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated review_count against the recomputed count and mean stars of current reviews."""
    common.start(spark)
    actual = (
        common.current_reviews(spark, data_dir, common.REVIEW_KEYS)
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("actual_count"), F.avg("stars").alias("actual_avg"))
    )
    biz = common.businesses(spark, data_dir).select("business_id", F.col("review_count").alias("stated_count"))
    joined = biz.join(actual, "business_id", "left")
    count = F.coalesce(F.col("actual_count"), F.lit(0))
    return joined.select(
        "business_id", "stated_count", count.alias("actual_count"), "actual_avg",
        (count - F.col("stated_count")).cast("bigint").alias("diff"),
    )


def union_review_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union by review_id of two selections of current reviews; a review already present is not added again.

    Selection 1: reviews of sample-city businesses.  Selection 2: reviews not of the
    business with the most current reviews (ties: smallest id).
    """
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS).select("review_id", "user_id", "business_id", "stars")
    reviews = common.written(reviews, common.output_dir(spark, "union_review_selections", None))
    sb = common.sample_businesses(spark, data_dir).select("business_id")
    first = reviews.join(sb, "business_id", "left_semi")
    top = (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("business_id").asc())
        .limit(1)
        .select(F.col("business_id").alias("_top"))
    )
    second = reviews.join(F.broadcast(top), reviews["business_id"] == top["_top"], "left_anti")
    return union_by_key(first, second, "review_id").select("review_id", "user_id", "business_id", "stars")


def distinct_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, business_id, n_reviews) for pairs with at least one current review."""
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, common.REVIEW_KEYS).filter(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    return reviews.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every reviewed business the ``k`` others that share most of its reviewers, with their names.

    Similarity is the number of shared reviewers divided by the number of reviewers of either business.
    """
    common.start(spark)
    out = common.output_dir(spark, "similar_businesses", out_dir)
    reviews = common.current_reviews(spark, data_dir, ["user_id", "business_id"])
    pairs = reviews.select("user_id", "business_id").dropna().distinct()
    pairs = common.written(pairs, f"{out}/pairs")
    reviewed = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_users"))
    # Numbers follow the ids' order, so ties between numbers are ties between ids.
    numbers = common.written(assign_dense_ids(reviewed, ["business_id"], "item"), f"{out}/business_numbers")
    found = similar_items(pairs.join(numbers, "business_id").select(F.col("user_id").alias("user"), "item", "n_users"), k)
    names = common.businesses(spark, data_dir).select("business_id", "name")
    others = numbers.join(names, "business_id", "left").select(F.col("item").alias("other"), F.col("business_id").alias("similar_id"), "name")
    named = found.join(numbers.select("item", "business_id"), "item").join(others, "other")
    return named.select("business_id", "rank", "similar_id", "name", "shared", "similarity")


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str, log2_registers: int = 14) -> DataFrame:
    """(business_id, approx_users): HyperLogLog estimate of distinct reviewers per business.

    The sketch is a partial aggregate that grows with its business's reviewers up to a
    fixed size, so neither the hot business nor the many quiet ones cost much shuffle.
    """
    common.start(spark)
    df = read_table(spark, data_dir, "review_docs").filter(F.col("business_id").isNotNull())
    return df.groupBy("business_id").agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers)), F.lit(0)).alias("approx_users"))


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """One row (approx_users, approx_businesses) over the whole review log."""
    common.start(spark)
    df = read_table(spark, data_dir, "review_docs")
    return df.agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("business_id", rsd).alias("approx_businesses"),
    )


def sql_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open businesses and their current reviews per (state, city), through Spark SQL on temp views."""
    common.start(spark)
    return sql_query(
        CITY_SUMMARY_SQL,
        businesses=common.businesses(spark, data_dir),
        current_reviews=common.current_reviews(spark, data_dir, common.REVIEW_KEYS),
    )


def city_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(level, state, city, category, n_businesses, n_reviews, avg_stars) with subtotals per city and state and a grand total.

    Spellings of a state or city are brought together.  A business counts in each of its categories, or in the
    category null if it has none, and once in every subtotal.
    """
    common.start(spark)
    reviews = common.current_reviews(spark, data_dir, ["business_id", "stars"]).where("business_id is not null")
    figures = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
    places = common.businesses(spark, data_dir).select(
        "business_id", F.upper(strip_whitespace(F.col("state"))).alias("state"), fold_city(F.col("city")).alias("city"),
        F.array_distinct(F.filter("categories", F.isnotnull)).alias("categories"),
    )
    counted = common.written(places.join(figures, "business_id", "left"), f"{common.output_dir(spark, 'city_category_totals', None)}/businesses")
    totals = [
        F.count(F.lit(1)).alias("n_businesses"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"),
        (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_stars"),
    ]
    category = counted.withColumn("category", F.explode_outer("categories")).groupBy("state", "city", "category").agg(*totals)
    # The levels tell a state or city that is null from one that a subtotal leaves out.
    above = counted.rollup("state", "city").agg(*totals, F.grouping_id().alias("left_out")).where("n_businesses > 0")
    level = F.when(F.col("left_out") == 0, "city").when(F.col("left_out") == 1, "state").otherwise("all")
    columns = ["level", "state", "city", "category", "n_businesses", "n_reviews", "avg_stars"]
    above = above.withColumn("level", level).withColumn("category", F.lit(None).cast("string")).select(*columns)
    return category.withColumn("level", F.lit("category")).select(*columns).unionByName(above)


def first_reviews(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` review rows received, with rank 1..n (a top-n sort, not a full sort)."""
    common.start(spark)
    df = read_table(spark, data_dir, "review_docs")
    order = [F.col(c).asc_nulls_first() for c in ("ingested_at", "review_id", "date", "text")]
    head = df.orderBy(*order).limit(n)
    # The window runs over the n rows that survive the top-n cut only.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "review_id", "user_id", "business_id", "stars", "ingested_at")


# Reference queries (DuckDB) stating what the jobs above return.
BUSINESSES_IN_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_rows FROM review_docs WHERE business_id IS NOT NULL GROUP BY business_id
"""

REVIEWS_PER_BUSINESS_SQL = with_(sql.CURRENT_REVIEWS) + """
, ids AS (
  SELECT business_id FROM business_docs
  UNION SELECT business_id FROM current_reviews WHERE business_id IS NOT NULL
)
SELECT i.business_id, count(r.review_id) AS number
FROM ids i LEFT JOIN current_reviews r ON r.business_id = i.business_id
GROUP BY i.business_id
"""

REVIEW_COUNT_DRIFT_SQL = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES) + """
SELECT b.business_id, b.review_count AS stated_count, count(r.review_id) AS actual_count,
       avg(r.stars) AS actual_avg, count(r.review_id) - b.review_count AS diff
FROM businesses b LEFT JOIN current_reviews r ON r.business_id = b.business_id
GROUP BY b.business_id, b.review_count
"""

UNION_REVIEW_SELECTIONS_SQL = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES, sql.SAMPLE_BUSINESSES) + """
, top AS (
  SELECT business_id FROM current_reviews WHERE business_id IS NOT NULL
  GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
)
SELECT review_id, user_id, business_id, stars FROM current_reviews
WHERE business_id IN (SELECT business_id FROM sample_businesses)
   OR business_id IS NULL OR business_id NOT IN (SELECT business_id FROM top)
"""

DISTINCT_REVIEW_PAIRS_SQL = with_(sql.CURRENT_REVIEWS) + """
SELECT user_id, business_id, count(*) AS n_reviews FROM current_reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id
"""

SIMILAR_BUSINESSES_SQL = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES) + """
, pairs AS (
  SELECT DISTINCT user_id, business_id FROM current_reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)
, sizes AS (SELECT business_id, count(*) AS n FROM pairs GROUP BY business_id)
, meetings AS (
  SELECT p.business_id, q.business_id AS similar_id, count(*) AS shared
  FROM pairs p JOIN pairs q ON p.user_id = q.user_id AND p.business_id <> q.business_id
  GROUP BY p.business_id, q.business_id
)
, ranked AS (
  SELECT o.*, o.shared / (s.n + t.n - o.shared) AS similarity,
         row_number() OVER (PARTITION BY o.business_id ORDER BY o.shared / (s.n + t.n - o.shared) DESC, similar_id) AS rank
  FROM meetings o JOIN sizes s ON s.business_id = o.business_id JOIN sizes t ON t.business_id = o.similar_id
)
SELECT r.business_id, CAST(rank AS INTEGER) AS rank, similar_id, b.name, shared, similarity
FROM ranked r LEFT JOIN businesses b ON b.business_id = r.similar_id
WHERE rank <= 10
"""

CITY_CATEGORY_TOTALS_SQL = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES) + """
, places AS (
  SELECT business_id, upper(trim(state)) AS state, lower(strip_accents(trim(city))) AS city,
         CASE WHEN len(list_distinct(categories)) > 0 THEN list_distinct(categories) ELSE [NULL] END AS categories  -- without nulls
  FROM businesses
)
, reviews AS (SELECT p.*, r.review_id, r.stars FROM places p LEFT JOIN current_reviews r ON r.business_id = p.business_id)
SELECT 'category' AS level, state, city, category, count(DISTINCT business_id) AS n_businesses, count(review_id) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT *, unnest(categories) AS category FROM reviews) GROUP BY state, city, category
UNION ALL
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END, state, city, NULL,
       count(DISTINCT business_id), count(review_id), avg(stars)
FROM reviews GROUP BY GROUPING SETS ((state, city), (state), ()) HAVING count(DISTINCT business_id) > 0
"""

CITY_SUMMARY_REFERENCE_SQL = with_(sql.CURRENT_REVIEWS, sql.BUSINESSES) + """
SELECT b.state, b.city, count(DISTINCT b.business_id) AS n_businesses, count(r.review_id) AS n_reviews
FROM businesses b LEFT JOIN current_reviews r ON r.business_id = b.business_id
WHERE b.is_open = 1
GROUP BY b.state, b.city
"""

FIRST_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at NULLS FIRST, review_id NULLS FIRST, date NULLS FIRST,
                               text NULLS FIRST) AS INTEGER) AS rank,
       review_id, user_id, business_id, stars, ingested_at
FROM review_docs
ORDER BY ingested_at NULLS FIRST, review_id NULLS FIRST, date NULLS FIRST, text NULLS FIRST
LIMIT 20
"""
