"""Jobs that compare businesses with each other: the nearest ones, and those stored under two ids."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import words
from reviewlens.operators.nearby import nearest_places
from reviewlens.operators.similar_sets import similar_sets
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.reference_sql import with_

SAME_BUSINESS = Fraction(7, 10)


def businesses_nearby(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(business_id, rank, near_id, name, distance_km): the ``k`` nearest other open businesses of every business, however far.

    Businesses without coordinates on the globe, or with the placeholder 0, 0, take no part.
    """
    common.start(spark)
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    places = common.businesses(spark, data_dir).where(on_globe).select(F.col("business_id").alias("id"), "name", "latitude", "longitude", "is_open")
    places = common.written(places, f"{common.output_dir(spark, 'businesses_nearby', out_dir)}/places")
    found = nearest_places(places, places.where("is_open = 1"), k, common.output_dir(spark, "businesses_nearby", out_dir))
    names = places.select(F.col("id").alias("near_id"), "name")
    return found.join(names, "near_id").select(F.col("id").alias("business_id"), "rank", "near_id", "name", "distance_km")


def same_business_candidates(spark: SparkSession, data_dir: str, threshold: Fraction = SAME_BUSINESS, out_dir: str | None = None) -> DataFrame:
    """(business_id, other_id, similarity): businesses whose names, addresses and cities have most words in common.

    Case, accents, punctuation and word order don't matter.  Businesses without a name or an address take no part.
    """
    common.start(spark)
    out = common.output_dir(spark, "same_business_candidates", out_dir)
    known = common.businesses(spark, data_dir).where("name is not null and address is not null")
    text = F.concat_ws(" ", "name", "address", "city")
    documents = common.written(known.select("business_id", F.array_sort(F.array_distinct(words(text))).alias("elements")).where(F.size("elements") > 0), f"{out}/words")
    # Businesses with the same words are compared with others once.
    sets = common.written(documents.groupBy("elements").agg(F.min("business_id").alias("set_id")), f"{out}/sets")
    members = common.written(documents.join(sets, "elements").select("set_id", "business_id"), f"{out}/members")
    pairs = similar_sets(sets, threshold).select("a", "b", (F.col("shared") / F.col("either")).alias("similarity"))
    first, second = members.toDF("a", "one_id"), members.toDF("b", "two_id")
    across = pairs.join(first, "a").join(second, "b")
    within = first.join(second, F.col("a") == F.col("b")).where("one_id < two_id").withColumn("similarity", F.lit(1.0))
    columns = [F.least("one_id", "two_id").alias("business_id"), F.greatest("one_id", "two_id").alias("other_id"), "similarity"]
    return across.select(*columns).unionByName(within.select(*columns))


# Reference queries (DuckDB) stating what the jobs above return.
BUSINESSES_NEARBY_SQL = with_(sql.BUSINESSES) + """
, places AS (
  SELECT * FROM businesses
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)
, distances AS (
  SELECT p.business_id, q.business_id AS near_id, q.name,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.latitude - q.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(p.longitude - q.longitude) / 2), 2)))) AS distance_km
  FROM places p JOIN places q ON q.is_open = 1 AND q.business_id <> p.business_id
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, near_id) AS rank FROM distances)
SELECT business_id, CAST(rank AS INTEGER) AS rank, near_id, name, distance_km FROM ranked WHERE rank <= 10
"""

SAME_BUSINESS_CANDIDATES_SQL = with_(sql.BUSINESSES) + """
, documents AS (
  SELECT business_id, list_distinct(regexp_extract_all(lower(strip_accents(concat_ws(' ', name, address, city))), '[\\p{L}\\p{Nd}]+')) AS words
  FROM businesses WHERE name IS NOT NULL AND address IS NOT NULL
)
, pairs AS (
  SELECT a.business_id, b.business_id AS other_id, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM documents a JOIN documents b ON a.business_id < b.business_id
)
SELECT business_id, other_id, shared / (total - shared) AS similarity FROM pairs WHERE shared > 0 AND 10 * shared >= 7 * (total - shared)
"""
