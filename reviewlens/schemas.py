"""Declared record types of the review-site documents and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level fields a business document declares; anything else is an "extra".
BUSINESS_FIELDS = [
    ("business_id", T.StringType()),
    ("name", T.StringType()),
    ("neighborhood", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("stars", T.DoubleType()),
    ("review_count", T.IntegerType()),
    ("is_open", T.IntegerType()),
    ("attributes", T.ArrayType(T.StringType())),
    ("categories", T.ArrayType(T.StringType())),
    ("hours", T.ArrayType(T.StringType())),
    ("type", T.StringType()),
]

BUSINESS = T.StructType(
    [T.StructField(n, t) for n, t in BUSINESS_FIELDS]
    + [T.StructField("extras", T.MapType(T.StringType(), T.StringType()))]
)
BUSINESS_COLUMNS = [f.name for f in BUSINESS.fields]

USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("member_since", T.TimestampType()),
])
USER_COLUMNS = [f.name for f in USER.fields]

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
REVIEW_COLUMNS = [f.name for f in REVIEW.fields]

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user", T.IntegerType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

LABELS = T.StructType([
    T.StructField("item", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

PAIR_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("users", T.ArrayType(T.StructType([T.StructField("user_id", T.StringType())]))),
    T.StructField("businesses", T.ArrayType(T.StructType([T.StructField("business_id", T.StringType())]))),
])

MESSAGE = T.StructType([
    T.StructField("headers", T.StructType([
        T.StructField("To", T.StringType()),
        T.StructField("From", T.StringType()),
        T.StructField("Message-ID", T.StringType()),
    ])),
    T.StructField("body", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
