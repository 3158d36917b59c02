"""Jobs that keep the collections in order: the history of businesses, and the erasure of users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.plans import common
from reviewlens.plans import reference_sql as sql
from reviewlens.plans.ingest import parse_feed
from reviewlens.plans.reference_sql import with_
from reviewlens.sources.tables import has_rows, overwrite_safely, read_table


def document_versions(documents: DataFrame, columns: Sequence[str], key: str = "business_id", order: str = "seq") -> DataFrame:
    """The states of each document in time: ``documents`` (columns, order) with version, valid_from, valid_to and changed.

    A document that equals the one before it, in the order of ``order`` with nulls first, is no new version.
    ``changed`` names the columns that differ from the version before.  Maps are equal if their entries are.
    """
    maps = {f.name for f in documents.schema if f.dataType.typeName() == "map"}
    comparable = F.struct(*[(F.array_sort(F.map_entries(c)) if c in maps else F.col(c)).alias(c) for c in sorted(columns)])
    in_order = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
    seen = documents.withColumn("_now", comparable).withColumn("_before", F.lag("_now").over(in_order))
    differing = [F.when(~F.col("_now")[c].eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(columns)]
    changed = F.when(F.col("_before").isNotNull(), F.filter(F.array(*differing), F.isnotnull))
    versions = seen.withColumn("changed", changed).where("changed is null or size(changed) > 0").drop("_now", "_before")
    return versions.select(
        *columns, F.row_number().over(in_order).alias("version"), F.col(order).alias("valid_from"), F.lead(order).over(in_order).alias("valid_to"), "changed"
    )


def business_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(business_id, version, valid_from, valid_to, changed): the stored state of every business and each change by the feed.

    Whole documents of all versions are written to ``history`` under ``out_dir``, and feed lines that are no
    valid document to ``quarantine``.  Times are the feed's ``seq``; a stored document has none.
    """
    common.start(spark)
    out = common.output_dir(spark, "business_history", out_dir)
    feed = parse_feed(spark, data_dir, f"{out}/checked_feed")
    feed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = common.businesses(spark, data_dir).select(*schemas.BUSINESS_COLUMNS, F.lit(None).cast("bigint").alias("seq"))
    documents = stored.unionByName(feed.rows.select(*schemas.BUSINESS_COLUMNS, "seq"))
    history = common.written(document_versions(documents, schemas.BUSINESS_COLUMNS), f"{out}/history")
    return history.select("business_id", "version", "valid_from", "valid_to", "changed")


def busiest_user(spark: SparkSession, data_dir: str) -> list[str]:
    """The user with the most current reviews; of several, the smallest id."""
    reviews = common.current_reviews(spark, data_dir, ["user_id"]).where("user_id is not null")
    return [row["user_id"] for row in reviews.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(1).collect()]


def erase_users(spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """(collection, n_deleted, n_changed, n_left) after taking ``users`` out of the collections of users, reviews and pairs.

    Their documents and reviews go, and other documents no longer name them.  The collections are written under
    ``out_dir``, each in place of the former one once it is complete; a further run goes on from there.  Without a
    list, the user with the most reviews is erased.
    """
    common.start(spark)
    out = common.output_dir(spark, "erase_users", out_dir)
    erased = list(users) if users is not None else busiest_user(spark, data_dir)

    def listed(c: Column) -> Column:
        return F.coalesce(c.isin(erased), F.lit(False)) if erased else F.lit(False)

    named = {
        "user_docs": (listed(F.col("user_id")), "friends", lambda friend: ~listed(friend)),
        "review_docs": (listed(F.col("user_id")), None, None),
        "pair_docs": (F.lit(False), "users", lambda user: ~listed(user["user_id"])),
    }
    counts = None
    for name, (gone, mentions, stays) in named.items():
        path = f"{out}/{name}"
        rows = spark.read.parquet(path) if has_rows(spark, path) else read_table(spark, data_dir, name)
        kept = F.filter(mentions, stays) if mentions else F.lit(None)
        changed = ~gone & F.coalesce(F.size(kept) < F.size(mentions), F.lit(False)) if mentions else F.lit(False)
        figures = rows.agg(F.count_if(gone).alias("n_deleted"), F.count_if(changed).alias("n_changed"), F.count_if(~gone).alias("n_left"))
        # Counted before the collection is replaced.
        figures = common.written(figures.select(F.lit(name).alias("collection"), "*"), f"{out}/counts/{name}")
        left = rows.where(~gone)
        overwrite_safely(left.withColumn(mentions, kept) if mentions else left, path)
        counts = figures if counts is None else counts.unionByName(figures)
    return counts


# Reference query (DuckDB) stating what erase_users returns without a list.
ERASE_BUSIEST_USER_SQL = with_(sql.CURRENT_REVIEWS) + """
, gone AS (SELECT user_id FROM current_reviews WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT 'user_docs' AS collection, count(*) FILTER (WHERE user_id = (FROM gone)) AS n_deleted,
       count(*) FILTER (WHERE user_id IS DISTINCT FROM (FROM gone) AND list_contains(friends, (FROM gone))) AS n_changed,
       count(*) FILTER (WHERE user_id IS DISTINCT FROM (FROM gone)) AS n_left FROM user_docs
UNION ALL
SELECT 'review_docs', count(*) FILTER (WHERE user_id = (FROM gone)), 0, count(*) FILTER (WHERE user_id IS DISTINCT FROM (FROM gone)) FROM review_docs
UNION ALL
SELECT 'pair_docs', 0, count(*) FILTER (WHERE list_contains(list_transform(users, lambda u: u.user_id), (FROM gone))), count(*) FROM pair_docs
"""
