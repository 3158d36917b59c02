"""Export jobs: numbered users as JSON arrays, labels and ratings as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.operators.keys import assign_dense_ids
from reviewlens.plans import common
from reviewlens.plans.prepare import business_labels, number_users, prepare_ratings
from reviewlens.sources import exports


def export_users_json_array(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_per_file: int = 10000
) -> DataFrame:
    """Numbered users exported as bounded JSON array files; returns (user_id, user_int_id) read back."""
    common.start(spark)
    out = common.output_dir(spark, "export_users_json_array", out_dir)
    users = number_users(spark, data_dir, out_dir=f"{out}/dictionary")
    exports.export_json_arrays(users, f"{out}/json", "user_int_id", max_per_file)
    back_schema = T.StructType(schemas.USER.fields + [T.StructField("user_int_id", T.IntegerType())])
    back = exports.read_json_arrays(spark, f"{out}/json", back_schema)
    return back.select("user_id", "user_int_id")


def export_business_labels_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Business labels as CSV with header 'businessIntId,name'; returns the records read back."""
    common.start(spark)
    out = common.output_dir(spark, "export_business_labels_csv", out_dir)
    labels = business_labels(spark, data_dir).select(F.col("item").alias("businessIntId"), "name")
    exports.export_csv(labels, f"{out}/labels")
    return exports.read_csv(spark, f"{out}/labels", "businessIntId int, name string")


def export_ratings_csv_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared ratings as CSV sorted by user, item, review_id; returns (pos, ...) read back.

    Lines of one (user, item) are identical (they share the pair's first rating), so the
    position of a read-back line is its rank in (user, item) order; it is numbered with
    the distributed dense-id operator, not a single-partition window.
    """
    common.start(spark)
    out = common.output_dir(spark, "export_ratings_csv_sorted", out_dir)
    ratings = prepare_ratings(spark, data_dir, out_dir=f"{out}/prepared")
    exports.export_csv_sorted(
        ratings.select(
            F.col("user").alias("userIntId"), F.col("item").alias("busninessIntId"), F.col("rating").alias("stars"),
            "review_id", "user", "item",
        ),
        f"{out}/ratings",
        by=["user", "item", "review_id"],
        columns=["userIntId", "busninessIntId", "stars"],
    )
    back = exports.read_csv(spark, f"{out}/ratings", "userIntId int, busninessIntId int, stars double")
    numbered = assign_dense_ids(back, ["userIntId", "busninessIntId", "stars"], "pos", id_type="bigint")
    return numbered.select("pos", "userIntId", "busninessIntId", "stars")
