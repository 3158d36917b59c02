"""Document-level operators: de-duplication, current versions, nesting and un-nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early on a missing column (Spark would otherwise resolve e.g. ``user`` to a function)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """Collapse identical re-deliveries of documents whose equal keys are known to be copies.

    Hashing on the key alone is cheaper than on every column and also works for map
    columns, which Spark cannot group by.
    """
    require_columns(df, key)
    return df.dropDuplicates([key])


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` value.

    ``max_by`` over a struct of all columns is a partial aggregate: re-deliveries collapse
    map-side, and the shuffle carries at most one row per key and map task.
    """
    require_columns(df, key, version)
    others = [c for c in df.columns if c != key]
    packed = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return packed.select(key, *[F.col("_row").getField(c).alias(c) for c in others]).select(*df.columns)


def flatten_fields(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested fields to top-level columns: ``{"to_addr": "headers.To"}``.

    Path parts are field names, so names with dashes (``Message-ID``) work.
    """
    cols: list[Column] = []
    for alias, path in mapping.items():
        head, *rest = path.split(".")
        c = F.col(head)
        for part in rest:
            c = c.getField(part)
        cols.append(c.alias(alias))
    return df.select(*cols, *keep)


def unwind(df: DataFrame, *array_cols: str) -> DataFrame:
    """One row per element of each array (their product within a row).

    A null or empty array drops the row, as an unwind stage does; a null element
    stays as a null value.
    """
    out = df
    for c in array_cols:
        out = out.withColumn(c, F.explode(F.col(c)))
    return out


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    local: str,
    foreign: str,
    as_: str,
    fields: Sequence[str],
) -> DataFrame:
    """Attach to every left row the array of right rows whose ``foreign`` equals ``local``.

    Every left row is kept once; no match gives an empty array, never null.  Matching is
    null-safe.  The right side is grouped before the join, so the join is many-to-one and
    the hot keys of the left side only meet one small array each; adaptive execution
    splits skewed partitions of the left side.  Arrays are sorted by ``fields``.
    """
    require_columns(left, local)
    require_columns(right, foreign, *fields)
    grouped = right.groupBy(F.col(foreign).alias("_lk")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("_matches")
    )
    joined = left.join(grouped, left[local].eqNullSafe(grouped["_lk"]), "left")
    empty = F.array().cast(grouped.schema["_matches"].dataType)
    return joined.select(*[left[c] for c in left.columns], F.coalesce(F.col("_matches"), empty).alias(as_))


def union_by_key(target: DataFrame, incoming: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Add the incoming rows whose key is not yet in target; a present key is not inserted again."""
    keys = [key] if isinstance(key, str) else list(key)
    fresh = incoming.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def rows_to_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Render each row as one JSON object (nulls omitted, arrays and maps as JSON)."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    if key is None:
        return df.select(text.alias("json"))
    return df.select(F.col(key), text.alias("json"))


def not_in(c: Column, values: Sequence) -> Column:
    """Null-safe NOT IN: null and missing values pass, as a ``$nin`` filter keeps them."""
    if not values:
        return F.lit(True)
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is null stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def sql_query(text: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``text``."""
    if not tables:
        raise ValueError("name at least one table")
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
