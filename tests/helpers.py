"""Comparison helpers for tests: order-insensitive row equality with float tolerance."""

import datetime
import math

import duckdb

RAW_TABLES = [
    "business_docs", "business_feed", "user_docs", "review_docs",
    "rating_lines", "label_lines", "pair_docs", "messages",
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(df_rows):
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=_key)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    if got != exp:
        only_got = [r for r in got if r not in set(exp)][:3]
        only_exp = [r for r in exp if r not in set(got)][:3]
        raise AssertionError(f"rows differ; only in job: {only_got}; only in reference: {only_exp}")
