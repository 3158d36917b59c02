"""SQL fragments shared by the reference queries that test the jobs (DuckDB dialect).

Each job module keeps its own reference SQL as a top-level constant next to the job;
these fragments are the common table expressions those constants are built from.
Tables are referred to by their raw names (review_docs, business_docs, ...).
"""

CURRENT_REVIEWS = """
current_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM review_docs
  ) WHERE rn = 1
)"""

BUSINESSES = """
businesses AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id) AS rn FROM business_docs
  ) WHERE rn = 1
)"""

USERS = """
users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id) AS rn FROM user_docs
  ) WHERE rn = 1
)"""

SAMPLE_BUSINESSES = """
sample_businesses AS (
  SELECT * FROM businesses
  WHERE lower(strip_accents(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) = 'montreal'
)"""

SAMPLE_REVIEWS = """
sample_reviews AS (
  SELECT * FROM current_reviews WHERE business_id IN (SELECT business_id FROM sample_businesses)
)"""

SAMPLE_USERS = """
sample_users AS (
  SELECT * FROM users WHERE user_id IN (SELECT user_id FROM sample_reviews WHERE user_id IS NOT NULL)
)"""

RATINGS = """
rating_fields AS (
  SELECT seq, line,
         regexp_extract(line, '^([0-9]+),([0-9]+),([0-9]+(\\.[0-9]+)?)(,.*)?$', 1) AS u,
         regexp_extract(line, '^([0-9]+),([0-9]+),([0-9]+(\\.[0-9]+)?)(,.*)?$', 2) AS i,
         regexp_extract(line, '^([0-9]+),([0-9]+),([0-9]+(\\.[0-9]+)?)(,.*)?$', 3) AS r
  FROM rating_lines
  WHERE regexp_matches(line, '^([0-9]+),([0-9]+),([0-9]+(\\.[0-9]+)?)(,.*)?$')
),
rating_rows AS (
  SELECT seq, CAST(u AS INTEGER) AS "user", CAST(i AS INTEGER) AS item, CAST(r AS DOUBLE) AS rating
  FROM rating_fields
  WHERE TRY_CAST(u AS HUGEINT) <= 2147483647 AND TRY_CAST(i AS HUGEINT) <= 2147483647
),
ratings AS (
  SELECT "user", item, arg_min(rating, seq) AS rating FROM rating_rows GROUP BY "user", item
)"""

LABELS = """
label_fields AS (
  SELECT seq,
         regexp_extract(line, '^(?:([0-9]+)|"([0-9]+)"),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,.*)?$', 1) AS a,
         regexp_extract(line, '^(?:([0-9]+)|"([0-9]+)"),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,.*)?$', 2) AS b,
         regexp_extract(line, '^(?:([0-9]+)|"([0-9]+)"),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,.*)?$', 3) AS q,
         regexp_extract(line, '^(?:([0-9]+)|"([0-9]+)"),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,.*)?$', 4) AS p,
         regexp_matches(line, '^(?:[0-9]+|"[0-9]+"),"') AS quoted
  FROM label_lines
  WHERE regexp_matches(line, '^(?:([0-9]+)|"([0-9]+)"),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,.*)?$')
),
label_rows AS (
  SELECT seq, CAST(a || b AS INTEGER) AS item,
         CASE WHEN quoted THEN replace(q, '""', '"') ELSE p END AS name
  FROM label_fields WHERE TRY_CAST(a || b AS HUGEINT) <= 2147483647
),
labels AS (
  SELECT item, arg_min(name, seq) AS name FROM label_rows GROUP BY item
)"""


def with_(*ctes: str) -> str:
    """A WITH clause joining the given fragments."""
    return "WITH " + ",".join(ctes) + "\n"
