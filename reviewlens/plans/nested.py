"""Jobs over nested documents: message headers, pair documents and JSON rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import mailbox_address
from reviewlens.operators.documents import flatten_fields, rows_to_json as render_json, unwind
from reviewlens.plans import common
from reviewlens.sources.tables import read_table

HEADER_FIELDS = {"to_addr": "headers.To", "from_addr": "headers.From", "message_id": "headers.Message-ID"}


def flatten_message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(to_addr, from_addr, message_id, body): header fields lifted to columns, as stored."""
    common.start(spark)
    return flatten_fields(read_table(spark, data_dir, "messages"), HEADER_FIELDS, keep=["body"])


def addressed_to(messages: DataFrame, address: str) -> DataFrame:
    """Distinct (message_id, from_addr, body) of messages with ``address`` among their recipients."""
    flat = flatten_fields(messages, HEADER_FIELDS, keep=["body"])
    parts = F.split(F.col("to_addr"), ",")
    hit = F.exists(parts, lambda p: F.lower(mailbox_address(p)) == F.lit(address.lower()))
    return flat.filter(F.coalesce(hit, F.lit(False))).select("message_id", "from_addr", "body").distinct()


def messages_to_address(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    """Distinct messages addressed to ``address`` (case ignored).

    Without an address, the most frequent recipient of the collection is used.
    """
    common.start(spark)
    messages = read_table(spark, data_dir, "messages")
    if address is None:
        recipients = messages.select(F.explode(F.split(F.col("headers").getField("To"), ",")).alias("p")).select(
            F.lower(mailbox_address(F.col("p"))).alias("addr")
        )
        top = recipients.groupBy("addr").count().orderBy(F.col("count").desc(), F.col("addr")).first()
        address = top["addr"] if top else ""
    return addressed_to(messages, address)


def sent_from(messages: DataFrame, address: str) -> DataFrame:
    """Distinct (message_id, to_addr, body) of messages whose sender address is ``address`` (case ignored)."""
    flat = flatten_fields(messages, HEADER_FIELDS, keep=["body"])
    hit = F.lower(mailbox_address(F.col("from_addr"))) == F.lit(address.lower())
    return flat.filter(F.coalesce(hit, F.lit(False))).select("message_id", "to_addr", "body").distinct()


def messages_from_address(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    """Distinct messages sent from ``address``; 'Name <addr>' senders match on addr, case ignored.

    Without an address, the most frequent sender of the collection is used.
    """
    common.start(spark)
    messages = read_table(spark, data_dir, "messages")
    if address is None:
        senders = messages.select(F.lower(mailbox_address(F.col("headers").getField("From"))).alias("addr"))
        top = (
            senders.filter(F.col("addr").isNotNull() & (F.col("addr") != ""))
            .groupBy("addr").count().orderBy(F.col("count").desc(), F.col("addr")).first()
        )
        address = top["addr"] if top else ""
    return sent_from(messages, address)


def message_pattern(body: Column) -> Column:
    """A message's kind: the words of its first line, with '#' for every run of words that are not all a-z."""
    words = F.filter(F.split(F.substring_index(body, "\n", 1), " "), lambda w: w != "")
    plain = F.transform(words, lambda w: F.when(w.rlike(r"\A[a-z]+\z"), w).otherwise(F.lit("#")))
    return F.regexp_replace(F.array_join(plain, " "), "#( #)+", "#")


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, pattern, n_messages, n_senders): how often each kind of message was sent from each host.

    A message that was delivered twice counts once.  Its long body is compared by a digest.
    """
    common.start(spark)
    messages = read_table(spark, data_dir, "messages")
    sender = F.lower(mailbox_address(F.col("headers").getField("From")))
    distinct = messages.select("headers", F.sha2("body", 256).alias("digest"), sender.alias("sender"), message_pattern(F.col("body")).alias("pattern")).distinct()
    host = F.when(F.contains("sender", F.lit("@")), F.substring_index("sender", "@", -1))
    return distinct.groupBy(host.alias("host"), "pattern").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders")
    )


def unwound_pairs(pair_docs: DataFrame) -> DataFrame:
    """(doc_id, user_id, business_id): the product of both arrays of each pair document."""
    rows = unwind(pair_docs.select("doc_id", "users", "businesses"), "users", "businesses")
    return rows.select(
        "doc_id",
        F.col("users").getField("user_id").alias("user_id"),
        F.col("businesses").getField("business_id").alias("business_id"),
    )


def unwind_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    common.start(spark)
    return unwound_pairs(read_table(spark, data_dir, "pair_docs"))


def seed_rows(pairs: DataFrame) -> DataFrame:
    """Distinct (user_id, name, stars) seed records: name holds the business_id, stars is '0'."""
    return pairs.select(
        "user_id", F.col("business_id").alias("name"), F.lit("0").alias("stars")
    ).distinct()


def seed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user/business pairs sharing a pair document, as seed records (null is a value)."""
    common.start(spark)
    return seed_rows(unwound_pairs(read_table(spark, data_dir, "pair_docs")))


def seed_pairs_grouped(seeds: DataFrame, n_groups: int) -> DataFrame:
    """The grouped form for large inputs: (group, result) arrays, each sorted, by hash of the pair."""
    group = F.pmod(F.xxhash64("user_id", "name"), F.lit(n_groups))
    record = F.struct("user_id", "name", "stars")
    return seeds.groupBy(group.alias("group")).agg(F.array_sort(F.collect_list(record)).alias("result"))


def seed_pairs_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record holding every seed pair in one sorted array named result; no row when empty.

    The single array is inherent to this output; ``seed_pairs_grouped`` gives bounded
    arrays for large inputs.
    """
    common.start(spark)
    seeds = seed_rows(unwound_pairs(read_table(spark, data_dir, "pair_docs")))
    record = F.struct("user_id", "name", "stars")
    # Grouping by a constant column makes empty input give no row (a global aggregate would give one).
    return seeds.groupBy(F.lit(1).alias("_all")).agg(F.array_sort(F.collect_list(record)).alias("result")).select(
        "result"
    )


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, json) for every business document row, nulls omitted."""
    common.start(spark)
    return render_json(read_table(spark, data_dir, "business_docs"), key="business_id")


# Reference queries (DuckDB) stating what the jobs above return.
MESSAGE_HEADERS_SQL = """
SELECT headers['To'] AS to_addr, headers['From'] AS from_addr, headers['Message-ID'] AS message_id, body
FROM messages
"""

UNWOUND_PAIRS_SQL = """
SELECT p.doc_id, u.e.user_id AS user_id, b.e.business_id AS business_id
FROM pair_docs p, unnest(p.users) AS u(e), unnest(p.businesses) AS b(e)
"""

SEED_PAIRS_SQL = """
SELECT DISTINCT u.e.user_id AS user_id, b.e.business_id AS name, '0' AS stars
FROM pair_docs p, unnest(p.users) AS u(e), unnest(p.businesses) AS b(e)
"""

MESSAGE_PATTERNS_SQL = """
WITH sent AS (
  SELECT DISTINCT headers, body, regexp_replace(headers['From'], '^\\s+|\\s+$', '', 'g') AS mailbox FROM messages
)
, parts AS (
  SELECT lower(CASE WHEN regexp_matches(mailbox, '<[^<>]*>$') THEN regexp_extract(mailbox, '<([^<>]*)>$', 1) ELSE mailbox END) AS sender,
         string_split(split_part(body, chr(10), 1), ' ') AS words
  FROM sent
)
SELECT CASE WHEN contains(sender, '@') THEN string_split(sender, '@')[-1] END AS host,
       regexp_replace(array_to_string([CASE WHEN regexp_full_match(w, '[a-z]+') THEN w ELSE '#' END FOR w IN words IF w <> ''], ' '),
                      '#( #)+', '#', 'g') AS pattern,
       count(*) AS n_messages, count(DISTINCT sender) AS n_senders
FROM parts GROUP BY ALL
"""
