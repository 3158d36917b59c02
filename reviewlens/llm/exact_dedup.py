"""Exact duplicates of documents, found with a Bloom filter in two passes.

Texts are equal when they are identical after deleting ASCII white space.  The first pass
puts every text's hash in a Bloom filter that remembers whether a position was hit once or
again; the second asks it about every row.  A row with a position that was hit only once has
no equal, and passes straight through.  Only the others shuffle, to be grouped by the whole
SHA-256, so a wrong hit costs a little traffic and never changes the result.

The filter has BITS_PER_ROW positions a row in each of its lanes.  A lane has MAX_BITS at most, which
bounds what is broadcast (LANES * MAX_BITS / 8 bytes) and what a task needs.  Larger tables are cut
into ranges of hashes, one filter each, that go one after another.  Their rows are stored sorted by
hash within every file, so that a range reads only its share.

Null texts count as empty, and all empty texts are equal.  Of equal texts the one with the most
code points stays, then the one with the smallest id (null ids last), then any one.  Repeated
rows are equal texts like others: one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.common import free_name, stored

SPACE = " \t\n\x0b\f\r"
LANES = 3
BITS_PER_ROW = 8
MAX_BITS = 1 << 27
SEGMENT = 1 << 16  # positions of a lane that are merged together
BUILDERS = 64  # tasks that fill a filter of their own in the first pass, from stored hashes


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text without ASCII white space, in lowercase hex."""
    column = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(column, F.lit("")), SPACE, ""), 256)


def positions(digests: pa.Array | pd.Series, bits: int) -> np.ndarray:
    """For each digest its position in each lane."""
    words = np.frombuffer(bytes.fromhex("".join(digests)), ">u8").reshape(-1, 4)
    return (words[:, :LANES] % np.uint64(bits)).astype(np.int64)


def repeated_positions(digests: DataFrame, bits: int) -> np.ndarray:
    """First pass over a table of digests: for each lane a bitmap of the positions hit more than once."""
    segment = min(SEGMENT, bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, LANES, bits // 8), np.uint8)
        for batch in batches:
            for lane, hit in enumerate(positions(batch.column(0).to_pylist(), bits).T):
                hit, count = np.unique(hit, return_counts=True)
                if len(hit):
                    byte, bit = hit >> 3, (128 >> (hit & 7)).astype(np.uint8)
                    seen = np.where((count > 1) | (once[lane, byte] & bit > 0), bit, 0).astype(np.uint8)
                    first = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]])
                    again[lane, byte[first]] |= np.bitwise_or.reduceat(seen, first)
                    once[lane, byte[first]] |= np.bitwise_or.reduceat(bit, first)
        for lane in range(LANES):
            for begin in range(0, bits, segment):
                part = slice(begin // 8, (begin + segment) // 8)
                if once[lane, part].any():
                    packed = [x[lane, part].tobytes() for x in (once, again)]
                    yield pa.RecordBatch.from_pylist([{"lane": lane, "begin": begin, "once": packed[0], "again": packed[1]}], schema=filled)

    def merge(table: pa.Table) -> pa.Table:
        once = again = np.zeros(segment // 8, np.uint8)
        for row in table.to_pylist():
            other, repeated = (np.frombuffer(row[name], np.uint8) for name in ("once", "again"))
            once, again = once | other, again | repeated | once & other
        return pa.table({"lane": table["lane"][:1], "begin": table["begin"][:1], "again": pa.array([again.tobytes()], pa.binary())})

    filled = pa.schema([("lane", pa.int32()), ("begin", pa.int64()), ("once", pa.binary()), ("again", pa.binary())])
    parts = digests.coalesce(BUILDERS).mapInArrow(fill, "lane int, begin long, once binary, again binary")
    found = np.zeros((LANES, bits // 8), np.uint8)
    for row in parts.groupBy("lane", "begin").applyInArrow(merge, "lane int, begin long, again binary").collect():
        found[row["lane"], row["begin"] // 8 : (row["begin"] + segment) // 8] = np.frombuffer(row["again"], np.uint8)
    return found


def hash_ranges(digest: Column, rows: int) -> list[Column]:
    """Conditions that cut a table of so many rows into ranges of hashes, each small enough for one filter."""
    n = max(1, math.ceil(rows * BITS_PER_ROW / MAX_BITS))
    edges = [f"{(i << 32) // n:08x}" for i in range(1, n)]
    return [reduce(and_, ([digest >= a] if a else []) + ([digest < b] if b else []), F.lit(True)) for a, b in zip([None, *edges], [*edges, None], strict=True)]


def maybe_repeated(digests: DataFrame, digest: Column) -> Column:
    """Second pass: false only where no other row of ``digests`` (one column, stored) has this digest."""
    spark = digests.sparkSession
    ship_package(spark)
    rows = max(digests.count(), 1)
    bits = min(MAX_BITS, max(64, 1 << (BITS_PER_ROW * rows - 1).bit_length()))
    shared = spark.sparkContext.broadcast(repeated_positions(digests, bits))

    @F.pandas_udf("boolean")
    def hit_again(values: pd.Series) -> pd.Series:
        found = np.ones(len(values), bool)
        for bitmap, at in zip(shared.value, positions(values, bits).T, strict=True):
            found &= (bitmap[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return pd.Series(found)

    return hit_again(digest)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = docs.select(
        "doc_id",
        text_digest("text").alias("text_sha256"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows.sortWithinPartitions("text_sha256"), "digests")
    ranges = hash_ranges(F.col("text_sha256"), rows.count())
    parts = [groups_of_range(rows.where(one)) for one in ranges]
    return reduce(DataFrame.unionByName, parts if len(parts) == 1 else [stored(part, "duplicate-groups") for part in parts])


def groups_of_range(rows: DataFrame) -> DataFrame:
    """``duplicate_groups`` of the rows of one range of hashes."""
    rows = rows.withColumn("repeated", maybe_repeated(rows.select("text_sha256"), F.col("text_sha256")))
    single = rows.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    others = rows.where("repeated")
    first = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id", "row"))
    # Stored, so that both sides of the join are plain shuffles and a very large group can be split.
    groups = stored(others.groupBy("text_sha256").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")), "groups")
    return single.unionByName(
        others.join(groups, "text_sha256").select(
            "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text equals that of a row that stays; all columns are kept."""
    digest = free_name(docs, "digest")
    marked = docs.withColumn(digest, text_digest("text"))
    digests = stored(marked.select(digest).sortWithinPartitions(digest), "digests")
    ranges = hash_ranges(F.col(digest), digests.count())
    if len(ranges) == 1:
        return first_of_range(marked, digests, digest)
    # One filter at a time, so what comes of each range is stored before the next.
    marked = stored(marked.sortWithinPartitions(digest), "marked-documents")
    parts = [stored(first_of_range(marked.where(one), digests.where(one), digest), "kept-documents") for one in ranges]
    return reduce(DataFrame.unionByName, parts)


def first_of_range(marked: DataFrame, digests: DataFrame, digest: str) -> DataFrame:
    """``drop_duplicates`` of rows that have their hash in the column ``digest``, which goes."""
    place = free_name(marked, "place")
    repeated = maybe_repeated(digests, F.col(digest))
    order = [F.length(F.coalesce("text", F.lit(""))).desc(), F.col("doc_id").asc_nulls_last(), F.col("text")]
    first = (
        marked.where(repeated)
        .withColumn(place, F.row_number().over(Window.partitionBy(digest).orderBy(*order)))
        .where(F.col(place) == 1)
    )
    return marked.where(~repeated).drop(digest).unionByName(first.drop(digest, place))
