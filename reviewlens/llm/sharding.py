"""Assignment of documents to shards on a consistent-hash ring with bounded loads.

Every shard stands on the ring at VIRTUAL_NODES points, and a document belongs to the next point
clockwise of its own.  A shard takes a fixed number of documents, the same for all but for one
document more in the first few; those that overflow a full shard go on clockwise to the next
that has room.  Balance is thus exact, and only what overflows leaves its place on the ring.

Only the number of documents on each arc between two points reaches the driver (shards *
VIRTUAL_NODES rows at most); it decides which stretch of each arc goes where.  Documents are
ranked within their arc, which gives both their shard and their slot in it.

A document's point is a hash of its id and text, so null ids spread too; rows equal in both share
a point and are ranked in any order.  Null texts have no bytes.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import stored

VIRTUAL_NODES = 128
ROW_BYTES = 16  # what a row takes in a shard beside its text


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The points of all shards in ring order: (point, shard)."""
    points = (((xxhash.xxh64_intdigest(f"{s}/{v}") >> 1), s) for s in range(shards) for v in range(virtual_nodes))
    return sorted(points)


def stretches(on_arc: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Where each arc's documents go: (arc, first rank, shard, slot of that rank), ranks from 0."""
    total = sum(on_arc.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, plan, over = [0] * shards, [], []

    def place(arc: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            plan.append((arc, rank, shard, used[shard]))
            used[shard] += taken
        return taken

    for arc, count in sorted(on_arc.items()):
        taken = place(arc, 0, count, owners[arc])
        if taken < count:
            over.append((arc, taken, count))
    for arc, rank, count in over:
        at = arc
        while rank < count:
            at = (at + 1) % len(owners)
            rank += place(arc, rank, count - rank, owners[at])
    return plan


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size in bytes, text_crc32, shard, slot in the shard, and whether it overflowed."""
    spark = docs.sparkSession
    points = ring(shards, virtual_nodes)
    text = F.coalesce("text", F.lit("")).cast("binary")
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    bounds = np.array([p for p, _ in points])
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), point.alias("point"))

    @F.pandas_udf("int")
    def arc_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values) % len(bounds))

    rows = stored(rows.withColumn("arc", arc_of("point")), "points")
    on_arc = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    owners = [s for _, s in points]
    plan = {}
    for arc, rank, shard, slot in stretches(on_arc, owners, shards):
        plan.setdefault(arc, []).append((rank, shard, slot, shard != owners[arc]))
    plan = spark.createDataFrame(list(plan.items()), "arc int, parts array<struct<rank:long,shard:int,slot:long,overflowed:boolean>>")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("point", "doc_id")) - 1
    ranked = rows.withColumn("rank", rank).join(F.broadcast(plan), "arc")
    part = F.element_at(F.filter("parts", lambda p: p["rank"] <= F.col("rank")), -1)
    return ranked.withColumn("part", part).select(
        "doc_id", "size", "text_crc32", "part.shard", (F.col("part.slot") + F.col("rank") - F.col("part.rank")).alias("slot"), "part.overflowed"
    )
