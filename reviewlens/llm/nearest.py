"""Approximate nearest neighbours of vectors with an inverted multi-index.

Both halves of a vector are quantised on their own, so a cell is a pair of centroids.  For a query
the pairs are visited in the order of their summed squared distances, taken from a heap, until
the cells hold a given share of the index; all their vectors are then ranked by exact distance.

Centroids come from SAMPLE vectors at most, and there are more of them for more vectors, so that cells
stay small.  The same sample tells the share: the least with which
its own nearest neighbours would be found at RECALL.  Clustered vectors need little of the index,
vectors without structure a third of it or more.

Equal vectors are one entry of the index, with their smallest ids, which are all that a list of
neighbours can hold.  So a vector that very many rows have is no burden.  Large cells, and the
queries that visit a cell, are dealt out in blocks; every cell's vectors are looked at in full.

Vectors take no part when they or their id are null, are zero, hold a null or non-finite component,
or have another length than most.  Ties go to the smaller id.  A query that is alone finds nothing,
and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.common import stored

SAMPLE = 8192
CENTROIDS = 32  # of each half, at least
CELL = 1024  # vectors in a cell, on average, from which on there are more centroids: comparing them costs far more than a visit
SAMPLED = 32  # vectors of the sample for each centroid, at least
RECALL = 0.95
TRIALS = 200  # vectors of the sample whose neighbours tell the share
BLOCK = 4096  # vectors, or queries, of a cell that meet in one task
ROUNDS = 15


def usable(vector: Column) -> Column:
    """True for a vector of finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids of the points by Lloyd's rounds, started from distinct ones."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:size]]
    for _ in range(ROUNDS):
        nearest = squares(points, centres).argmin(1)
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def centroids_for(vectors: int) -> int:
    """How many centroids each half gets in an index of so many vectors."""
    return max(CENTROIDS, min(isqrt(vectors // CELL), SAMPLE // SAMPLED))


class MultiIndex:
    """Two codebooks, and the order in which a query visits their cells."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        self.books = [codebook(part, centroids) for part in self.halves(sample)]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (squares(v, b).argmin(1) for v, b in zip(self.halves(vectors), self.books, strict=True))
        return first * len(self.books[1]) + second

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All cells, by summed distance to the query."""
        away = [squares(v, b)[0] for v, b in zip(self.halves(query[None]), self.books, strict=True)]
        order = [np.argsort(a, kind="stable") for a in away]
        first, second = (a[o].tolist() for a, o in zip(away, order, strict=True))
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield int(order[0][i]) * len(second) + int(order[1][j])
            if j + 1 < len(second):
                heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (first[i + 1] + second[0], i + 1, 0))

    def share_for(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The share of the sample that its vectors must look at to find their k nearest at this recall."""
        cells = self.cells(sample)
        count = np.bincount(cells, minlength=len(self.books[0]) * len(self.books[1]))
        away = squares(sample[:TRIALS], sample)
        np.fill_diagonal(away, np.inf)
        needed = []
        for query, near in zip(sample[:TRIALS], np.argsort(away, 1)[:, : min(k, len(sample) - 1)], strict=True):
            order = np.fromiter(self.visits(query), np.int64)
            seen = np.empty(len(order), np.int64)
            seen[order] = count[order].cumsum()
            needed += seen[cells[near]].tolist()
        return float(np.quantile(needed, recall)) / len(sample) if needed else 1.0


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, centroids: int | None = None, recall: float = RECALL) -> DataFrame:
    """The k nearest rows of ``vectors`` (vec_id, embedding) to each row where ``is_query`` holds, itself left out.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    found = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    found = found.where(F.size("embedding") == (lengths["length"] if lengths else 0))
    queries = found.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = found.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= k + 1)
    entries = stored(entries.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    sample = entries.orderBy(F.xxhash64(F.col("ids")[0]), F.col("ids")[0]).limit(SAMPLE).select("embedding").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([row[0] for row in sample], float)
    index = MultiIndex(sample, centroids or centroids_for(entries.count()))
    share = index.share_for(sample, k, recall)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().astype(float).reshape(len(column), -1)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(index.cells(matrix(batch.column("embedding"))), pa.int32()))

    vector = vectors.schema["embedding"].dataType.simpleString()
    entries = stored(entries.mapInArrow(with_cells, f"embedding {vector}, ids array<long>, cell int"), "cells")
    held = {r["cell"]: r["count"] for r in entries.groupBy("cell").count().collect()}  # a row for each pair of centroids at most
    enough = share * sum(held.values())

    def with_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(matrix(batch.column("embedding"))):
                visited, seen = [], 0
                for cell in index.visits(query):
                    if cell in held:
                        visited.append(cell)
                        seen += held[cell]
                        if seen >= enough and seen > k:
                            break
                one = batch.slice(row, 1).take(pa.array([0] * len(visited)))
                yield one.append_column("cell", pa.array(visited, pa.int32()))

    visits = stored(queries.mapInArrow(with_visits, f"query_id long, embedding {vector}, cell int"), "visits")
    asked = {r["cell"]: r["count"] for r in visits.groupBy("cell").count().collect()}
    blocks = spark.createDataFrame([(c, -(-held[c] // BLOCK), -(-n // BLOCK)) for c, n in asked.items()] or [(-1, 1, 1)], "cell int, parts int, query_parts int")

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one of its side's blocks of the cell, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_at")
        return rows.join(F.broadcast(blocks), "cell").select(*rows.columns, F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(f"{own}_at"), every)

    def rank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        asked, known = (matrix(t["embedding"].combine_chunks()) for t in (queries, entries)) if len(queries) and len(entries) else (np.zeros((0, 1)), np.zeros((1, 1)))
        rows, columns, scores = [], [], []
        for row, query in enumerate(asked):
            away = np.sqrt(((known - query) ** 2).sum(1))
            least = np.flatnonzero(away <= np.partition(away, k)[k]) if len(away) > k + 1 else np.arange(len(away))
            rows += [row] * len(least)
            columns += least.tolist()
            scores += away[least].tolist()
        ids = entries["ids"].take(pa.array(columns, pa.int64()))
        return pa.table({"query_id": queries["query_id"].take(pa.array(rows, pa.int64())), "ids": ids, "score": pa.array(scores, pa.float64())})

    keys = ["cell", "parts_at", "query_parts_at"]
    asking = dealt(visits, "query_id", "query_parts", "parts").groupBy(*keys)
    answers = asking.cogroup(dealt(entries, "embedding", "parts", "query_parts").groupBy(*keys)).applyInArrow(rank, "query_id long, ids array<long>, score double")
    answers = answers.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    # Equal rows share a rank, so they can go after the cut, which Spark begins before the shuffle.
    order = F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").distinct()
