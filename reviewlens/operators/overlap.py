"""Items that share most of their users, exactly and without a row for every pair of a user's items.

Items are numbered and cut into blocks.  A user's items within a block form one list, and the
lists of a user meet in pairs; each pair of lists goes to the cell of its two blocks.  The users of
a cell are dealt out to several tasks.  Each counts how many users every two items share, and the
counts of a cell are added up.  Only the ``k`` most similar items of every item leave a cell, and a
window over those picks the final ones.

So the shuffle grows with the blocks a user touches, not with the square of their items.  Counts are kept
only for items that share a user: with more items there are more cells, but few such pairs in each.  A
task holds at most the BLOCK x BLOCK counts of one cell, however many users an item has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.config import default_parallelism, ship_package

BLOCK = 2048
PRODUCTS_TOGETHER = 2_000_000  # item pairs that are counted in one step
PAIRS_WORTH_A_TASK = 10_000
PAIRS_A_TASK = 2_000_000


def lists_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and the length of each list."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64)


class SharedUsers:
    """How many users every two items of a cell share; a pair has the code left item * block + right item."""

    def __init__(self, block: int):
        self.block = block
        self.codes, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((codes, counts))
        self.n_waiting += len(codes)
        if self.n_waiting > PRODUCTS_TOGETHER:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Add up what was counted so far: the distinct codes, ascending, and their counts."""
        if self.waiting:
            codes, counts = (np.concatenate(x) for x in zip((self.codes, self.counts), *self.waiting, strict=True))
            if len(codes) * 8 > self.block**2:
                shared = np.bincount(codes, counts, self.block**2)
                self.codes = np.flatnonzero(shared)
                self.counts = shared[self.codes].astype(np.int64)
            elif len(codes):
                order = np.argsort(codes, kind="stable")
                codes, counts = codes[order], counts[order]
                first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
                self.codes, self.counts = codes[first], np.add.reduceat(counts, first)
            self.waiting, self.n_waiting = [], 0
        return self.codes, self.counts


def count_pairs(shared: SharedUsers, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> None:
    """Add 1 to ``shared`` at every (left item, right item) of each row; both sides are lists as of ``lists_of``."""
    (a, a_lengths), (b, b_lengths) = left, right
    b_start = np.cumsum(b_lengths) - b_lengths
    # One entry for each left item: the right list it meets.
    meets, starts = np.repeat(b_lengths, a_lengths), np.repeat(b_start, a_lengths)
    upto = np.cumsum(meets)
    begin = 0
    while begin < len(a):
        done = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, done + PRODUCTS_TOGETHER, "right")))
        lengths = meets[begin:end]
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        codes = np.repeat(a[begin:end].astype(np.int64) * shared.block, lengths) + b[np.repeat(starts[begin:end], lengths) + place]
        shared.add(codes, np.ones(len(codes), np.int64))
        begin = end


def most_similar(row: np.ndarray, column: np.ndarray, both: np.ndarray, own: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, column, shared users and similarity of the k best columns of each row; ties go to the smaller column.

    ``both`` are the users that a row and a column share, ``own`` and ``others`` those of every row and every column.
    """
    similarity = both / (own[row] + others[column] - both)
    order = np.lexsort((column, -similarity, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    best = order[place < k]
    return row[best], column[best], both[best], similarity[best]


def shares(n_pairs: int, parallelism: int) -> int:
    """Into how many tasks a cell's users are dealt: enough to use all cores, and more only where there are many pairs."""
    return max(1, min(math.ceil(n_pairs / PAIRS_WORTH_A_TASK), max(parallelism, math.ceil(n_pairs / PAIRS_A_TASK))))


def similar_items(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each item of the distinct ``pairs`` (user, item from 1 on, n_users of the item) the k most similar others.

    Similarity is the number of shared users divided by the number of users of either item; items
    without a shared user are left out, and ties go to the smaller item.
    Returns item, rank (from 1), other, shared, similarity.
    """
    ship_package(pairs.sparkSession)
    at = F.col("item") - 1
    lists = pairs.select("user", (at / BLOCK).cast("int").alias("block"), F.struct((at % BLOCK).cast("int").alias("at"), "n_users").alias("one"))
    lists = lists.groupBy("user", "block").agg(F.collect_list("one").alias("items"))
    left = lists.select("user", F.col("block").alias("a"), F.col("items.at").alias("a_items"), F.col("items.n_users").alias("a_users"))
    right = lists.select("user", F.col("block").alias("b"), F.col("items.at").alias("b_items"), F.col("items.n_users").alias("b_users"))
    n_pairs, last_item = pairs.agg(F.count(F.lit(1)), F.max("item")).first()
    # Several blocks make several cells, which share the users' lists and the cores already.
    parts = math.ceil(shares(n_pairs, default_parallelism(pairs.sparkSession)) / math.ceil((last_item or 1) / BLOCK))
    # A single item makes no pair with itself.
    met = left.join(right, "user").where("a < b or a = b and size(a_items) > 1").withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts))).drop("user")

    parts_of_cells = "a int, b int, codes binary, counts binary, users binary"

    def packed(cell: tuple[int, int], shared: SharedUsers, users: np.ndarray) -> pa.RecordBatch:
        codes, counts = shared.settle()
        known = pa.compress(users.tobytes(), "zstd", asbytes=True)
        columns = [pa.array([cell[0]], pa.int32()), pa.array([cell[1]], pa.int32()), *(pa.array([x.astype(np.int32).tobytes()]) for x in (codes, counts)), pa.array([known])]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "codes", "counts", "users"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, shared, users = None, None, None
        for batch in batches:
            a, b = (batch.column(name).to_numpy() for name in ("a", "b"))
            edges = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else []
            for begin, end in zip(edges, [*edges[1:], len(a)], strict=True):
                if cell != (a[begin], b[begin]):
                    if cell:
                        yield packed(cell, shared, users)
                    cell, shared, users = (a[begin], b[begin]), SharedUsers(BLOCK), np.zeros((2, BLOCK), np.int64)
                part = batch.slice(begin, end - begin)
                left, right = lists_of(part.column("a_items")), lists_of(part.column("b_items"))
                users[0, left[0]] = lists_of(part.column("a_users"))[0]
                users[1, right[0]] = lists_of(part.column("b_users"))[0]
                count_pairs(shared, left, right)
        if cell:
            yield packed(cell, shared, users)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the counts of each cell; an item's number of users is the same in all parts that know it."""
        cell, shared, users = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                a, b, codes, counts, known = (column[i] for column in batch.columns)
                if cell != (a.as_py(), b.as_py()):
                    if cell:
                        yield from best(cell, shared, users)
                    cell, shared, users = (a.as_py(), b.as_py()), SharedUsers(BLOCK), np.zeros((2, BLOCK), np.int64)
                shared.add(*(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in (codes, counts)))
                users = np.maximum(users, np.frombuffer(pa.decompress(known.as_buffer(), users.nbytes, "zstd"), np.int64).reshape(2, BLOCK))
        if cell:
            yield from best(cell, shared, users)

    def best(cell: tuple[int, int], shared: SharedUsers, users: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = (int(block) * BLOCK + 1 for block in cell)
        codes, both = shared.settle()
        row, column = np.divmod(codes, BLOCK)
        if a == b:
            others = row != column
            yield found(a, a, *most_similar(row[others], column[others], both[others], users[0], users[0], k))
        else:
            yield found(a, b, *most_similar(row, column, both, users[0], users[1], k))
            yield found(b, a, *most_similar(column, row, both, users[1], users[0], k))

    def found(first: int, first_other: int, row: np.ndarray, column: np.ndarray, both: np.ndarray, similarity: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(row + first, pa.int64()), pa.array(column + first_other, pa.int64()), pa.array(both, pa.int64()), pa.array(similarity, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names=["item", "other", "shared", "similarity"])

    counted = met.repartition("a", "b", "part").sortWithinPartitions("a", "b").mapInArrow(count, parts_of_cells)
    cells = counted.repartition("a", "b").sortWithinPartitions("a", "b")
    candidates = cells.mapInArrow(add_up, "item long, other long, shared long, similarity double")
    order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    return candidates.withColumn("rank", order).where(F.col("rank") <= k).select("item", "rank", "other", "shared", "similarity")
