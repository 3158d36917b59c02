"""Packing of tokenised documents into training windows of several context sizes.

A document goes to the smallest window size that holds it; one longer than the largest
window is first cut into full ones.  Each size is then packed, longest documents first, and
the gap behind a document is filled with the longest shorter documents that fit; when none
does, the shortest one left is cut.  So every window is full and cuts at most one document,
apart from the last window of all.  Windows of equal size are dealt to step groups that hold
equally many tokens and, as near as may be, an equal attention cost (the sum of the squares
of the piece lengths).

A task packs what it reads in runs of RUN_TOKENS ids, so nothing is shuffled and memory is
bounded.  What is left over at a task's end, less than one window, is packed in a second
round with the leftovers of up to TASKS_TOGETHER tasks.

Null and empty texts are a document of one token, its end mark.  Repeated rows and ids are
packed as they come.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.bpe import Codec, read_vocabulary
from reviewlens.llm.common import portions, stored, text_bytes

WINDOWS = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 8 * 4096
RUN_TOKENS = 4_000_000
TASKS_TOGETHER = 512
SECOND_ROUND = 1 << 62  # sequence ids of the second round start here

PIECE = {
    "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int32(), "step_group": pa.int64(),
    "task": pa.int32(), "ids": pa.binary(),
}
PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window int, step_group long, task int, ids binary"
)


def fill_windows(lengths: list[int], windows: tuple[int, ...], last: bool = False) -> tuple[list, list]:
    """Pack documents given by length; returns the filled windows and the pieces left over.

    A window is (size, pieces), a piece (length, document, start).  The pieces left over hold
    fewer tokens than the window they need, or none with ``last``.
    """
    largest, filled, pool = windows[-1], [], []
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= largest:
            filled.append((largest, [(largest, doc, start)]))
            start += largest
        if length > start:
            pool.append((length - start, doc, start))
    pool.sort()
    left = sum(piece[0] for piece in pool)
    while pool:
        size = next(w for w in windows if w >= pool[-1][0])
        if left < size:
            if last:
                filled.append((next(w for w in windows if w >= left), pool))
                pool = []
            break
        pieces = [pool.pop()]
        gap = size - pieces[0][0]
        while gap:
            fits = bisect_right(pool, (gap + 1,))
            length, doc, start = pool.pop(max(fits - 1, 0))
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            pieces.append((length, doc, start))
            gap -= length
        filled.append((size, pieces))
        left -= size
    return filled, pool


def step_groups(filled: list, step_tokens: int) -> list[int]:
    """A step group for each window: windows of one size, dealt back and forth in order of attention cost."""
    groups, used = [0] * len(filled), 0
    for size in sorted({size for size, _ in filled}):
        own = [i for i, (w, _) in enumerate(filled) if w == size]
        own.sort(key=lambda i: -sum(length * length for length, _, _ in filled[i][1]))
        count = -(-len(own) * size // step_tokens)
        for place, i in enumerate(own):
            lap, at = divmod(place, count)
            groups[i] = used + (count - 1 - at if lap % 2 else at)
        used += count
    return groups


class Packer:
    """Packs runs of documents within a task and numbers their sequences and step groups."""

    def __init__(self, id_type: pa.DataType, windows: tuple[int, ...], step_tokens: int, first: int):
        self.id_type, self.windows, self.step_tokens = id_type, windows, step_tokens
        self.task = TaskContext.get().partitionId()
        self.sequence = self.group = first + (self.task << 32)

    def pack(self, docs: list[tuple], last: bool = False) -> tuple[pa.RecordBatch, list[tuple]]:
        """Docs are (id, start, tokens of the whole document, ids); returns packed pieces and the docs left over."""
        filled, rest = fill_windows([len(ids) // 4 for *_, ids in docs], self.windows, last)
        rows, groups = [], step_groups(filled, self.step_tokens)
        for (size, pieces), group in zip(filled, groups, strict=True):
            offset = 0
            for length, doc, start in pieces:
                name, before, tokens, ids = docs[doc]
                own = ids[4 * start : 4 * (start + length)]
                rows.append((name, before + start, length, zlib.crc32(own), tokens, self.sequence, offset, size, self.group + group, self.task, own))
                offset += length
            self.sequence += 1
        self.group += max(groups, default=-1) + 1
        left = [(docs[d][0], docs[d][1] + s, docs[d][2], docs[d][3][4 * s : 4 * (s + n)]) for n, d, s in rest]
        return self.batch(rows), left

    def leftovers(self, docs: list[tuple]) -> pa.RecordBatch:
        return self.batch([(name, start, len(ids) // 4, None, tokens, None, None, None, None, self.task, ids) for name, start, tokens, ids in docs])

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * (1 + len(PIECE))
        types = [self.id_type, *PIECE.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", *PIECE])


def pack(docs: DataFrame, vocabulary: str | None = None, windows: tuple[int, ...] = WINDOWS, end_id: int = END_ID, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): where it lies in the document and in its sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in the
    sequence, ``ids`` are its ids as little-endian unsigned 32-bit integers and ``ids_crc32`` is their CRC-32.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE_SCHEMA}"
    end = np.array([end_id], "<u4").tobytes()

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, packer, run, size = Codec(shared.value), None, [], 0
        for batch in portions(batches):
            packer = packer or Packer(batch.column(0).type, windows, step_tokens, 0)
            for name, ids in zip(batch.column(0).to_pylist(), codec.encode(text_bytes(batch.column(1))), strict=True):
                run.append((name, 0, len(ids) // 4 + 1, ids + end))
                size += len(ids) // 4 + 1
                if size >= RUN_TOKENS:
                    packed, run = packer.pack(run)
                    size = sum(len(ids) // 4 for *_, ids in run)
                    yield packed
        if packer:
            packed, run = packer.pack(run)
            yield packed
            yield packer.leftovers(run)

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, run = None, []
        for batch in batches:
            packer = packer or Packer(batch.column(0).type, windows, step_tokens, SECOND_ROUND)
            run += zip(*(batch.column(name).to_pylist() for name in ("doc_id", "start", "doc_tokens", "ids")), strict=True)
            if sum(len(ids) for *_, ids in run) >= 4 * RUN_TOKENS:
                packed, run = packer.pack(run)
                yield packed
        if packer:
            yield packer.pack(run, last=True)[0]

    first = stored(rows.mapInArrow(first_round, schema), "packing")
    left = first.where("sequence_id is null").repartition(F.expr(f"task div {TASKS_TOGETHER}")).sortWithinPartitions("task", "doc_id", "start")
    return first.where("sequence_id is not null").unionByName(left.mapInArrow(second_round, schema)).drop("task")
