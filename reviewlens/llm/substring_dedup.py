"""Removal of lines and passages that documents share, by hashing lines and units of them.

Every line is cut into units of a few words, each unit gets a digest of its words (A-Z in lower
case, white space ignored), and digests are grouped over all documents.  The occurrence in the
document with the smallest id, at the smallest offset, stays; neighbouring repeats are joined to
passages, and those of at least ``min_words`` words are removed.

A whole line is hashed too, and removed where an earlier line has the same words, from
``min_line_words`` words on: notices, menus and other boilerplate are short but stand alone.
Shorter lines (a heading, an answer, a bracket) are often equal by chance; they only go as part
of a longer passage.

A shared passage often stands in the middle of other text, so lines are cut where their content
says: at a word pair whose hash is the smallest among its RADIUS neighbours on either side, and
MAX_WORDS after that where none is (in text that repeats one word).
Copies of a passage are thus cut alike wherever they stand, but for a few words at their edges.

Digests have 96 bits and come from 64-bit hashes of the words, so different lines don't meet by chance.

Null texts stay null and empty ones empty.  A text may end up empty; its row stays.  Rows equal in
id and text count as one document, so they are cut alike.  Null ids rank last.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.config import ship_package
from reviewlens.llm.common import free_name, mix, plain_names, portions, stored, text_bytes

RADIUS = 4
MAX_WORDS = 16
MIN_WORDS = 16
MIN_LINE_WORDS = 3
LINE = np.uint64(0x9E3779B97F4A7C15)  # keeps the digests of lines apart from those of units
STEP = np.uint64(0xD1B54A32D192ED03)  # makes a word's share of a digest depend on its place; any odd number
REMOVED = "array<struct<start:int,end:int,keep_id:{id},keep_byte:int>>"


def digests(words: np.ndarray, place: np.ndarray, first: np.ndarray, kind: np.uint64) -> np.ndarray:
    """For each stretch of words from ``first`` on, two numbers made of their hashes and places."""
    spread = mix(words + (place.astype(np.uint64) + np.uint64(1)) * STEP ^ kind)
    return np.stack([np.add.reduceat(x, first) for x in (spread, mix(spread ^ words))])


def units(text: bytes, min_line_words: int = MIN_LINE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests (two rows), first byte and end of each unit and whole line, and if it is a line; each reaches to the next one's first word."""
    words = text.lower().split()
    if not words:
        return np.zeros((2, 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    raw = np.frombuffer(text, np.uint8)
    space = (raw == 32) | (raw >= 9) & (raw <= 13)
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    lines = np.cumsum(raw == 10)[starts]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = np.full(len(words) + 2 * RADIUS, np.iinfo(np.uint64).max)
    pairs[RADIUS + 1 : RADIUS + len(words)] = mix(hashes[:-1] * STEP + hashes[1:])
    around = np.lib.stride_tricks.sliding_window_view(pairs, 2 * RADIUS + 1)
    least = (around[:, RADIUS] == around.min(1)) & (around[:, RADIUS] != around[:, RADIUS - 1])
    line = np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]])
    line_words = np.diff(np.r_[line, len(words)])
    line_digests = digests(hashes, np.arange(len(words)) - np.repeat(line, line_words), line, LINE)
    line_ends = np.r_[starts[line[1:]], len(text)]
    whole = line_words >= min_line_words
    least[line] = True
    first = np.flatnonzero(least)
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.r_[first, len(words)]))
    first, place = np.flatnonzero(place % MAX_WORDS == 0), place % MAX_WORDS
    begins = starts[first]
    return (
        np.concatenate([digests(hashes, place, first, np.uint64(0)), line_digests[:, whole]], 1), np.r_[begins, starts[line[whole]]], np.r_[begins[1:], len(text), line_ends[whole]],
        np.repeat([False, True], [len(first), whole.sum()]),
    )


def joined(repeats: list[dict]) -> list[list[dict]]:
    """Runs of repeats that touch or overlap, in order."""
    runs: list[list[dict]] = []
    end = -1
    for repeat in sorted(repeats, key=lambda u: u["start"]):
        if repeat["start"] <= end:
            runs[-1].append(repeat)
        else:
            runs.append([repeat])
        end = max(end, repeat["end"])
    return runs


def passages(repeats: list[dict], text: bytes, min_words: int) -> list[tuple]:
    """Neighbouring repeats joined: first byte, end, and where the longest of them stays (id and first byte).

    Of a run with too few words, its whole lines are left.
    """
    found = []
    for run in joined(repeats):
        enough = len(text[run[0]["start"] : max(u["end"] for u in run)].split()) >= min_words
        for part in [run] if enough else joined([u for u in run if u["line"]]):
            longest = max(part, key=lambda u: (u["end"] - u["start"], u["line"]))
            found.append((part[0]["start"], max(u["end"] for u in part), longest["keep_id"], longest["keep_byte"]))
    return found


def text_hash(text: Column | str = "text") -> Column:
    """Tells apart the texts of rows with the same id."""
    return F.shiftright(F.xxhash64(text), 32).cast("int")


def repeated_units(docs: DataFrame, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Units and lines of ``docs`` (doc_id, text) that occur earlier: doc_id, text_hash, start, end, line, keep_id, keep_byte."""
    rows = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash int, digest long, check int, start int, end int, line boolean"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [units(text, min_line_words) for text in text_bytes(batch.column(2))]
            doc = pa.array(np.repeat(np.arange(len(found)), [len(u[1]) for u in found]))
            digest, starts, ends, lines = (np.concatenate(x, -1) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(doc), batch.column(1).take(doc), pa.array(digest[0].view(np.int64)),
                    pa.array((digest[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(lines),
                ],
                names=["doc_id", "text_hash", "digest", "check", "start", "end", "line"],
            )

    found = stored(rows.mapInArrow(cut, schema), "units")
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash", "start")
    groups = found.groupBy("digest", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # Stored, so that both sides of the join are plain shuffles and a unit that very many documents have can be split.
    groups = stored(groups.select("digest", "check", "first"), "repeated-units")
    return found.join(groups, ["digest", "check"]).where(place != F.col("first")).select(
        "doc_id", "text_hash", "start", "end", "line", F.col("first.doc_id").alias("keep_id"), F.col("first.start").alias("keep_byte")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "removed", min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` with repeated lines and passages cut out of ``text``, all columns kept, and the column ``removed``.

    That column, whose name must be free in ``docs``, lists the passages: start and end in code points of the original text, and the
    id of the document, and the byte of its text, where the longest line or unit of the passage stays.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A set, since rows equal in id and text have the same units: these shrink to one of each before the shuffle.
    repeats = repeated_units(docs, min_line_words).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end", "line", "keep_id", "keep_byte")).alias("repeats"))
    names = [free_name(docs, n) for n in ("repeat_id", "repeat_hash", "repeats")]
    repeats = repeats.toDF(*names)
    same = docs["doc_id"].eqNullSafe(repeats[names[0]]) & (text_hash(docs["text"]) == repeats[names[1]])
    joined = docs.join(repeats, same, "left").drop(*names[:2])
    schema = T.StructType([*docs.schema.fields, T.StructField(removed, T._parse_datatype_string(REMOVED.format(id=id_type)))])
    text_at, repeats_at = docs.columns.index("text"), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts, spans = batch.column(text_at).cast(pa.binary()).to_pylist(), []
            for i, repeats in enumerate(batch.column(repeats_at).to_pylist()):
                text = texts[i]
                found = passages(repeats or [], text, min_words)
                spans.append([{"start": len(text[:a].decode()), "end": len(text[:b].decode()), "keep_id": k, "keep_byte": at} for a, b, k, at in found])
                if found:
                    edges = [0, *(edge for a, b, *_ in found for edge in (a, b)), len(text)]
                    texts[i] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            item = batch.schema.field(repeats_at).type.value_type
            kept = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("keep_id", item.field("keep_id").type), ("keep_byte", pa.int32())])
            columns = batch.columns[:repeats_at]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(kept))], names=[f.name for f in schema])

    return plain_names(joined).mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` with repeated lines and passages cut out of ``text``, and no column more."""
    removed = free_name(docs, "removed")
    return remove_repeats(docs, min_words, removed, min_line_words).drop(removed)
