"""Periodic runs in the words of a text: stretches that say the same passage over and over.

A run is a stretch whose words recur every ``period`` words (its smallest period) and that can't be
extended on either side.  Those of at least ``min_length`` words and ``min_repeats`` periods are
returned, and the text without their repetitions.

The search uses an enhanced suffix array of the words: suffixes in order, their places, and the
length that neighbours have in common (LCP).  Each LCP interval holds the suffixes that begin with
the same ``depth`` words.  Two of them that stand ``depth`` words apart and part right after those
words are a square that ends a run.  So each suffix of an interval's smaller side looks up the
places of the suffixes ``depth`` words before and after it; no tree is built.  Every square is then
rotated to the left as far as the words repeat, which gives the whole run.

A word that occurs less than ``min_repeats`` times in its text is in no run, so only the stretches
between such words, from ``min_length`` words on, are searched.  Ordinary prose has hardly any.

Words are what ASCII white space separates.  Null, empty and blank texts have no runs and leave an
empty text.  Texts of any length are searched whole; a task needs some hundred bytes for each word
of the longest one.  Repeated rows each get a row, other columns are left out, and an empty table
gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.config import ship_package
from reviewlens.llm.common import portions, text_bytes

MIN_LENGTH = 24
MIN_REPEATS = 3
CHECKS_TOGETHER = 2_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def doubled_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    A rank is the number of smaller suffixes; each array has a -1 more, for the empty suffix.
    """
    order = np.argsort(symbols, kind="stable")
    new = np.r_[True, symbols[order][1:] != symbols[order][:-1]]
    rank = np.full(len(symbols) + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    levels, width = [rank], 1
    tied = order[~(new & np.r_[new[1:], True])]
    while len(tied):
        keys = rank[tied] * len(rank) + rank[np.minimum(tied + width, len(symbols))] + 1
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        group = np.r_[True, rank[tied[1:]] != rank[tied[:-1]]]
        at = np.arange(len(tied))
        begin, group_begin = (np.maximum.accumulate(np.where(x, at, 0)) for x in (new, group))
        old, rank = rank, rank.copy()
        rank[tied] = old[tied] + begin - group_begin
        levels.append(rank)
        tied, width = tied[~(new & np.r_[new[1:], True])], 2 * width
    return levels


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols from positions a and b on (or before them, backwards) are equal."""
    length = np.zeros(len(a), np.int64)
    end = len(levels[0]) - 1
    for level in reversed(range(len(levels))):
        width, rank = 1 << level, levels[level]
        x, y = (a - length - width, b - length - width) if backwards else (a + length, b + length)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < end)
        length[inside & (rank[np.clip(x, 0, end)] == rank[np.clip(y, 0, end)])] += width
    return length


def nearest_smaller(values: np.ndarray, strictly: bool) -> np.ndarray:
    """For each value the last position before it with a smaller value (or an equal one, unless ``strictly``); -1 if none."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[found[open_] >= 0]
        before = values[found[open_]]
        open_ = open_[before >= values[open_] if strictly else before > values[open_]]
        found[open_] = found[found[open_]]
    return found


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First position and period of each square (a passage twice in a row) that does not go on with its period."""
    place = levels[-1][:-1]
    suffixes = np.empty_like(place)
    suffixes[place] = np.arange(len(place))
    depth = np.r_[0, common_length(levels, suffixes[:-1], suffixes[1:])]
    split = np.flatnonzero(depth)
    # The interval of a split holds the suffixes around it that share its depth; equal depths nest to the left.
    begin = np.maximum(nearest_smaller(depth, strictly=True), 0)[split]
    end = len(depth) - 1 - nearest_smaller(depth[::-1], strictly=False)[::-1][split]
    left = split - begin <= end - split
    first, size = np.where(left, begin, split), np.where(left, split - begin, end - split)
    other, other_end = np.where(left, split, begin), np.where(left, end, split)
    upto = np.cumsum(size)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(split):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + CHECKS_TOGETHER, "right")))
        node = np.repeat(np.arange(at, stop), size[at:stop])
        inner = np.arange(len(node)) - np.repeat(np.cumsum(size[at:stop]) - size[at:stop], size[at:stop])
        suffix, period = suffixes[first[node] + inner], depth[split[node]]
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(place))
            there = place[np.where(inside, partner, 0)]
            met = inside & (there >= other[node]) & (there < other_end[node])
            starts.append(np.minimum(suffix, partner)[met])
            periods.append(period[met])
        at = stop
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(symbols: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence of numbers, by start, then period."""
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    levels = doubled_ranks(symbols)
    start, period = squares(levels)
    rotated = common_length(levels, start, start + period, backwards=True)
    start, length = start - rotated, rotated + 2 * period
    # A multiple of a run's period gives the same stretch again, after the period itself.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    found = new & (length >= np.maximum(min_length, min_repeats * period))
    rows = np.stack([start, length, period], 1)[found]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """The runs of several texts, given as words, searched together."""
    sizes = np.array([len(words) for words in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, sizes.sum())
    text = np.repeat(np.arange(len(texts)), sizes)
    # Equal words of different texts get different numbers, and words too rare for a run one of their own.
    _, symbols, counts = np.unique(text * max(len(numbers), 1) + symbols, return_inverse=True, return_counts=True)
    rare = counts[symbols] < min_repeats
    edge = np.flatnonzero(np.r_[True, rare[1:] | rare[:-1] | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, np.int64)
    stretch = np.diff(np.r_[edge, len(text)])
    searched = np.repeat((stretch >= min_length) & ~rare[edge], stretch)
    searched[1:] |= searched[:-1] & ~searched[1:]  # one word more keeps stretches apart
    at = np.flatnonzero(searched)
    apart = rare[at] | np.r_[at[1:] != at[:-1] + 1, False]
    chosen = np.where(apart, len(counts) + np.arange(len(at)), symbols[at])
    rows = runs_of(chosen, min_length, min_repeats)
    rows[:, 0] = at[rows[:, 0]]
    owner = text[rows[:, 0]]
    rows[:, 0] -= begins[owner]
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those of a run after its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, its runs (start, length, period in words; by start, then period) and ``collapsed``.

    That text has single spaces between its words and says each repeated passage once.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least once")
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in portions(batches):
            texts = [text.split() for text in text_bytes(batch.column(1))]
            found = runs_of_texts(texts, min_length, min_repeats)
            short = pa.array([collapsed(words, runs) for words, runs in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            values = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found).T], fields=list(item))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, short], names=["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
