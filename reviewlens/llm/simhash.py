"""Near-duplicate documents by SimHash, linked with a self-join of a binary trie.

A fingerprint has a bit for each of the 64 bits of a shingle's XXH64 (seed 42): 1 if more than
half of the document's shingles have it.  Documents are linked when their fingerprints differ
in at most ``distance`` bits, and a group is what links reach.

The distinct fingerprints stand in a binary trie.  Its self-join goes down pairs of nodes
together, adds up the bits in which they differ, and drops a pair once these exceed the
distance.  To spread it over tasks, the fingerprint is cut into distance + 2 segments: two
fingerprints within the distance agree on at least two of these, so each pair of segments, with
its value, makes a trie of its own.  A task returns a spanning forest of the links it finds, not
the links, so a family of many similar fingerprints costs no more rows than it has members.

Null and blank texts have the fingerprint 0, which links like any other.  Texts of fewer words
than a shingle are one shingle.  Rows equal in id and text are one document.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.common import free_name, portions, stored, text_bytes
from reviewlens.llm.components import components

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
HASHES_TOGETHER = 1 << 16
TRIE_ROWS = 200_000  # fingerprints joined at once, whole tries
PAIRS_TOGETHER = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    words = text.lower().split()  # of bytes: changes A-Z only and cuts at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for part in range(0, len(ends), HASHES_TOGETHER):
        hashes = [digest(joined[b:e], SEED) for b, e in zip(begins[part : part + HASHES_TOGETHER], ends[part : part + HASHES_TOGETHER])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the fingerprint as a signed long, and a hash of the text."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, fingerprint long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], names=["doc_id", "text_hash", "fingerprint"])

    return rows.mapInArrow(run, schema)


def trie_pairs(trie: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of values within the distance, in the same trie; both arrays sorted, values distinct in a trie."""
    n = len(values)
    ones = np.zeros((64, n + 1), np.int32)  # set bits before each position: where a node's second child begins
    for level in range(64):
        np.cumsum(values >> np.uint64(63 - level) & np.uint64(1), out=ones[level, 1:])
    begins = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]])
    ends = np.r_[begins[1:], n]
    several = ends - begins > 1
    begins, ends = begins[several], ends[several]
    work = [(0, begins, ends, begins, ends, np.zeros(len(begins), np.int8))]
    while work:
        level, a, a_end, b, b_end, differ = work.pop()
        if len(a) > PAIRS_TOGETHER:
            half = len(a) // 2
            work += [(level, *(x[part] for x in (a, a_end, b, b_end, differ))) for part in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(values[left] ^ values[right]) <= distance
        yield left[near], right[near]
        a, a_end, b, b_end, differ = (x[~single] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        bits = ones[level]
        a_mid, b_mid = a_end - (bits[a_end] - bits[a]), b_end - (bits[b_end] - bits[b])
        other = a != b  # a node paired with itself gives its two children's pair once
        parts = [
            (a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ), (a, a_mid, b_mid, b_end, differ + 1),
            tuple(x[other] for x in (a_mid, a_end, b, b_mid, differ + 1)),
        ]
        a, a_end, b, b_end, differ = (np.concatenate(x) for x in zip(*parts, strict=True))
        keep = (differ <= distance) & (a < a_end) & (b < b_end) & ((a != b) | (a_end - a > 1))
        work.append((level + 1, *(x[keep] for x in (a, a_end, b, b_end, differ))))


def hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of each pair a, b in a forest given by every node's root."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root = root[root]
    return root


def links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that connect the distinct ``values`` (one column of longs) as all pairs within the distance do."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair) for pair in combinations(range(distance + 2), 2)]
    value = F.col(values.columns[0])
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tries = F.explode(F.array(*[F.struct(F.lit(i).alias("segments"), value.bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]))
    rows = values.select(value.alias("value"), tries.alias("trie")).select("value", F.xxhash64("trie.segments", "trie.shared").alias("trie"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, found in whole_tries(batches):
            order = np.lexsort((found, trie))
            trie, found = trie[order], found[order]
            root = np.arange(len(found))
            for a, b in trie_pairs(trie, found, distance):
                root = hang(root, a, b)
            child = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(found[x].view(np.int64)) for x in (child, root[child])], names=["a", "b"])

    return rows.repartition("trie").sortWithinPartitions("trie").mapInArrow(join, "a long, b long")


def whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of rows sorted by trie, of at least TRIE_ROWS but for the last, that split no trie."""
    trie, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        trie = np.r_[trie, batch.column("trie").to_numpy()]
        values = np.r_[values, batch.column("value").to_numpy().view(np.uint64)]
        if len(trie) > TRIE_ROWS and (end := np.searchsorted(trie, trie[-1])):
            yield trie[:end], values[:end]
            trie, values = trie[end:], values[end:]
    if len(trie):
        yield trie, values


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (hex), component_id (the smallest id that links reach), text_hash."""
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one document of each group, that with the smallest id; all columns are kept.

    Null ids rank last; among equal ids, the text with the smallest hash stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(docs.select(place.alias("doc_id"), "text"), shingle_words, distance)
    text_hash, dropped_id = free_name(docs, "text_hash"), free_name(docs, "dropped_id")
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id.doc_id").alias(dropped_id), F.col("text_hash").alias(text_hash)).distinct()
    same = docs["doc_id"].eqNullSafe(dropped[dropped_id]) & (F.xxhash64(docs["text"]) == dropped[text_hash])
    return docs.join(dropped, same, "left_anti")
