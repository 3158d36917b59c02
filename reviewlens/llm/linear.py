"""Linear text classifiers: hashed word features and logistic regression by follow-the-regularised-leader.

Weights are learnt from a bounded sample of labelled documents, in one task; scoring is a sparse dot
product in every task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import mix, portions, text_bytes

SLOTS = 1 << 20
STEPS = 40_000
WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")  # UTF-8 letters and digits, or a run of other signs
Features = tuple[np.ndarray, np.ndarray]


def features(text: bytes, ngram: int = 2, prefixes: tuple[int, ...] = ()) -> Features:
    """Slots and values of a text's words, word n-grams and word beginnings; values have length 1."""
    words = WORDS.findall(text.lower())
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    found, gram = [hashes], hashes
    for n in range(1, ngram):
        gram = mix(gram[:-1] << np.uint64(1)) ^ hashes[n:]
        found.append(gram)
    found += [np.fromiter((crc32(w[:n], n) for w in words if len(w) >= n), np.uint64) for n in prefixes]
    slots, counts = np.unique(np.concatenate(found) % np.uint64(SLOTS), return_counts=True)
    values = np.log1p(counts)
    return slots.astype(np.int64), values / max(np.sqrt((values**2).sum()), 1e-9)


def probability(score: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def train(rows: list[Features], labels: np.ndarray, slots: int = SLOTS, rate: float = 1.0, l1: float = 0.05, l2: float = 0.1, steps: int = STEPS) -> np.ndarray:
    """Weights for each slot and, last, the intercept; the rows are gone through until ``steps`` are done, at least once."""
    z, n = np.zeros((2, slots + 1))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    rows = [(np.append(at, slots), np.append(values, 1.0)) for at, values in rows]
    for _ in range(-(-steps // max(len(rows), 1))):
        for (at, values), label in zip(rows, labels, strict=True):
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at)
            slope = (probability(w @ values) - label) * values
            n[at] = n_at + slope**2
            z[at] = z_at + slope - (np.sqrt(n[at]) - np.sqrt(n_at)) / rate * w
    return weights(z, n).astype(np.float32)


def score(weights: np.ndarray, row: Features) -> float:
    return float(probability(weights[row[0]] @ row[1] + weights[-1]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, names: list[str], size: int, extract: Callable[[bytes], Features], fit: Callable[[list[Features], np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
    """What ``fit`` makes of at most ``size`` labelled documents, chosen and ordered by a hash of their id.

    ``labels`` has doc_id and the columns ``names``; rows with a null in them are left out.  The sample is
    bounded, so it is sent to the documents, and one task can hold it: of rows with the same id, only one is
    learnt from.  Without any, the list is empty.
    """
    chosen = labels.select("doc_id", F.array(*[F.col(n).cast("double") for n in names]).alias("labels")).dropna().where(~F.exists("labels", F.isnull))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "labels").limit(size)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "labels", "text")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = [extract(text) for text in text_bytes(batch.column(2))]
            columns = [pa.array([x[i].tobytes() for x in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "labels", "slots", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, known = [], []
        for batch in batches:
            rows += [(np.frombuffer(a), np.frombuffer(b)) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            known += batch.column(1).to_pylist()
        rows = [(slots.view(np.int64), values) for slots, values in rows]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in fit(rows, np.array(known))], pa.binary())], names=["weights"])

    rows = texts.mapInArrow(featurise, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, labels array<double>, slots binary, values binary")
    one = rows.groupBy("doc_id").agg(F.min(F.struct("labels", "slots", "values")).alias("row")).select("doc_id", "row.*")
    ordered = one.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    return [np.frombuffer(r["weights"], np.float32) for r in ordered.mapInArrow(learn, "weights binary").collect()]
