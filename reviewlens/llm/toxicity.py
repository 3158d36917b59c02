"""Toxic documents, found with a chain of linear classifiers.

The categories are predicted one after the other, and the probabilities of the earlier ones are
features of the later ones.  While the chain is trained these probabilities come from models that
have not seen the document (out of fold), as they will when the chain meets new text.  The same
out-of-fold probabilities set the threshold of the last category, which decides: the one that gets
most labelled documents right.

Words, and their beginnings (so that inflected forms count together), are hashed to features; the
weights come from at most SAMPLE labelled documents.  Null and empty texts are scored as texts
without words.  Without labels nothing is toxic.  Repeated rows are judged alike.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.config import ship_package
from reviewlens.llm.common import free_name, plain_names, portions, text_bytes
from reviewlens.llm.linear import SLOTS, Features, features, fit_on_sample, score, train

SAMPLE = 8192
FOLDS = 3
STEPS = 20_000  # of training, for each model
PREFIXES = (4, 5)


def word_features(text: bytes) -> Features:
    return features(text, ngram=1, prefixes=PREFIXES)


def extended(row: Features, earlier: list[float]) -> Features:
    """The features with the probabilities of earlier categories, in slots behind those of the words."""
    return np.r_[row[0], SLOTS + np.arange(len(earlier))].astype(np.int64), np.r_[row[1], earlier]


def train_chain(rows: list[Features], labels: np.ndarray) -> list[np.ndarray]:
    """The weights of each category (a column of ``labels``) in turn, and the last one's threshold."""
    folds, chain = np.arange(len(rows)) % FOLDS, []
    unseen = np.zeros((len(rows), 0))
    for category, known in enumerate(labels.T):
        given = [extended(row, earlier) for row, earlier in zip(rows, unseen, strict=True)]
        found = np.zeros(len(rows))
        for fold in range(FOLDS):
            others = np.flatnonzero(folds != fold)
            weights = train([given[i] for i in others], known[others], SLOTS + category, steps=STEPS)
            for i in np.flatnonzero(folds == fold):
                found[i] = score(weights, given[i])
        chain.append(train(given, known, SLOTS + category, steps=STEPS))
        unseen = np.c_[unseen, found]
    return [*chain, np.array([best_threshold(unseen[:, -1], labels[:, -1])], np.float32)]


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold, between two scores, from which on calling documents positive is right most often."""
    order = np.argsort(scores)
    scores, labels = np.r_[0, scores[order], 1], labels[order]
    right = np.r_[0, np.cumsum(labels == 0)] + np.r_[np.cumsum(labels[::-1] == 1)[::-1], 0]
    cut = np.flatnonzero(right == right.max())
    cut = cut[len(cut) // 2]
    return float((scores[cut] + scores[cut + 1]) / 2)


def judge(
    docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE, verdict: str = "toxic", scores: str = "toxic_scores"
) -> DataFrame:
    """``docs`` (with text) and, for each category, its probability in the array ``scores``; ``verdict`` tells if the last holds.

    ``labels`` has doc_id and a column of 0 and 1 for each category, in the order of the chain.
    The names ``verdict`` and ``scores`` must be free in ``docs``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = fit_on_sample(docs, labels, categories, sample, word_features, train_chain)
    shared = spark.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(scores, T.ArrayType(T.DoubleType())), T.StructField(verdict, T.BooleanType())])
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *chain, threshold = shared.value or [np.array([2.0])]
        for batch in portions(batches):
            found = []
            for text in text_bytes(batch.column(text_at)):
                row, given = word_features(text), []
                for weights in chain:
                    given.append(score(weights, extended(row, given)))
                found.append(given)
            toxic = [bool(given) and given[-1] >= threshold[0] for given in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64())), pa.array(toxic, pa.bool_())], names=[f.name for f in schema])

    return plain_names(docs).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that are not toxic; all columns are kept."""
    verdict, scores = free_name(docs, "toxic"), free_name(docs, "toxic_scores")
    return judge(docs, labels, categories, sample, verdict, scores).where(~F.col(verdict)).drop(verdict, scores)
