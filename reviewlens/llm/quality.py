"""Quality scores of documents: logistic regression on hashed words and word pairs.

The weights come from at most SAMPLE labelled documents.  Scores are probabilities of the label 1.
Null and empty texts are scored as texts without words.  Without labels every score is 0.5.
Repeated rows each get a row, an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.config import ship_package
from reviewlens.llm.common import portions, text_bytes
from reviewlens.llm.linear import SLOTS, features, fit_on_sample, score, train

SAMPLE = 16_384


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """doc_id and score for each row of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id and the label column)."""
    spark = docs.sparkSession
    ship_package(spark)
    weights = fit_on_sample(docs, labels, [label], sample, features, lambda rows, known: [train(rows, known[:, 0])])
    shared = spark.sparkContext.broadcast(weights[0] if weights else np.zeros(SLOTS + 1, np.float32))
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = [score(shared.value, features(text)) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
