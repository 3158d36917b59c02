"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read again as
the next stage's ``docs``.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import exact_dedup, jobs, packing, simhash, substring_dedup, toxicity
from reviewlens.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by classifiers trained on the labelled ones."""
    return toxicity.drop_toxic(docs, jobs.toxicity_labels(spark, data_dir), ["poor", "toxic"])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of three words, fingerprints at most two bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return substring_dedup.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in full training windows, one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
