"""Jobs over the corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import work_dir
from reviewlens.llm import bpe, exact_dedup, language_model, nearest, packing, quality, sharding, simhash, substring_dedup, token_shards, toxicity
from reviewlens.sources.tables import read_table

SHARDS = 40
GOOD_SCORE = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in full training windows, one row per piece."""
    return packing.pack(documents(spark, data_dir)).drop("ids")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    return bpe.encode_and_decode(documents(spark, data_dir)).drop("ids")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(documents(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(documents(spark, data_dir)).drop("text_hash")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id and text without the passages that an earlier document has, and where they were."""
    return substring_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; the shards' numbers of documents differ by one at most."""
    found = sharding.assign_shards(documents(spark, data_dir), SHARDS)
    return found.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def write_token_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every document's tokens in shuffled binary shards, one row per sequence."""
    return token_shards.write_shards(documents(spark, data_dir), out_dir or work_dir(spark, "llm", "token-shards"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the ids is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    found = quality.score_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled judgements of a document, as the chain of classifiers takes them: poor text, then toxic text."""
    return read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of being poor and toxic, and whether it counts as toxic."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = toxicity.judge(docs, toxicity_labels(spark, data_dir), ["poor", "toxic"])
    scores = F.col("toxic_scores")
    return found.select("doc_id", "toxic", F.get(scores, 1).alias("toxic_score"), F.get(scores, 0).alias("poor_score"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability by a neural language model and by word counts; a fifth of the ids is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    found = language_model.score_texts(docs, ~held_out).withColumn("learnt", ~F.col("learnt"))
    return found.withColumnRenamed("learnt", "held_out")
