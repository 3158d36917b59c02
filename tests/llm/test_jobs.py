"""The corpus jobs over small tables with invented rows: which rows they take, and the columns they add."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import jobs, substring_dedup

WORDS = "river stone walks under the quiet moon while seven green boats drift past an old mill".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with 400 documents (every fourth is junk), labels of most of them, and 250 vectors."""
    folder, r = str(tmp_path_factory.mktemp("corpus")), random.Random(1)
    texts = [" ".join(r.choice(WORDS) for _ in range(12)) + (" ### $$$" if i % 4 == 0 else "") for i in range(398)]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, None, ""])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 != 0), 0) for i in range(380)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(1).normal(size=(250, 4)).tolist()
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_quality_scores_and_held_out_documents(spark, tables):
    found = {r["doc_id"]: r for r in jobs.score_documents(spark, tables).collect()}
    assert sorted(found) == list(range(400))
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)
    right = [found[i]["predicted"] == int(i % 4 != 0) for i in range(398) if found[i]["held_out"]]
    assert np.mean(right) > 0.95


def test_shards_hold_equal_numbers_of_documents(spark, tables):
    found = jobs.shard_documents(spark, tables).collect()
    assert {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
    assert Counter(r["shard"] for r in found) == dict.fromkeys(range(40), 10)
    assert sorted((r["shard"], r["slot"]) for r in found) == [(shard, slot) for shard in range(40) for slot in range(10)]


def test_every_hundredth_vector_is_a_query(spark, tables):
    found = jobs.search_embeddings(spark, tables).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in (0, 100, 200) for rank in range(1, 11)]


def test_repeated_lines_equal_brute_force(spark):
    # Lines of different words, so that only whole lines repeat.
    r = random.Random(4)
    pool = [" ".join(f"{r.choice(WORDS)}{line}x{i}" for i in range(r.randrange(3, 12))) for line in range(150)]
    texts = {i: [r.choice(pool) for _ in range(r.randrange(8))] for i in range(60)}
    seen, kept = set(), {}
    for i, lines in texts.items():
        kept[i] = [line for line in lines if not (line in seen or seen.add(line))]
    docs = spark.createDataFrame([(i, "\n".join(lines).upper() if i % 2 else "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    found = {row["doc_id"]: row["text"].lower().split() for row in substring_dedup.drop_repeats(docs.repartition(5)).collect()}
    assert found == {i: " ".join(lines).split() for i, lines in kept.items()}
