"""The corpus pipeline's stages on an odd table: nulls, blanks, repeats, and columns named like the operators' own."""

import datetime

import pytest

import corpus_pipeline
from reviewlens.llm import bpe

NAMES = "toxic toxic_scores removed repeats repeat_id repeat_hash digest place text_hash dropped_id row labels".split()
LONG = " ".join(f"word{i * i % 997}" for i in range(30_000))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A folder with invented documents and labels; a third of the documents is toxic by one bad word."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, `n.chars` int, tags map<string,int>, seen timestamp, " + ", ".join(f"{n} string" for n in NAMES)
    seen = datetime.datetime(2020, 1, 2, 3, 4, 5)

    def row(i, text):
        return (i, text, None if i is None or i % 2 else "en", i, {"a": 1}, seen, *NAMES)

    rows = [row(i, " ".join(f"w{i * 31 + j * j % 89}" for j in range(40)) + " vile" * (i % 3 == 0)) for i in range(300)]
    rows += [row(1000, None), row(1001, ""), row(1002, LONG + " "), row(1003, LONG), row(1004, "one"), row(1004, "one"), row(None, "no id"), row(None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_a_stage_keeps_columns_and_odd_rows(spark, table, name, stage):
    docs = spark.read.parquet(f"{table}/documents.parquet")
    found = stage(spark, docs, table)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r["tags"] == {"a": 1} and [r[n] for n in NAMES] == NAMES for r in rows)
    ids = {r["doc_id"] for r in rows}
    assert {1, 2, 1002, 1004} <= ids
    assert stage(spark, docs.limit(0), table).count() == 0


def test_the_pipeline_drops_toxic_documents_and_copies(spark, table):
    pieces = corpus_pipeline.run(spark, table).collect()
    ids = {p["doc_id"] for p in pieces}
    assert not {i for i in range(300) if i % 3 == 0} & ids
    assert {i for i in range(300) if i % 3} <= ids
    assert 1002 in ids and 1003 not in ids and len({1000, 1001} & ids) == 1


def test_packed_sequences_hold_the_tokens(spark, table):
    texts = {1: "one two three", 2: None, 3: LONG}
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), table).collect()
    codec = bpe.Codec(bpe.read_vocabulary())
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == next(iter(codec.encode([(text or "").encode()]))) + b"\2\0\0\0"
