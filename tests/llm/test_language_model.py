"""The language model: word counts against brute force, probabilities that add up to 1, and better scores than counts alone."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import language_model as lm

SCHEMA = "doc_id long, text string, learnt int, block string"
# Two invented languages that share no word: the words before tell which one goes on.
LANGUAGES = [[a + b for a in start for b in end] for start, end in (("ka ko ku", "ri ra ro"), ("mel mol mul", "tin tan ton"))]


def sentence(r):
    words = [x.replace(" ", "") for x in r.choice(LANGUAGES)]
    return " ".join(r.choice(words) + r.choice(["", "", "", str(r.randrange(5000))]) for _ in range(r.randrange(5, 60)))


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


def test_scores(spark):
    r = random.Random(3)
    rows = [(i, sentence(r), None, "x") for i in range(600)]
    rows += [(600, None, 1, None), (601, "", 1, None), (602, " \n\t", 1, None), (603, "KARI É é", 1, None), (604, "kari " * 20_000, 1, None), (None, "mel", 0, None), (5, rows[5][1], None, "x")]
    found = lm.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("doc_id") % 5 != 1).collect()
    assert len(found) == len(rows)
    counts = Counter(w for i, text, *_ in rows if i is not None and i % 5 != 1 for w in tokens(text))
    total, known = sum(counts.values()), len(counts)
    texts = {i: text for i, text, *_ in rows}
    for row in found:
        words = tokens(texts[row["doc_id"]])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (known + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    held_out = [row for row in found if not row["learnt"] and row["n_tokens"] > 5]
    assert sum(row["score"] for row in held_out) > sum(row["base_score"] for row in held_out) + 0.1 * sum(row["n_tokens"] for row in held_out)


def test_probabilities_add_up():
    shares = np.array([0.5, 0.3, 0.15, 0.05])
    r = np.random.default_rng(2)
    words = r.choice(4, 5000, p=shares).astype(np.int32)
    context = lm.contexts(words, np.full(50, 100), 4)
    assert context[0].tolist() == [4] * lm.CONTEXT and context[102].tolist() == [words[101], words[100], 4, 4]
    model = lm.train(lm.new_model(shares), context, words, shares)
    sums = sum(np.exp(model.log_probabilities(context, np.full(len(words), w))) for w in range(4))
    assert np.allclose(sums, 1, atol=1e-5)


def test_nothing_to_learn_from(spark):
    found = lm.score_texts(spark.createDataFrame([(1, "one two", 0, "")], SCHEMA), F.lit(None).cast("boolean")).collect()
    assert [(row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) for row in found] == [(3, 0, 0, 0.0)]
    assert lm.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
