"""Scores of texts by a log-bilinear neural language model, beside those of plain word counts.

The model predicts each word from the CONTEXT words before it: their vectors, weighted by position,
add up to a vector that is multiplied with one for each possible next word.  It learns by
noise-contrastive estimation, telling real next words from random ones, and scores with the whole
sum over all possibilities, so that probabilities add up to 1.

There are always rare and unknown words.  The HEAD most common words have vectors of their own; the
others share one with the words of the same ending (ENDINGS groups), and within a group a word's
probability follows from its count.  The end of a text is a word too.

All texts are read in blocks of BLOCK_WORDS words, each with a list of its distinct words.  These
lists, not the texts, are shuffled to count words over all blocks, and every block gets the counts of
its own words back.  The vocabulary may grow with the corpus; only the model's fixed tables are sent
to all tasks.  Every task trains on all its blocks, starting from a model made of the first one, and
the results are averaged.  Scores thus depend a little on how the blocks lie in files.

Words are what ASCII white space separates, A-Z in lower case.  Null texts count as empty ones, which
have only an end.  Texts of any length are read whole; one longer than a block makes a longer block.
Repeated rows each get a row, other columns are left out, and an empty table gives none.  Without
texts to learn from, all words are equally unknown.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.config import ship_package
from reviewlens.llm.common import portions, stored, text_bytes

BLOCK_WORDS = 2_000_000
CONTEXT = 4
SIZE = 16
HEAD = 255  # and the end of a text
ENDINGS = 128
NOISE = 32
BATCH = 1024
RATE = 0.1
SLICE = 512  # words scored at once
LIMIT = 60  # scores beyond it are cut, so that their exponentials stay within single precision
AVERAGING_TASKS = 32
END = "\n"  # no word, since words hold no white space


class Model(NamedTuple):
    """Vectors of the words before (one more for "no word") and after, weights of the positions, and biases."""

    before: np.ndarray
    position: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    def hidden(self, context: np.ndarray) -> np.ndarray:
        return np.einsum("wcd,cd->wd", self.before[context], self.position)

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability after its context."""
        found, ones = np.empty(len(word)), np.ones(len(self.bias), np.float32)
        for begin in range(0, len(word), SLICE):
            part = slice(begin, begin + SLICE)
            scores = self.hidden(context[part]) @ self.after.T
            scores += self.bias
            np.clip(scores, -LIMIT, LIMIT, out=scores)
            chosen = scores[np.arange(len(scores)), word[part]]
            found[part] = chosen - np.log(np.exp(scores, out=scores) @ ones)
        return found


def new_model(shares: np.ndarray) -> Model:
    """A model that knows no more than how common each word is."""
    r = np.random.default_rng(1)
    before, after = (r.normal(0, 0.1, (n, SIZE)).astype(np.float32) for n in (len(shares) + 1, len(shares)))
    return Model(before, np.ones((CONTEXT, SIZE), np.float32) / CONTEXT, after, np.log(shares).astype(np.float32))


def contexts(words: np.ndarray, lengths: np.ndarray, none: int) -> np.ndarray:
    """For each word the CONTEXT ones before it in its text, nearest first; ``none`` where the text begins."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.full((len(words), CONTEXT), none, np.int32)
    for i in range(min(CONTEXT, len(words) - 1)):
        found[i + 1 :, i] = np.where(place[i + 1 :] > i, words[: -i - 1], none)
    return found


def train(model: Model, context: np.ndarray, word: np.ndarray, shares: np.ndarray, seed: int = 0) -> Model:
    """The model after one pass over the words in random order; ``shares`` is how noise words are drawn."""
    r = np.random.default_rng(seed)
    before, position, after, bias = (x.copy() for x in model)
    steps = [np.full(x.shape, 1.0, np.float32) for x in (before, position, after, bias)]
    noise_log = np.log(NOISE * shares).astype(np.float32)
    bounds = np.cumsum(shares)

    def update(table: np.ndarray, seen: np.ndarray, slope: np.ndarray) -> None:
        seen += slope**2
        table -= RATE * slope / np.sqrt(seen)

    def spread(rows: np.ndarray, slopes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum of the slopes that belong to each row of a table."""
        cells = (rows[:, None] * SIZE + np.arange(SIZE)).ravel()
        return np.bincount(cells, slopes.ravel(), shape[0] * SIZE).reshape(shape).astype(np.float32)

    order = r.permutation(len(word))
    for begin in range(0, len(order), BATCH):
        chosen = order[begin : begin + BATCH]
        real, around = word[chosen], context[chosen]
        noise = np.minimum(np.searchsorted(bounds, r.random(NOISE)), len(shares) - 1)
        vectors, real_after, noise_after = before[around], after[real], after[noise]
        hidden = np.einsum("wcd,cd->wd", vectors, position)
        real_slope = 1 / (1 + np.exp(noise_log[real] - bias[real] - np.einsum("wd,wd->w", hidden, real_after))) - 1
        noise_slope = 1 / (1 + np.exp(noise_log[noise] - bias[noise] - hidden @ noise_after.T))
        hidden_slope = real_slope[:, None] * real_after + noise_slope @ noise_after
        after_slope = spread(np.r_[real, noise], np.r_[real_slope[:, None] * hidden, noise_slope.T @ hidden], after.shape)
        bias_slope = np.bincount(np.r_[real, noise], np.r_[real_slope, noise_slope.sum(0)], len(bias)).astype(np.float32)
        before_slope = spread(around.ravel(), (hidden_slope[:, None] * position).reshape(-1, SIZE), before.shape)
        position_slope = np.einsum("wd,wcd->cd", hidden_slope, vectors)
        for table, seen, slope in zip((before, position, after, bias), steps, (before_slope, position_slope, after_slope, bias_slope), strict=True):
            update(table, seen, slope)
    return Model(before, position, after, bias)


def word_blocks(docs: DataFrame, learnt: Column) -> DataFrame:
    """The texts of ``docs`` as numbers, many to a row, with the distinct words and their counts in texts to learn from; stored."""
    rows = docs.select("doc_id", F.coalesce(learnt, F.lit(False)).alias("learnt"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{id_type}>, learnt array<boolean>, lengths array<long>, numbers binary, words array<struct<word:string,count:long>>"

    def block(at: int, ids: list[pa.Array], learnt: list[bool], texts: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.int64)
        numbers = np.concatenate(texts)
        counts = np.bincount(numbers[np.repeat(learnt, lengths)], minlength=len(known))
        words = pa.StructArray.from_arrays([pa.array(list(known), pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["word", "count"])
        one = [pa.concat_arrays(ids), pa.array(learnt, pa.bool_()), pa.array(lengths), words]
        one = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in one]
        packed = pa.array([pa.compress(numbers.astype(np.uint32).tobytes(), "zstd", asbytes=True)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), *one[:3], packed, one[3]], names=["block", "doc_ids", "learnt", "lengths", "numbers", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        ids, learnt, texts, size = [], [], [], 0
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        for batch in portions(batches):
            ids.append(batch.column(0))
            learnt += batch.column(1).to_pylist()
            for text in text_bytes(batch.column(2)):
                words = text.lower().split()
                words.append(END.encode())
                texts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
            if size >= BLOCK_WORDS:
                yield block(at, ids, learnt, texts, known)
                at, ids, learnt, texts, size = at + 1, [], [], [], 0
                known.clear()
        if texts:
            yield block(at, ids, learnt, texts, known)

    return stored(rows.mapInArrow(run, schema), "word-blocks")


def counted_words(blocks: DataFrame) -> DataFrame:
    """For each block (block) and word of it (place) how often all texts to learn from have it; stored.

    ``word`` is given once for each distinct word and else null.  A word has a row per block, however common it is.
    """
    words = blocks.select("block", F.posexplode("words").alias("place", "one")).select("block", "place", "one.word", "one.count")
    same = Window.partitionBy("word")
    counted = words.withColumn("nth", F.row_number().over(same.orderBy("block"))).withColumn("total", F.sum("count").over(same))
    return stored(counted.select("block", "place", "total", F.when(F.col("nth") == 1, F.col("word")).alias("word")), "counted-words")


class Vocabulary(NamedTuple):
    """The words and word endings that the model tells apart; of fixed size."""

    classes: dict[str, int]  # the end of a text and the common words
    counts: np.ndarray  # by class: words in texts to learn from
    distinct: np.ndarray  # by class: known words
    train_tokens: int

    def classes_of(self, words: list[str]) -> np.ndarray:
        own, first = self.classes, HEAD + 1
        return np.fromiter((own[w] if w in own else first + crc32(w[-2:].encode()) % ENDINGS for w in words), np.int32, len(words))

    def shares(self) -> np.ndarray:
        smooth = self.counts + 0.5
        return smooth / smooth.sum()


def vocabulary(counted: DataFrame) -> Vocabulary:
    known = counted.where("word is not null and total > 0").select("word", "total")
    head = known.where(F.col("word") != END).orderBy(F.desc("total"), "word").limit(HEAD).collect()
    classes = {END: 0, **{row["word"]: i for i, row in enumerate(head, 1)}}
    own = counted.sparkSession.createDataFrame(list(classes.items()), "word string, own int")
    ending = HEAD + 1 + F.crc32(F.substring("word", -2, 2).cast("binary")) % ENDINGS
    grouped = known.join(F.broadcast(own), "word", "left").groupBy(F.coalesce("own", ending).alias("class"))
    counts, distinct = np.zeros((2, HEAD + 1 + ENDINGS), np.int64)
    for row in grouped.agg(F.sum("total").alias("total"), F.count("total").alias("words")).collect():
        counts[row["class"]], distinct[row["class"]] = row["total"], row["words"]
    return Vocabulary(classes, counts, distinct, int(counts.sum()))


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of a block's texts, and the numbers of their words."""
    lengths = row["lengths"].values.to_numpy()
    return lengths, np.frombuffer(pa.decompress(row["numbers"].as_buffer(), 4 * int(lengths.sum()), "zstd"), np.uint32)


def fit(blocks: DataFrame, words: Vocabulary) -> Model:
    """A model trained on all texts to learn from: first on one block, then on every block by all tasks."""
    spark = blocks.sparkSession
    shares = words.shares()
    shapes = [x.shape for x in new_model(shares)]
    columns = blocks.select("block", "learnt", "lengths", "numbers", "words.word")

    def learn(start: Model, rows: DataFrame) -> DataFrame:
        """One row for each task that has texts to learn from: its parameters, times its number of words."""
        shared = spark.sparkContext.broadcast((start, words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, words = shared.value
            seen = 0
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    lengths, numbers = unpacked(row)
                    learnt = row["learnt"].values.to_numpy(zero_copy_only=False)
                    chosen = words.classes_of(row["word"].values.to_pylist())[numbers[np.repeat(learnt, lengths)]]
                    if len(chosen):
                        around = contexts(chosen, lengths[learnt], len(shares))
                        model, seen = train(model, around, chosen, shares, row["block"].as_py() % (1 << 31)), seen + len(chosen)
            if seen:
                flat = np.concatenate([x.ravel() for x in model]).astype(np.float64) * seen
                yield pa.RecordBatch.from_pydict({"words": [seen], "flat": [flat.tobytes()]}, pa.schema([("words", pa.int64()), ("flat", pa.binary())]))

        return rows.mapInArrow(run, "words long, flat binary")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, flat = 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                seen, flat = seen + row["words"], flat + np.frombuffer(row["flat"])
        if seen:
            yield pa.RecordBatch.from_pydict({"words": [seen], "flat": [flat.tobytes()]}, pa.schema([("words", pa.int64()), ("flat", pa.binary())]))

    def averaged(start: Model, rows: DataFrame) -> Model:
        found = learn(start, rows).repartition(AVERAGING_TASKS).mapInArrow(total, "words long, flat binary").collect()
        if not found:
            return start
        flat = sum(np.frombuffer(row["flat"]) for row in found) / sum(row["words"] for row in found)
        parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return Model(*(x.reshape(s) for x, s in zip(parts, shapes, strict=True)))

    first = blocks.where(F.exists("learnt", lambda x: x)).agg(F.min("block")).first()[0]
    if first is None:
        return new_model(shares)
    return averaged(averaged(new_model(shares), columns.where(F.col("block") == first)), columns)


def score_texts(docs: DataFrame, learnt: Column) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), learning from the rows where ``learnt`` holds.

    Returns doc_id, learnt, n_tokens, n_known (those that texts to learn from have), train_tokens (all of
    them), base_score and score: log10 probability of the text by smoothed word counts and by the model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = word_blocks(docs, learnt)
    counted = counted_words(blocks)
    words = vocabulary(counted)
    shared = spark.sparkContext.broadcast((fit(blocks, words), words))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        model, words = shared.value
        row = {name: block.column(name).combine_chunks()[0] for name in block.column_names}
        lengths, numbers = unpacked(row)
        totals = np.empty(counts.num_rows, np.int64)
        totals[counts["place"].to_numpy()] = counts["total"].to_numpy()
        classes = words.classes_of(row["word"].values.to_pylist())
        # The probability of a word within its group; a common word is alone in its own.
        within = np.log((totals + 0.5) / (words.counts + 0.5 * (words.distinct + 1))[classes])
        within[classes <= HEAD] = 0
        base = np.log10((totals + 0.5) / (words.train_tokens + 0.5 * (words.distinct.sum() + 1)))
        begins = np.cumsum(lengths) - lengths
        chosen = classes[numbers]
        model_scores = model.log_probabilities(contexts(chosen, lengths, len(words.counts)), chosen) + within[numbers]
        n = len(lengths)
        return pa.table(
            {
                "doc_id": row["doc_ids"].values, "learnt": row["learnt"].values, "n_tokens": lengths,
                "n_known": np.add.reduceat((totals > 0)[numbers].astype(np.int64), begins), "train_tokens": np.full(n, words.train_tokens),
                "base_score": np.add.reduceat(base[numbers], begins), "score": np.add.reduceat(model_scores, begins) / np.log(10),
            }
        )

    texts = blocks.select("block", "doc_ids", "learnt", "lengths", "numbers", "words.word")
    scored = texts.groupBy("block").cogroup(counted.select("block", "place", "total").groupBy("block"))
    return scored.applyInArrow(score, T._parse_datatype_string(schema))
