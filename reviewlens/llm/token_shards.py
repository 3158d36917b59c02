"""Token ids of a corpus in training order, as binary shards of fixed stride.

The ids of all documents, each with an end mark, are cut into sequences of one length.  A Feistel
network with a key permutes the numbers of the sequences: the permuted number is the sequence's
slot in the training order.  (The network works on a power of four; a number that falls outside
the corpus goes through it again until it falls inside.)  A range of slots makes a shard, which
one task writes in order, so a reader finds any slot by arithmetic and reads on from there.

A shard is first written under another name and then renamed, and one that exists is left alone:
lost tasks and repeated runs change nothing.  Shard names hold a digest of all sequences and of how
they are laid out, so shards of another corpus, key or split in the same folder are never taken for
these.  They stay there; ``layout.json`` names those of the last run that finished.  The folder must be on a file system that
``pyarrow.fs`` reaches (file, hdfs, s3, gs, abfs).  Between tasks, sequences travel compressed.

Null and empty texts are their end mark alone.  A task's last sequence is filled up with end
marks.  An empty table gives no shards.  Repeated rows and ids are written as they come.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.bpe import Codec, read_vocabulary
from reviewlens.llm.common import mix, portions, stored, text_bytes

SEQUENCE_TOKENS = 4096
SHARD_SEQUENCES = 4096
END_ID = 2
ROUNDS = 6
LAYOUT = "layout.json"


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 to total - 1, applied to some of these numbers."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key))
    found = numbers.astype(np.uint64)
    outside = np.ones(len(found), bool)
    while outside.any():
        left, right = found[outside] >> half, found[outside] & mask
        for round_key in keys:
            left, right = right, left ^ mix(right + round_key) & mask
        found[outside] = left << half | right
        outside = found >= total
    return found.astype(np.int64)


def sequences(docs: DataFrame, vocabulary: str, length: int, end_id: int, id_type: np.dtype) -> DataFrame:
    """The corpus in sequences: task, place in the task, compressed ids, number of tokens, ids of the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select("doc_id", "text")
    schema = f"task int, place long, data binary, tokens int, doc_ids array<{rows.schema['doc_id'].dataType.simpleString()}>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, task, place = Codec(shared.value), TaskContext.get().partitionId(), 0
        packer, end = zstandard.ZstdCompressor(level=3), np.array([end_id], id_type)
        ids, left, owners, kind = [], 0, [], None

        def record(data: np.ndarray, tokens: int, names: list) -> dict:
            return {"task": task, "place": place, "data": packer.compress(data.tobytes()), "tokens": tokens, "doc_ids": names}

        for batch in portions(batches):
            kind, found = batch.column(0).type, []
            for name, encoded in zip(batch.column(0).to_pylist(), codec.encode(text_bytes(batch.column(1))), strict=True):
                ids += [np.frombuffer(encoded, "<u4").astype(id_type), end]
                left += len(encoded) // 4 + 1
                owners.append(name)
                if left >= length:
                    data = np.concatenate(ids)
                    for begin in range(0, left - length + 1, length):
                        found.append(record(data[begin : begin + length], length, owners))
                        place, owners = place + 1, [name]
                    left %= length
                    ids, owners = [data[len(data) - left :]], owners if left else []
            yield table(found, kind)
        if left:
            data = np.concatenate([*ids, np.repeat(end, length - left)])
            yield table([record(data, left, owners)], kind)

    def table(found: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        fields = [("task", pa.int32()), ("place", pa.int64()), ("data", pa.binary()), ("tokens", pa.int32()), ("doc_ids", pa.list_(kind))]
        return pa.RecordBatch.from_pylist(found, schema=pa.schema(fields))

    return rows.mapInArrow(cut, schema)


def write_shards(
    docs: DataFrame, folder: str, key: int = 0, vocabulary: str | None = None, length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES, end_id: int = END_ID,
) -> DataFrame:
    """Write ``docs`` (doc_id, text) to shards in ``folder``; one row per sequence tells where it is.

    Returns slot, shard, byte_offset (in the shard), tokens (without filling), ids_crc32 and doc_ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or read_vocabulary()
    largest = max(end_id, *json.loads(vocabulary)["model"]["vocab"].values(), *(t["id"] for t in json.loads(vocabulary)["added_tokens"]))
    id_type = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    cut = stored(sequences(docs, vocabulary, length, end_id, id_type), "sequences")
    # A row for each task that read the documents.
    tasks = cut.groupBy("task").agg(F.count(F.lit(1)).alias("count"))
    tasks = tasks.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    total, content = cut.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("task", "place", "data"))).first()
    stride, shards = length * id_type.itemsize, -(-total // shard_sequences)
    layout = {"sequences": total, "length": length, "type": id_type.str, "shard_sequences": shard_sequences}
    run = hashlib.sha256(json.dumps([layout, key, content]).encode()).hexdigest()[:16] + "-"

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, store, shard, crcs = zstandard.ZstdDecompressor(), None, None, []
        for batch in portions(batches):
            for at, data in zip(batch.column("slot").to_pylist(), batch.column("data").to_pylist(), strict=True):
                if at // shard_sequences != shard:
                    if store:
                        store.close()
                    shard = at // shard_sequences
                    store = ShardWriter(folder, shard_name(shard, run))
                data = unpacker.decompress(data)
                store.write(data)
                crcs.append(zlib.crc32(data))
            place = pa.array([x % shard_sequences * stride for x in batch.column("slot").to_pylist()], pa.int64())
            which = pa.array([x // shard_sequences for x in batch.column("slot").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), which, place, batch.column("tokens"), pa.array(crcs, pa.int64()), batch.column("doc_ids")],
                names=["slot", "shard", "byte_offset", "tokens", "ids_crc32", "doc_ids"],
            )
            crcs = []
        if store:
            store.close()

    placed = cut.join(F.broadcast(tasks), "task").select(slot(F.col("before") + F.col("place")).alias("slot"), "data", "tokens", "doc_ids")
    ranges = placed.repartitionById(max(shards, 1), (F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot")
    schema = f"slot long, shard long, byte_offset long, tokens int, ids_crc32 long, doc_ids {cut.schema['doc_ids'].dataType.simpleString()}"
    written = stored(ranges.mapInArrow(write, schema), "written-sequences")
    files, path = open_folder(folder)
    with files.open_output_stream(f"{path}/{LAYOUT}") as out:
        out.write(json.dumps(layout | {"run": run}).encode())
    return written


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    return files, path


def shard_name(shard: int, run: str) -> str:
    return f"shard-{run}{shard:08d}.bin"


class ShardWriter:
    """Writes a shard under a name of its own, and gives it the shard's name when it is whole."""

    def __init__(self, folder: str, name: str):
        self.files, path = open_folder(folder)
        self.path = f"{path}/{name}"
        self.part = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.part)
        self.write = self.out.write

    def close(self) -> None:
        self.out.close()
        if self.files.get_file_info(self.path).type == fs.FileType.NotFound:
            self.files.move(self.part, self.path)
        else:
            self.files.delete_file(self.part)


def read_slots(folder: str, first: int = 0) -> Iterator[np.ndarray]:
    """The sequences' ids in training order, from slot ``first`` on."""
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/{LAYOUT}") as f:
        layout = json.loads(f.read())
    id_type, per_shard = np.dtype(layout["type"]), layout["shard_sequences"]
    run = layout.get("run", "")  # older folders have plain numbers
    stride = layout["length"] * id_type.itemsize
    while first < layout["sequences"]:
        with files.open_input_file(f"{path}/{shard_name(first // per_shard, run)}") as shard:
            shard.seek(first % per_shard * stride)
            while data := shard.read(stride):
                yield np.frombuffer(data, id_type)
                first += 1
