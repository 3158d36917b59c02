"""Byte-pair encoding and decoding of whole documents by forced-boundary splitting.

Two neighbouring bytes that stand together inside no vocabulary token can never be merged,
so the text may be cut between them and every fragment encoded on its own; the ids are then
concatenated.  White space gives most cuts, and since a word's ids depend on nothing around
it, each task keeps the ids of the words it has met.  Words that it has not met are cut
again at the forbidden byte pairs and encoded together in one call.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with word-end tokens (lower-cased,
white space dropped).  The file is read on the driver and broadcast: its size is that of a
vocabulary, whatever the corpus.

Null and empty texts have no ids; the decoded text of no ids is empty.  Special tokens written
in a text become their ids, as in the ``tokenizers`` library.  Repeated rows each get a row.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reviewlens.config import ship_package
from reviewlens.llm.common import portions, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# The vocabulary's pre-tokenizer pattern, and a blank between words of a request.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+| ")
LATIN = re.compile(r"[\x00-ɏ]*")
PLAIN = re.compile(r"[\x21-\x7e\x80-ɏ]*")
UNUSUAL = regex.compile(r"[\x00-\x20\x7f]|<\||\p{M}\p{M}")
GROUP_BYTES = 1 << 20


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's JSON; without a path, VOCABULARY_FILE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes texts with one vocabulary; remembers the ids of up to ``max_words`` words."""

    def __init__(self, vocabulary: str, max_words: int = 400_000):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError("a BPE vocabulary with word-end tokens and no decoder is needed")
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        letters = byte_of_letter()
        ranks, self.pair_inside = {}, np.zeros((256, 256), bool)
        for token, number in model["vocab"].items():
            raw = bytes(letters[c] for c in token.removesuffix(WORD_END))
            self.pair_inside[list(raw[:-1]), list(raw[1:])] = True
            ranks[raw + b"\n" * token.endswith(WORD_END)] = number
        self.blank = max(self.library.get_vocab_size(), *ranks.values()) + 1
        ranks[b" \n"] = self.blank
        # A fragment that ends a word carries a line feed, which stands for the word-end mark.
        self.fragments = tiktoken.Encoding("fragments", pat_str=r"[^\r\n ]+\n?| \n", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """For each UTF-8 text its ids, as little-endian unsigned 32-bit integers."""
        for group in groups(texts):
            parts = [[part.split() for part in slices(text)] for text in group]
            self.learn({word for text in parts for words in text for word in words})
            ids = self.known.__getitem__
            for text in parts:
                yield b"".join(b"".join(map(ids, words)) for words in text)

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > self.max_words:
            self.known = {}
        new = [word for word in words if word not in self.known]
        odd = [word for word in new if unusual(word.decode())]
        for word in odd:
            ids = self.library.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = np.array(ids, "<u4").tobytes()
        usual = [word for word in new if word not in self.known] if odd else new
        if usual:
            self.known.update(zip(usual, self.encode_words(usual), strict=True))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        pieces = "\n".join(PIECES.findall(normalised(b" ".join(words).decode()))) + "\n"
        raw = np.frombuffer(pieces.encode(), np.uint8)
        left, right = raw[:-1], raw[1:]
        starts_character = (right & 0xC0) != 0x80
        cuts = np.flatnonzero(~self.pair_inside[left, right] & starts_character & (left > 32) & (right > 32)) + 1
        fragments = np.insert(raw, cuts, 13).tobytes().decode()
        ids = np.array(self.fragments.encode_ordinary(fragments), "<u4")
        ends = [*np.flatnonzero(ids == self.blank).tolist(), len(ids)]
        data, begin, found = ids.tobytes(), 0, []
        for end in ends:
            found.append(data[4 * begin : 4 * end])
            begin = end + 1
        return found

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones too, joined by blanks, as a vocabulary without a decoder reads."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def unusual(word: str) -> bool:
    """True for a word with control characters, special tokens, marks in a row or unassigned characters.

    Versions of Unicode treat the last two differently, so these words go to the tokenizers library.
    """
    if PLAIN.fullmatch(word):
        return "<|" in word
    return bool(UNUSUAL.search(word)) or "Cn" in map(unicodedata.category, word)


def normalised(text: str) -> str:
    """Composed characters in lower case, each on its own (a final sigma is like any other)."""
    if LATIN.fullmatch(text):
        return text.lower()
    return "".join(map(str.lower, unicodedata.normalize("NFC", text)))


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about GROUP_BYTES."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def slices(text: bytes) -> Iterator[bytes]:
    """Parts of a very long text, cut at white space."""
    begin = 0
    while len(text) - begin > GROUP_BYTES and (blank := re.compile(rb"\s").search(text, begin + GROUP_BYTES)):
        yield text[begin : blank.end()]
        begin = blank.end()
    yield text[begin:]


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the ids as bytes, their number, and SHA-256 of the ids and of the decoded text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in portions(batches):
            ids = list(codec.encode(text_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
            )

    return rows.mapInArrow(run, schema)
