"""Token ids in binary files that give quick access to single, also very short, documents.

All files of a folder share one zstandard dictionary, trained on serialized id arrays, so that a
document of a few words still compresses well on its own. A file holds the documents of one
stretch of ids:

    magic | hash of the dictionary | one zstandard frame per document | index | end of frames | magic

Integers are little-endian. The index lists, for every document, its id, the end of its frame
and its number of tokens (8 bytes each), so a reader finds a document without touching others.

Spark writes and reads the files with its own text and binary writers, so any store it can reach
will do, and a lost task's file is written again. The line feed that ends a text row ends a file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.columns import sample_texts
from fundlens.session import map_batches

MAGIC = b"TOKENS01"
FILE_BYTES = 16 << 20
"""A file is closed when its frames reach this size."""
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1000, 20_000
"""The dictionary learns from so many documents of at most so many characters, those first in
order of a hash of their id."""
CACHED = 600_000
BYTE_LETTERS = dict(zip([b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)], range(256, 512)))
"""Byte-level vocabularies write a byte as the Latin-1 character of its number; blanks and control
characters are written as those from 256 on, in order."""


class WordTokenizer:
    """Ids of whole texts for a tokenizer that never joins text across white space: each distinct
    word goes through the library once per cache. Letters and the full stops, commas and other
    ASCII marks after them are separate tokens to it, so they are looked up apart. A word of
    Latin letters needs no normalizing or splitting and goes straight to the library's merges."""

    MARKS = ".,;:!?|%&*$#)"
    LATIN = "\u0180"  # the first character beyond the letters that are composed as they are written

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.merges = self.library.model
        self.known: dict[str, bytes] = {"": b""}
        self.direct = all(self._merged_ids(w) == self._whole_ids(w) for w in ("tokenizer", "\u00e9", "\u00e0\u0142\u00f8w"))

    def _whole_ids(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def _merged_ids(self, word: str) -> list[int]:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.merges.tokenize(letters)]

    def _library_ids(self, word: str) -> bytes:
        direct = self.direct and word.isalpha() and max(word) < self.LATIN
        ids = self._merged_ids(word) if direct else self._whole_ids(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if len(self.known) >= CACHED:
            self.known = {"": b""}
        letters = word.rstrip(self.MARKS)
        if letters != word and letters and letters[-1].lower()[-1].isalpha():
            ids = self._part(letters) + self._part(word[len(letters):])
        else:
            ids = self._part(word)
        self.known[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        # The tokenizer lower-cases anyway, but only after it has looked for special tokens.
        plain = part.lower() if part.isalpha() and max(part) < self.LATIN else part
        if (ids := self.known.get(plain)) is None:
            ids = self.known[plain] = self._library_ids(plain)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        known = self.known.get
        return b"".join([ids if (ids := known(w)) is not None else self._word(w)
                         for w in text.replace("\n", " ").split(" ")])


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def pack(documents: list[tuple[int, int, bytes]], dictionary: bytes) -> bytes:
    """One file's content from ``(doc_id, n_tokens, frame)``."""
    frames = b"".join(frame for _, _, frame in documents)
    start = len(MAGIC) + 32
    ends = start + np.cumsum([len(frame) for _, _, frame in documents], dtype="<i8")
    index = np.stack([np.array([d[0] for d in documents], "<i8"), ends,
                      np.array([d[1] for d in documents], "<i8")], axis=1).astype("<i8")
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest(), frames, index.tobytes(),
                     struct.pack("<q", start + len(frames)), MAGIC])


class TokenFile:
    """Read access to one file's content."""

    def __init__(self, content: bytes, dictionary: bytes):
        self.content = memoryview(content).cast("B")[:-1]  # without the line feed
        if self.content[:8] != MAGIC or self.content[-8:] != MAGIC:
            raise ValueError("not a token file")
        if self.content[8:40] != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        (end,) = struct.unpack("<q", self.content[-16:-8])
        index = np.frombuffer(self.content[end:-16], "<i8").reshape(-1, 3)
        self.doc_ids, self.n_tokens = index[:, 0], index[:, 2]
        self.bounds = np.concatenate([[40], index[:, 1]])
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, i: int) -> bytes:
        """The ids of the file's document number ``i``."""
        return self.frames.decompress(self.content[self.bounds[i]:self.bounds[i + 1]])

    def find(self, doc_id: int) -> int:
        """The number of a document in the file; an error if it isn't there."""
        i = int(np.searchsorted(self.doc_ids, doc_id))
        if i == len(self) or self.doc_ids[i] != doc_id:
            raise KeyError(doc_id)
        return i


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """The shared dictionary, from a bounded sample that comes to the driver. With too little
    text to train on, the sample's own ids serve as the dictionary."""
    sample = sample_texts(docs, SAMPLE_DOCUMENTS, SAMPLE_CHARS)
    end = struct.pack("<I", end_id)
    ids = [word_tokenizer(definition).encode(r["text"]) + end for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(ids) + end * 8)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Tokenize every text of ``docs`` (``doc_id, text``), append ``end_id`` and write the files
    under ``path`` in ascending ``doc_id``, replacing what an earlier call wrote there.
    ``definition`` is a tokenizer's JSON text. A null text is empty; rows without an id are left
    out; rows with the same id are kept side by side."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    dictionary = train_dictionary(docs, definition, end_id)
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                held.append((doc_id, len(ids) // 4, compressor.compress(ids)))
                size += len(held[-1][2])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": [pack(held, dictionary)]})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"file": [pack(held, dictionary)]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    _write_binary(map_batches(ordered, run, "file binary"), f"{path}/files")
    _write_binary(docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "file binary").coalesce(1), f"{path}/dictionary")


def _write_binary(files: DataFrame, path: str) -> None:
    """One file per row."""
    (files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1)
     .mode("overwrite").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document in the files under ``path``; ``ids`` holds
    unsigned 32-bit little-endian integers."""
    dictionary = bytes(spark.read.format("binaryFile").load(f"{path}/dictionary").filter("length > 0").select("content").first()[0])[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer(), dictionary)
                for start in range(0, len(file), 1024):
                    rows = range(start, min(start + 1024, len(file)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[start:rows.stop]), pa.array(file.n_tokens[start:rows.stop]),
                         pa.array([file.ids(i) for i in rows], pa.binary())], ["doc_id", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").load(f"{path}/files").filter("length > 0").select("content")
    return map_batches(files, run, "doc_id bigint, n_tokens bigint, ids binary")
