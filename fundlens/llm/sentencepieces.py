"""Encode text with a merge-type SentencePiece model, exactly as the model's merges would, by
backtracking instead of merging.

The longest piece that matches is taken at each position. It may stand next to the piece before
it only if merging the two pieces' text from scratch gives the same two pieces; otherwise the
next shorter match is tried, and a position from which nothing fits is marked as failed and
never entered again. Every piece is thus looked at a bounded number of times, whatever the text.

Text is cut where no piece of the vocabulary could reach across, and each distinct stretch is
encoded once per task's cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fundlens.session import map_batches

SPACE = "▁"
LETTERS_OR_NOT = re.compile(f"{SPACE}*(?:[^\\W\\d_¹²³]+|(?:[^\\w{SPACE}]|[\\d_¹²³])+)|{SPACE}+")
BETWEEN_SPACES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED = 400_000
"""Distinct stretches kept per task; the cache starts anew beyond."""
CACHED_LENGTH = 64


class PieceCodec:
    """One model. Texts are Python strings; ids are those of the model, without begin or end."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        # A piece that merging never builds can't be part of any result.
        built = {p for p in self.ids if len(p) == 1 or self.merged(p) == [p]}
        for piece in built:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.longest = max(map(len, built))
        self.beginnings = {p: tuple(p[:n] for n in range(len(p), 0, -1) if p[:n] in built) for p in built}
        self.stretches = next((cut for cut in (LETTERS_OR_NOT, BETWEEN_SPACES)
                               if all(cut.fullmatch(p) and len(cut.findall(p)) == 1 for p in self.ids)), None)
        self.compatible = lru_cache(1 << 18)(lambda a, b: self.merged(a + b) == [a, b])
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def options(self, text: str, at: int) -> tuple[str, ...]:
        """The pieces that match at a position, longest first. A character outside the vocabulary
        is a piece of its own."""
        for end, n in self.matches.iter_long(text, at, min(len(text), at + self.longest)):
            if end + 1 - n == at:
                return self.beginnings[text[at:end + 1]]
            break
        return (text[at],)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a stretch, by backtracking."""
        size, at = len(text), 0
        failed = bytearray((size >> 3) + 1)  # one bit per position
        taken: list[str] = []
        untried = [iter(self.options(text, 0))]
        while at < size:
            for piece in untried[-1]:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not taken or self.compatible(taken[-1], piece)):
                    taken.append(piece)
                    at = end
                    if at < size:
                        untried.append(iter(self.options(text, at)))
                    break
            else:
                if not taken:
                    raise ValueError("the model's merges can't produce this text")
                failed[at >> 3] |= 1 << (at & 7)
                untried.pop()
                at -= len(taken.pop())
        return taken

    def _ids(self, stretch: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.pieces(stretch):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.bytes[b] for b in piece.encode("utf-8", "surrogatepass"))
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; none for an empty one."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        known, out = self.known, []
        for stretch in self.stretches.findall(text) if self.stretches else [text]:
            ids = known.get(stretch)
            if ids is None:
                ids = self._ids(stretch)
                if len(stretch) <= CACHED_LENGTH:
                    if len(known) >= CACHED:
                        known.clear()
                    known[stretch] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, built once per worker process."""
    return PieceCodec(model)


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's content, read where the job is started. ``folder`` defaults to the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


ROWS = 256


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded``, the text that decoding those ids gives back.
    A null or empty text has no ids and decodes to an empty text. Columns of these names are
    replaced; all others pass through. Few rows are in Python's memory at once."""
    kept = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [own.encode(t or "") for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), pa.string())],
                    [*part.schema.names, "ids", "decoded"])

    schema = StructType(kept.schema.fields + [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return map_batches(kept, run, schema)
