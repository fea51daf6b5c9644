"""Compress vectors to short codes: every part of a vector becomes the number of the nearest entry
in its codebook, and the codebooks are fitted to the whole collection.

The parts that belong to an entry form a ball around it. An entry at distance ``D`` from theirs can
only be nearer to parts at least ``D / 2`` away from their own. So a ball's radius says which entries
are its neighbours at all; parts in its core, nearer than half the way to the first neighbour, keep
their entry without further work; and those in the ring between half the way to one neighbour and
to the next are compared with the neighbours up to there. The result is exactly that of comparing
everything. All numbers are whole, so it doesn't depend on how rows are spread either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.vectors import LARGEST_WHOLE, matrix, usable_vectors, whole_numbers
from fundlens.session import checkpointed, map_batches

SCALE = 256
SOURCE = "vec_id bigint, label int, vector array<bigint>, codes binary"


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(-1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest of ``entries``, the first one of several as near, and its
    squared distance. ``before`` are the entries that the rows belong to so far: the better they
    fit, the less is left to compare."""
    own = _squared(parts, entries[before])
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, before, own)
    apart = _squared(entries[:, None], entries[None])
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, axis=1)
    best, least = before.copy(), own.copy()
    neighbours = (apart <= 4 * radius[:, None]).sum(1)  # of each ball, itself included
    rows = np.arange(len(parts))
    for k in range(int(neighbours.max(initial=0))):
        # Rings only get narrower: whoever is out of reach of this neighbour is so of all later ones.
        rows = rows[apart[before[rows], k] <= 4 * own[rows]]
        rival = order[before[rows], k]
        distance = _squared(parts[rows], entries[rival])
        wins = (distance < least[rows]) | ((distance == least[rows]) & (rival < best[rows]))
        best[rows[wins]], least[rows[wins]] = rival[wins], distance[wins]
    return best, least


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (``vec_id, label, vector, codes``) with the codes that suit ``books`` (part, entry,
    position) and ``error``, the sum of squared distances. Null codes start from entry 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, _, width = books.shape
        for batch in batches:
            x = matrix(batch.column(2), count * width).reshape(len(batch), count, width)
            codes, error = np.zeros((len(x), count), np.uint8), np.zeros(len(x), np.int64)
            if not batch.column(3).null_count and len(x):
                codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, count).copy()
            for p in range(count):
                best, least = nearest_entries(x[:, p], books[p], codes[:, p].astype(np.int64))
                codes[:, p] = best
                error += least
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             ["vec_id", "label", "vector", "codes", "error"])
    return map_batches(vectors.select("vec_id", "label", "vector", "codes"), run, f"{SOURCE}, error bigint")


def _refit(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded down."""
    count, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0), count * width).reshape(-1, width)
                codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, count)
                entry = (codes + np.arange(count) * size).ravel()
                np.add.at(sums, entry, np.column_stack([x, np.ones(len(x), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T)], names)

    names = ["entry", *(f"s{i}" for i in range(width)), "n"]
    parts = map_batches(assigned.select("vector", "codes"), run, ", ".join(f"{c} bigint" for c in names))
    moved = books.reshape(-1, width).copy()
    for r in parts.groupBy("entry").agg(*[F.sum(c).alias(c) for c in names[1:]]).collect():
        moved[r["entry"]] = [r[c] // r["n"] for c in names[1:-1]]
    return moved.reshape(books.shape)


def fit_codes(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes`` (one byte for each part) and ``error`` of every vector of ``embeddings``
    (``vec_id, embedding, label``), and the codebooks (part, entry, position).

    Components become ``floor(256 * c)``. The codebooks start from the vectors with the smallest ids and
    are refitted ``rounds`` times; entries that no part belongs to stay as they are. Fewer vectors
    than ``entries`` give so many entries; no vectors, none. Which rows are left out is said in
    ``usable_vectors``. Repeated rows count each time. The length of the vectors must be a multiple
    of ``parts``; up to 256 entries fit a byte."""
    rows, length = usable_vectors(embeddings.select("vec_id", "embedding", "label"), LARGEST_WHOLE)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    numbers = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"),
                          whole_numbers(F.col("embedding"), SCALE).alias("vector"),
                          F.lit(None).cast("binary").alias("codes"))
    first = numbers.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    assigned = numbers
    for _ in range(rounds if first else 0):
        assigned = checkpointed(assign(assigned, books))
        books = _refit(assigned, books)
    return assign(assigned, books).select("vec_id", "label", "codes", "error"), books
