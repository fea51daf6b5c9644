"""Whiten embeddings: project them on the principal directions of the collection, each scaled to a
variance of 1.

The covariance matrix is never formed, since squaring loses half of all digits. Every task reduces
its centred rows, block by block, to a triangle with the same inner products; triangles are rows
again and are reduced further until one is left. Its singular values and vectors
(``fundlens.llm.bidiagonal``) are those of the whole collection.

Entries are taken as whole numbers, ``floor(64 * c) + 1000000``: sums over any number of rows are
then exact, and results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.bidiagonal import singular_directions
from fundlens.llm.vectors import LARGEST_WHOLE, matrix, usable_vectors, whole_numbers
from fundlens.session import map_batches

SCALE, OFFSET = 64, 1_000_000
TRIANGLES = 64
"""The triangles of all tasks are reduced to so many before the last step on the driver."""
LARGEST = 2 ** 63


def _triangle(df: DataFrame, length: int, centred: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``vector``: in place of each partition's rows, at most ``length`` rows with the same inner
    products between columns. ``centred`` turns a block of rows into numbers around their mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, length))
        for batch in batches:
            if batch.num_rows:
                held = np.linalg.qr(np.vstack([held, centred(matrix(batch.column(0), length))]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.list_(pa.float64()))], ["vector"])
    return map_batches(df, run, "vector array<double>")


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector of
    ``embeddings`` (``vec_id, embedding``) and each of the first ``components`` directions, numbered
    from 1 by falling variance.

    ``n``: the number of vectors; ``deviation``: the exact sum of squares of ``n * x - S`` over the
    entries, ``S`` being their sums over all vectors (null beyond a bigint); ``whitened``: the centred
    vector along the direction, in units of its standard deviation; ``explained``: the direction's
    share of all variance; ``identity_error``: how far the covariance of the results is from the
    identity at most. Which rows are left out is said in ``usable_vectors``. Directions without any
    variance can't be whitened and are left out: all of them when all vectors are equal. Repeated
    rows count each time."""
    rows, length = usable_vectors(embeddings.select("vec_id", "embedding"), LARGEST_WHOLE)
    numbers = rows.select("vec_id", whole_numbers(F.col("embedding"), SCALE, OFFSET).alias("x"))
    sums = (numbers.select(F.posexplode("x").alias("i", "x")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum("x").alias("s")).orderBy("i").collect())
    n = sums[0]["n"] if sums else 0
    # The mean is whole + rest / n: taking the whole part off first keeps every digit.
    whole, rest = np.array([divmod(r["s"], n) for r in sums], np.int64).reshape(-1, 2).T

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    first = _triangle(numbers.select("x"), length, centred)
    merged = _triangle(first.repartition(TRIANGLES), length, lambda rows: rows).collect()
    last = np.zeros((length, length))
    if merged:
        triangle = np.linalg.qr(np.array([r["vector"] for r in merged]), mode="r")
        last[:len(triangle)] = triangle
    squares, directions = singular_directions(last)
    explained = (squares / squares.sum())[:components].tolist()
    onto = (directions / np.sqrt(squares / max(1, n)))[:, :components]
    width = onto.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, inner = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            y = centred(matrix(batch.column(0), length)) @ onto
            total, inner = total + y.sum(0), inner + y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([np.append(total, inner.ravel())], pa.list_(pa.float64()))], ["sums"])

    parts = map_batches(numbers.select("x"), products, "sums array<double>")
    found = parts.select(F.posexplode("sums").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    means = np.array([r["v"] for r in found] or np.zeros(width + width * width)) / max(1, n)
    covariance = means[width:].reshape(width, width) - np.outer(means[:width], means[:width])
    error = float(np.abs(covariance - np.eye(width)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_rest = sum(int(r) ** 2 for r in rest)
        exact = rest.astype(object) if n >= 2 ** 27 else rest
        for batch in batches:
            x = matrix(batch.column(1), length)
            y = x - whole
            parts = zip((y * y).sum(1).tolist(), (y @ exact).tolist())
            deviation = [n * n * a - 2 * n * b + of_rest for a, b in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d if d < LARGEST else None for d in deviation], pa.int64()),
                 pa.array(list(centred(x) @ onto), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    projected = map_batches(numbers, project, "vec_id bigint, deviation bigint, whitened array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (projected.select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
            .select("vec_id", (F.col("_i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error")))
