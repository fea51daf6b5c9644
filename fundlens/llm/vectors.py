"""Reading vectors for the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_WHOLE = 2.0 ** 16
"""Where entries become whole numbers, vectors with one of this size or more are left out, like those
with infinite ones: sums of squares must fit a bigint."""


def usable_vectors(embeddings: DataFrame, below: float = float("inf")) -> tuple[DataFrame, int]:
    """The rows of ``embeddings`` whose ``embedding`` is a vector to reckon with, and its length.

    Left out are null and empty vectors and those that hold a null, NaN or a number of size
    ``below`` or more. All vectors must have one length: that of most of them, the greater one of
    two as frequent; others are left out too. The length of no vectors is 0."""
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < below))
    rows = embeddings.filter((F.size("embedding") > 0) & F.coalesce(fits, F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.agg(F.max(F.struct("n", "length"))["length"]).first()[0] or 0
    return rows.filter(F.size("embedding") == common), common


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length (a column of an Arrow batch) as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)


def whole_numbers(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of each entry; null for one of ``LARGEST_WHOLE`` or more, since Spark may
    compute this before it leaves such vectors out."""
    return F.transform(vector, lambda c: F.floor(F.when(F.abs(c) < LARGEST_WHOLE, c.cast("double")) * scale) + offset)
