"""Find each query's nearest vectors by inner product, with multiprobe hashing.

Several tables hash every vector by random projections: each projection is cut into cells of one
width, and the cells of a table's projections make a bucket. Near vectors fall into the same bucket
or into one beside it. A query visits the buckets in order of how likely they hold a near vector: the
less it has to be moved to get there, the likelier. How far down that order it must go is measured on
a sample of queries, whose nearest vectors are found by comparing them with all rows. What the tables
turn up is ranked by exact inner products.

For inner products to order vectors as distances do, every vector gets one more coordinate that
brings all of them to the same length; queries have 0 there.

Neighbouring buckets are stored in shards of bounded size, and a shard's vectors are compared with
its visitors at once, batch by batch. A bucket with very many vectors is dealt to several shards. Of
equal vectors only the first few by id can ever be among the nearest, so only those are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.columns import first_rows
from fundlens.llm.vectors import matrix, usable_vectors
from fundlens.session import checkpointed, map_batches, shuffle_parallelism

TABLES, PROJECTIONS = 2, 4
CELL = 1.0
"""Width of a cell, in units of the spread of a projection."""
SAMPLE = 256
"""Queries whose nearest vectors are found exactly, to learn how far a visit must reach."""
REACHED = 0.97
"""The share of the sample's nearest vectors that the visited buckets must hold."""
SHARD_ROWS = 8192
VISITORS = 1024
"""Queries compared with a shard at once."""


@dataclass
class Hashing:
    """``directions``: one column for each projection of each table; ``shifts`` their offsets;
    ``longest``: the length that all vectors are brought to."""
    directions: np.ndarray
    shifts: np.ndarray
    longest: float

    @classmethod
    def random(cls, length: int, longest: float) -> Hashing:
        rng = np.random.default_rng(20)
        count = TABLES * PROJECTIONS
        return cls(rng.normal(size=(length + 1, count)), rng.uniform(0, 1, count), longest)

    def places(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Where vectors lie on each projection (row, table, projection), in cells."""
        missing = 0 if query else np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(1)))
        along = vectors @ self.directions[:-1] + np.multiply.outer(missing, self.directions[-1])
        return (along / (CELL * self.longest) + self.shifts).reshape(len(vectors), TABLES, PROJECTIONS)


def effort(places: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How far a query at ``places`` must be moved to fall into ``cells``, squared and summed over the
    last axis. The chance that a near vector lies there falls with it."""
    return (np.maximum(0, np.maximum(cells - places, places - cells - 1)) ** 2).sum(-1)


def buckets_within(place: np.ndarray, reach: float, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """The buckets (rows of cells) of one table that cost an effort of ``reach`` at most, easiest first;
    ``lowest`` and ``highest`` are the cells that occur on each projection."""
    cells, spent = np.zeros((1, 0), np.int64), np.zeros(1)
    for at, low, high in zip(place, lowest, highest):
        here = np.arange(max(low, int(np.floor(at - reach ** 0.5)) - 1), min(high, int(np.floor(at + reach ** 0.5)) + 1) + 1)
        total = spent[:, None] + effort(np.full((len(here), 1), at), here[:, None])
        before, which = np.nonzero(total <= reach)
        cells, spent = np.column_stack([cells[before], here[which]]), total[before, which]
    return cells[np.argsort(spent, kind="stable")]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in an order of additions that depends on the rows alone: equal rows tie exactly."""
    return (a * b).sum(1)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries and of their ``k`` nearest vectors other than their own, and the scores.
    Vectors that tie with the last one but for rounding come along."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None]] = -np.inf
    if len(ids) > k:
        last = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        q, c = np.nonzero((rough >= (last - slack)[:, None]) & (rough > -np.inf))
    else:
        q, c = np.nonzero(rough > -np.inf)
    return q, c, inner_products(queries[q], vectors[c])


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _reach(rows: DataFrame, sample: list, hashing: Hashing, length: int, k: int) -> float:
    """The effort that finds the wanted share of the sample's nearest vectors in one of the tables."""
    queries = np.array([r["vector"] for r in sample])
    ids = np.array([r["vec_id"] for r in sample])
    places = hashing.places(queries, query=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch.column(1), length), batch.column(0).to_numpy()
            q, c, score = _best(queries, ids, x, own, k)
            cells = np.floor(hashing.places(x))
            least = effort(places[q], cells[c]).min(1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(own[c]), pa.array(score), pa.array(least)],
                                             ["query_id", "vec_id", "score", "effort"])
    found = map_batches(rows, run, "query_id bigint, vec_id bigint, score double, effort double")
    return _nearest(found, k).agg(F.percentile("effort", REACHED)).first()[0] or 0.0


def _bucket_columns() -> list[str]:
    return ["table", *(f"c{i}" for i in range(PROJECTIONS))]


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``embeddings`` (``vec_id, embedding``) that
    ``is_query`` holds for, the ``k`` vectors found with the largest inner products, in double
    precision; a query isn't its own neighbour. Ties go to the smaller ``vec_id``.

    All rows are indexed. Zero vectors, rows without an id and those left out by ``usable_vectors``
    take no part. Rows that repeat an id and a vector count once. Up to ``SHARD_ROWS`` rows the
    result is exact; fewer than ``k`` other rows are all returned."""
    usable, length = usable_vectors(embeddings.filter("vec_id is not null"))
    vector = F.col("embedding").cast("array<double>")
    usable = (usable.filter(F.exists("embedding", lambda c: c != 0))
              .select(F.col("vec_id").cast("bigint"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    # A query may be among the copies itself, so one more than k of them are needed.
    kept = usable.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1)
    rows = checkpointed(kept.select("vec_id", "vector").distinct())
    # Listing buckets is work, though the queries are few bytes: they are dealt to as many tasks as there may be.
    asking = usable.filter("asks").select("vec_id", "vector").distinct().repartition(shuffle_parallelism(embeddings.sparkSession), "vec_id")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, c: acc + c * c))
    count, longest = rows.agg(F.count("*"), F.max(size)).first()
    hashing = Hashing.random(length, longest or 1.0)
    sample = first_rows(asking.orderBy(F.xxhash64("vec_id"), "vec_id"), SAMPLE).collect()
    reach = _reach(rows, sample, hashing, length, k) if sample else 0.0

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(hashing.places(matrix(batch.column(1), length))).astype(np.int64)
            for t in range(TABLES):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, t)), *map(pa.array, cells[:, t].T)],
                                                 ["vec_id", "vector", *bucket])
    bucket = _bucket_columns()
    whole = ", ".join(f"`{c}` bigint" for c in bucket)
    stored = map_batches(rows, store, f"vec_id bigint, vector array<double>, {whole}")

    # Buckets in order of their cells fill one shard after another.
    so_far = Window.partitionBy("table").orderBy(*bucket[1:]).rowsBetween(Window.unboundedPreceding, -1)
    shards = max(1, -(-count // SHARD_ROWS))
    held = stored.groupBy(*bucket).agg(F.count("*").alias("n"))
    first = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    shard = lambda at: F.floor(at * shards / count).cast("bigint")
    placed = checkpointed(held.withColumn("first", shard(first)).withColumn("last", shard(first + F.col("n") - 1)).drop("n"))
    limits = placed.groupBy("table").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in bucket[1:] for f in (F.min, F.max)]).orderBy("table").collect()
    lowest, highest = (np.array([[r[f"{f}_{c}"] for c in bucket[1:]] for r in limits]) for f in ("min", "max"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = hashing.places(matrix(batch.column(1), length), query=True)
            own = np.floor(hashing.places(matrix(batch.column(1), length))).astype(np.int64)
            for i in range(batch.num_rows):
                for t in range(TABLES):
                    # The bucket where the query itself is stored always counts: it can't be empty.
                    cells = np.vstack([own[i, t], buckets_within(places[i, t], reach, lowest[t], highest[t])])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), batch.column(0)[i].as_py())),
                                                      pa.array(np.full(len(cells), t)), *map(pa.array, cells.T)], ["vec_id", *bucket])
    visits = (map_batches(asking, visit, f"vec_id bigint, {whole}").join(placed, bucket)
              .select("vec_id", "table", F.explode(F.sequence("first", "last")).alias("shard")).distinct())
    visitors = visits.join(asking, "vec_id").select("table", "shard", F.lit(True).alias("asks"), "vec_id", "vector")
    spread = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1)
    residents = stored.join(placed, bucket).select("table", spread.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, residents first; only those are held."""
        here, ids, vectors = None, [], []
        for batch in batches:
            for part in _runs(batch):
                place = part.column(0)[0].as_py(), part.column(1)[0].as_py()
                if place != here:
                    here, ids, vectors = place, [], []
                x, own = matrix(part.column(4), length), part.column(3).to_numpy()
                if not part.column(2)[0].as_py():
                    ids.append(own)
                    vectors.append(x)
                    continue
                if len(ids) > 1:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for start in range(0, len(own) if ids else 0, VISITORS):
                    asked = own[start:start + VISITORS]
                    q, c, score = _best(x[start:start + VISITORS], asked, vectors[0], ids[0], k)
                    yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(ids[0][c]), pa.array(score)], ["query_id", "vec_id", "score"])
    met = residents.union(visitors).repartition("table", "shard").sortWithinPartitions("table", "shard", "asks")
    found = map_batches(met, compare, "query_id bigint, vec_id bigint, score double").distinct()
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The stretches of a batch with equal values in its first three columns."""
    if batch.num_rows:
        keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
