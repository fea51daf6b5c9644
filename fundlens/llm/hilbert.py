"""Cut documents into shards along a Hilbert curve through their metadata, so that a reader who
wants one source, language or range of sizes opens few shards.

Each dimension is quantised to a few steps holding about equal shares of the bytes. The cells of
that grid are visited in the order of the curve, in which neighbours stay near each other, and
the sequence is cut into runs of near-equal size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.ordered import running_totals
from fundlens.session import checkpointed

BITS = 3
BROADCAST_VALUES = 100_000
LARGE = 100
"""A group of equal texts is placed by itself when it exceeds one part in so many of a shard."""


def hilbert_order(dimensions: int, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of every cell of a grid with ``2 ** bits`` steps a side,
    cells numbered with the first dimension as the highest digit.

    Coordinates are turned and mirrored level by level, from the coarse bits to the fine ones,
    into the frame of the sub-cube they lie in; the Gray code of the result, its bits
    interleaved, counts along the curve.
    """
    side = 1 << bits
    x = np.indices((side,) * dimensions).reshape(dimensions, -1)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(dimensions):
            mirrored = (x[axis] >> level & 1).astype(bool)
            exchanged = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, exchanged)
            x[axis] ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= parity
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dimensions):
            place = place << 1 | (x[axis] >> level & 1)
    return place


def _with_step(rows: DataFrame, value: str, step: str) -> DataFrame:
    """Add ``step``, 0 to ``2 ** BITS - 1``: where the value lies among all values in order, by
    bytes. The window runs over one row per distinct value."""
    shares = rows.groupBy(F.col(value).alias("_value")).agg(F.sum("size").alias("_bytes"))
    upto = Window.orderBy(F.col("_value").asc_nulls_last())
    share = (F.sum("_bytes").over(upto) - F.col("_bytes") / 2) / F.sum("_bytes").over(Window.partitionBy(F.lit(0)))
    steps = checkpointed(shares.select("_value", F.floor(share * (1 << BITS)).cast("int").alias(step)))
    small = F.broadcast(steps) if steps.count() <= BROADCAST_VALUES else steps
    return rows.join(small, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def _place_large(large: list, cells: dict[int, int], shards: int) -> tuple[dict[str, int], list[float]]:
    """A shard for each large group, largest first: the one at its place on the curve if it has
    room, else the nearest that has, else the emptiest; and where the run of small groups is
    to be cut so that all shards come out alike."""
    total = sum(cells.values())
    order = sorted(cells)
    share = dict(zip(order, np.cumsum([cells[c] for c in order]) / max(total, 1)))
    room = [total / shards] * shards
    chosen = {}
    for group in sorted(large, key=lambda g: (-g["bytes"], g["digest"])):
        home = min(int(share[group["place"]] * shards), shards - 1)
        fits = [k for k in range(shards) if room[k] >= group["bytes"]]
        shard = min(fits, key=lambda k: (abs(k - home), k)) if fits else int(np.argmax(room))
        chosen[group["digest"]] = shard
        room[shard] -= group["bytes"]
    free = np.maximum(room, 0)
    small = total - sum(g["bytes"] for g in large)
    return chosen, list(np.cumsum(free)[:-1] * (small / max(free.sum(), 1)))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, place`` for every row of ``docs`` (``doc_id, text,
    lang, source``): shards of near-equal size, cut along the curve through source, language and
    size. ``slot`` numbers a shard's rows from 0 in curve order; ``place`` is the cell's place.

    The size of a row is its text's bytes in UTF-8 plus 1. A null text counts as empty; null
    sources and languages come after all others. Equal texts stay in one shard. Only groups of
    equal texts that exceed a hundredth of a shard, so fewer than a hundred per shard, are placed
    one by one; should a single group exceed a shard's share, its shard is that much larger.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("digest")))
    sized = rows.withColumn("_class", F.floor(4 * F.log2("size")))
    for value, step in (("source", "_s"), ("lang", "_l"), ("_class", "_z")):
        sized = _with_step(sized, value, step)
    cell = (F.shiftleft("_s", 2 * BITS) + F.shiftleft("_l", BITS) + F.col("_z"))
    curve = F.lit([int(p) for p in hilbert_order(3, BITS)])
    placed = sized.select("doc_id", "size", "text_crc32", "digest", F.get(curve, cell).alias("place"))

    groups = checkpointed(placed.groupBy("digest").agg(F.sum("size").alias("bytes"), F.min("place").alias("place")))
    cells = {r["place"]: r["bytes"] for r in groups.groupBy("place").agg(F.sum("bytes").alias("bytes")).collect()}
    limit = sum(cells.values()) / shards / LARGE
    chosen, cuts = _place_large(groups.filter(F.col("bytes") > limit).collect(), cells, shards)

    small = running_totals(groups.filter(F.col("bytes") <= limit), [], ["place", "digest"], {"before": F.col("bytes")})
    middle = F.col("before") + F.col("bytes") / 2
    shard_of_small = small.select("digest", F.size(F.filter(F.lit([float(c) for c in cuts]), lambda c: c <= middle)).alias("shard"), F.col("place").alias("_place"))
    large = docs.sparkSession.createDataFrame([(d, s) for d, s in chosen.items()], "digest string, shard int")
    columns = ["doc_id", "size", "text_crc32", "digest", "shard", "place"]
    sharded = (placed.join(F.broadcast(large), "digest").select(*columns)
               .unionByName(placed.join(F.broadcast(large), "digest", "left_anti").drop("place")
                            .join(shard_of_small.withColumnRenamed("_place", "place"), "digest").select(*columns)))
    return running_totals(sharded, ["shard"], ["place", "digest", "doc_id"], {"slot": F.lit(1)}).drop("digest")
