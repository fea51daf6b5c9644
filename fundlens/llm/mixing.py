"""Mix documents so that each source has its target share of the words.

``target_words`` sets the targets, ``systematic_copies`` draws the documents: within a source
the documents' expected copies are summed in order, one random offset is added, and a document
is emitted once for every whole number its stretch of the sum crosses. No document strays from
its expectation by a whole copy, and with documents in order of size the words taken stay
within about one document's size of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.columns import words
from fundlens.llm.ordered import running_totals
from fundlens.session import checkpointed

COPIES = "decimal(38,12)"
BROADCAST_SOURCES = 100_000
"""Up to so many sources, their targets are sent to every task; beyond, they are joined."""


def target_words(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Give every source (one row each: ``source, source_size``) a ``target`` in words.

    In order of the source's name by code point, null last, the sources get ``weights``, again
    and again, and share the sum of all sizes by them. No target exceeds ``most`` times the
    source's size; what that cuts off goes to the others by weight. Capping the sources in
    order of cap per weight makes the share of one weight unit rise until the last capped
    source and fall after it, so its maximum is the final share.

    The windows run over one row per source, a table that doesn't grow with the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sources.withColumn("source_rank", F.row_number().over(by_name) - 1)
               .withColumn("_weight", F.element_at(F.lit([float(w) for w in weights]),
                                                   (F.pmod("source_rank", F.lit(len(weights))) + 1).cast("int")))
               .withColumn("_cap", F.col("source_size") * float(most)))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    unit = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            / F.sum("_weight").over(after))
    return (weighed.withColumn("_unit", unit)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_unit").over(every)))
            .drop("_weight", "_cap", "_unit"))


def systematic_copies(docs: DataFrame, source: str, order: Sequence[str], expected: str,
                      seed: int = 17) -> DataFrame:
    """Add ``copies``: how often each document is drawn when its expected number is ``expected``
    (never null, not negative). ``source`` (never null) separates the draws; each has its own
    offset, fixed by ``seed``, so that reruns agree. Sums are exact decimals: they don't depend
    on how rows are dealt out."""
    summed = running_totals(docs.withColumn("_expected", F.col(expected).cast(COPIES)),
                            [source], order, {"_before": F.col("_expected")})
    offset = (F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).cast(COPIES)
    start = F.col("_before").cast(COPIES) + offset
    copies = F.floor(start + F.col("_expected")) - F.floor(start)
    return summed.withColumn("copies", copies.cast("bigint")).drop("_expected", "_before")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``doc_id, size, source, source_size, target, copies`` for every row of ``docs``.

    The size of a document is its number of words. A null source is a source of its own. Texts
    without words count 0 and, having no share of the target, are drawn at their source's rate
    all the same. A source without any words has target 0 and isn't drawn. Rows with the same
    id are drawn independently.
    """
    sized = checkpointed(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(target_words(sources, weights, most))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    named = targets.withColumnRenamed("source", "_source")
    rated = (sized.join(F.broadcast(named) if targets.count() <= BROADCAST_SOURCES else named,
                        F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("_rate", rate))
    return systematic_copies(rated, "source_rank", ["size", "doc_id"], "_rate").drop("_rate", "source_rank")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The documents themselves, each repeated as often as ``mix`` draws it. Rows with the same id are
    repeated as often as the one drawn least; rows without an id are told apart by source and text."""
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("source", "text"))
    drawn = (mix(docs.select(known.alias("doc_id"), "source", "text"), weights, most)
             .groupBy("doc_id").agg(F.min("copies").alias("copies")).filter("copies > 0"))
    return (docs.select(known.alias("doc_id"), F.struct(*docs.columns).alias("document")).join(drawn, "doc_id")
            .select("document", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select("document.*"))
