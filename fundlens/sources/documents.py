"""Document texts from page texts, and format routing of receipt files.

The text of a document is the concatenation, in page order, of one space and each page's text
(a null page reads as ``''``). ``document_text`` builds that text per document. Jobs that only
need windows of text around matches use ``text_blocks`` instead: fixed-size blocks of the same
character stream, each with the tail of the previous block and the head of the next one, so
that no task ever holds a whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.scan import prefix_sum
from fundlens.session import shuffle_parallelism

PAGES_PER_BUCKET = 4096


def _pieces(pages: DataFrame) -> DataFrame:
    return pages.select("doc_id", "page",
                        F.concat(F.lit(" "), F.coalesce(F.col("text"), F.lit(""))).alias("piece"))


def document_text(pages: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text``."""
    return (_pieces(pages)
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("page", "piece"))).alias("_p"))
            .select("doc_id", F.array_join(F.transform("_p", lambda x: x["piece"]), "").alias("text")))


def text_blocks(pages: DataFrame, block_size: int = 1 << 16, before: int = 400,
                after: int = 600) -> DataFrame:
    """Blocks of each document's text: ``doc_id``, ``block``, ``start`` (offset of the block
    in the document), ``text`` (``block_size`` characters, fewer at the end), ``ext`` (the
    block with up to ``before`` characters of preceding text and up to ``after`` characters
    of following text) and ``ext_start`` (offset of ``ext``)."""
    if block_size < max(before, after):
        raise ValueError("block_size must cover the context windows")
    pieces = _pieces(pages).withColumn("_len", F.length("piece").cast("long"))
    starts = prefix_sum(pieces, ["doc_id"], [F.floor(F.col("page") / PAGES_PER_BUCKET)], ["page"],
                        F.col("_len"), "_start", inclusive=False)
    b = F.lit(block_size).cast("long")
    end = F.col("_start") + F.col("_len")
    first, last = F.col("block") * b - before, (F.col("block") + 1) * b + after
    # Every piece goes to each block that it reaches, be it with context only, so that one grouping builds the blocks.
    segs = (starts
            .filter(F.col("_len") > 0)
            .withColumn("block", F.explode(F.sequence(F.greatest(F.floor((F.col("_start") - after) / b), F.lit(0).cast("long")),
                                                       F.floor((end - 1 + before) / b))))
            .withColumn("_from", F.greatest(F.col("_start"), first))
            .withColumn("_to", F.least(end, last))
            .filter("_from < _to")
            .select("doc_id", "block", "_from", "_to",
                    F.expr("substring(piece, cast(_from - _start + 1 as int), cast(_to - _from as int))").alias("seg")))
    # Key and window extraction on blocks is CPU-bound regex work, while the blocks are few
    # bytes; a fixed partition count keeps adaptive execution from packing them into one task.
    start = F.col("block") * b
    return (segs.repartition(shuffle_parallelism(pages.sparkSession), "doc_id", "block")
                .groupBy("doc_id", "block")
                .agg(F.array_sort(F.collect_list(F.struct("_from", "seg"))).alias("_s"), F.max("_to").alias("_end"))
                .filter(F.col("_end") > start)  # else there is only context, no text of its own
                .select("doc_id", "block", start.alias("start"), F.greatest(start - before, F.lit(0).cast("long")).alias("ext_start"),
                        F.array_join(F.transform("_s", lambda x: x["seg"]), "").alias("ext"))
                .select("doc_id", "block", "start",
                        F.substring("ext", (F.col("start") - F.col("ext_start") + 1).cast("int"), F.lit(block_size)).alias("text"),
                        "ext", "ext_start"))


def reader_for(file_name: Column) -> Column:
    """``sheet`` for names ending in ``.xlsx`` (any case), else ``text`` (null names too)."""
    return F.when(F.coalesce(F.lower(file_name).endswith(".xlsx"), F.lit(False)), F.lit("sheet")).otherwise(F.lit("text"))


def route_by_format(files: DataFrame) -> DataFrame:
    return files.select("doc_id", "origin", "file_name", reader_for(F.col("file_name")).alias("reader"))
