"""Landing workbook cells.

Decoded workbooks arrive as one row per cell, untrimmed, with copies of re-delivered cells.
Landing keeps each (doc_id, sheet, row, col) once (re-delivered copies are equal in every
column), drops blank cells, trims the text and numbers
each document's cells 1, 2, 3, ... in reading order (sheet, row, col) as ``pos``. Extractors
work on ``pos`` so that "next cell" and "nearest earlier label" have a meaning.

The copies are removed and the cells numbered after one shuffle by (document, sheet, row
bucket), so a very large document is spread over many tasks, and a large table over as many tasks as
keep the cells of each few enough for its memory.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import py_strip
from fundlens.operators.scan import number_rows
from fundlens.session import session_settings

BLANK_TEXTS = ("nan", "NaN", "NA", "N/A", "n/a", "NULL", "null", "None", "#N/A", "<NA>")
"""Cell texts read as missing, as spreadsheet readers do by default."""

ROWS_PER_BUCKET = 4096
CELLS_PER_TASK = 1 << 19
"""About how many cells one task sorts. Cells compress so well that the size of a shuffle says little about
the memory they need."""

DEALT_PER_READER = 4
"""For how many such tasks one task reads cells from files. Fewer would deal them out in too many small pieces."""

LANDED_COLUMNS = ("doc_id", "sheet", "row", "col", "pos", "text")


def is_blank(text: Column) -> Column:
    return text.isNull() | (py_strip(text) == "") | text.isin(*BLANK_TEXTS)


def row_bucket(rows_per_bucket: int) -> list[Column]:
    """``_sh`` and ``_rb``: a cell's sheet and run of rows, never null."""
    return [F.coalesce(F.col("sheet"), F.lit(-1)).alias("_sh"),
            F.coalesce(F.floor(F.col("row") / F.lit(rows_per_bucket)), F.lit(-1)).alias("_rb")]


def enough_tasks(cells: DataFrame) -> int:
    """Over how many tasks to deal cells so that each gets few."""
    return max(cells.sparkSession.sparkContext.defaultParallelism, -(-cells.count() // CELLS_PER_TASK))


def few_cells_at_once(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Settings for computing a table of cells dealt over ``tasks`` (``enough_tasks``). A task that reads cells in order to
    deal them out holds all it reads, so files are split by the number of cells, not only by their size. Batches sent to Python
    are limited by their number of cells only: to limit their bytes too, Spark adds these up at every cell, which takes longer
    than sending it."""
    readers = max(spark.sparkContext.defaultParallelism, tasks // DEALT_PER_READER)
    return session_settings(spark, {"spark.sql.files.minPartitionNum": readers, "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1})


def written_cells(cells: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The cells as written, with sheet (``_sh``) and run of rows (``_rb``), without those that are plainly
    blank (null, missing markers, only spaces). The Unicode-aware trim and blank test are left to later steps,
    spread over more tasks."""
    return (cells.filter(F.col("text").isNotNull() & ~F.col("text").isin(*BLANK_TEXTS)
                         & (F.trim(F.col("text")) != ""))
                 .select("doc_id", "sheet", "row", "col", "text", *row_bucket(rows_per_bucket)))


def clean_cells(cells: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Trimmed, non-blank cells, each position once, dealt out by document, sheet (``_sh``) and run of
    rows (``_rb``) and sorted there by sheet, row and column: later steps that work along these need no
    further shuffle or sort."""
    dealt = written_cells(cells, rows_per_bucket).repartition(enough_tasks(cells), "doc_id", "_sh", "_rb")
    # Copies are equal in every column, so they stand next to each other once sorted.
    cell = F.struct("sheet", "row", "col", "text")
    before = F.lag(cell).over(Window.partitionBy("doc_id", "_sh", "_rb").orderBy("sheet", "row", "col", "text"))
    return (dealt.withColumn("_copy", before.eqNullSafe(cell)).filter("not _copy").drop("_copy")
               .withColumn("text", py_strip(F.col("text")))
               .filter(F.col("text") != ""))


def land_cells(cells: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``clean_cells`` with ``pos`` per document."""
    numbered = number_rows(clean_cells(cells, rows_per_bucket), ["doc_id"], ["_sh", "_rb"], ["sheet", "row", "col"], out="pos")
    return numbered.select(*LANDED_COLUMNS)


def write_by_document(cells: DataFrame, path: str) -> None:
    """Write cells as Parquet at ``path``, replacing what is there, so that each file covers a range of
    documents: ``cells_of`` then opens only the files that can hold what it looks for. A very large
    document is spread over several files."""
    (cells.repartitionByRange("doc_id", "sheet", "row").sortWithinPartitions("doc_id", "sheet", "row", "col")
     .write.mode("overwrite").parquet(path))


FEW_DOCUMENTS = 1000


def cells_of(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """The cells of the documents in ``docs`` (``doc_id``). Their ids, or the range of them when there are many, go
    to the scan, which skips every file and row group without any."""
    listed = [r[0] for r in docs.select("doc_id").distinct().limit(FEW_DOCUMENTS + 1).collect()]
    if len(listed) <= FEW_DOCUMENTS:
        return cells.filter(F.col("doc_id").isin(listed))
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return cells.filter(F.col("doc_id").between(first, last)).join(docs, "doc_id", "left_semi")


def write_landed_cells(cells: DataFrame, path: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Land ``cells`` and write them as Parquet at ``path``, replacing what is there."""
    landed = land_cells(cells, rows_per_bucket).sortWithinPartitions("doc_id", "pos")
    with few_cells_at_once(cells.sparkSession, enough_tasks(cells)):
        landed.write.mode("overwrite").parquet(path)


def read_landed_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
