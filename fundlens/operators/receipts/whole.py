"""Reading receipts from the cells of a workbook's first sheet, each receipt as a whole.

A receipt begins at a ``Protocolo de Confirmação`` heading and ends before the next one, wherever on
the sheet they stand. Within it, a label gives the value right of it or, where nothing but another
label is there, the value below it. Sheets may have row numbers or notes beside the receipts, or
values in the row under their labels: neither changes what is read.

The cells of a run of rows are read in one task, all at once as arrays. Nearly all receipts are complete
there and are written down once, as one row each. Only the last one of a run can go on in the next: such
receipts are put together from their parts. The numbers of the receipts follow from the count of headings
in each run.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import SENTINEL
from fundlens.functions.keys import mask_digits
from fundlens.functions.periods import filename_period, find_period_loose
from fundlens.functions.text import strip_accents_str
from fundlens.functions.times import parse_time
from fundlens.session import map_batches, stored
from fundlens.sources.cells import BLANK_TEXTS, ROWS_PER_BUCKET, enough_tasks, few_cells_at_once

HEADING = "PROTOCOLO DE CONFIRMA"
LABELS = {
    # Fields of a receipt and how their folded labels can begin.
    "period": ["COMPET"],
    "status": ["STATUS"],
    "time": ["DATA ACAO"],
    "file": ["NOME DO ARQUIVO"],
    "name": ["PARTICIPANTE"],
    "type": ["TIPO DO PARTICIPANTE"],
    "protocol": ["N PROTOCOLO", "NO PROTOCOLO", "N DO PROTOCOLO", "NO DO PROTOCOLO"],
}
TAX_ID = r"(?:^|[^0-9A-Za-z])(?P<id>[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}|[0-9]{14})(?:[^0-9A-Za-z]|$)"
BLANK, VALUE, LABEL, HEAD = range(4)
"""What a cell can be; the labels of ``LABELS`` follow in order."""
BEGINNINGS = [(HEADING, HEAD)] + [(begin, HEAD + 1 + i) for i, begins in enumerate(LABELS.values()) for begin in begins]
PERHAPS_LABEL = "(?i)^(?:" + "|".join(sorted({begin[:2] for begin, _ in BEGINNINGS})) + r"|.?[^\x00-\x7F])"
"""Texts that can fold to a heading or a field's label: folding leaves ASCII characters as they are."""
PART = ("continued: boolean, top: struct<row: int, col: int, text: string>, key: struct<row: int, col: int, text: string>, "
        + ", ".join(f"{name}: struct<row: int, col: int, text: string, open: boolean>" for name in LABELS))
READ = ("doc_id bigint, _rb bigint, local bigint, row int, col int, key string, "
        + ", ".join(f"{name} string" for name in LABELS) + f", part struct<{PART}>")
"""A receipt as read from a run of rows (``_rb``), ``local`` being its number there. What can have further
parts in other runs has its places in ``part``; 0 stands for what goes on with an earlier receipt."""


def _kinds(texts: pa.Array) -> np.ndarray:
    """What each trimmed text is."""
    is_true = lambda found: found.to_numpy(zero_copy_only=False)
    kinds = np.where(is_true(pc.ends_with(texts, ":")), LABEL, VALUE)
    kinds[is_true(pc.equal(texts, ""))] = BLANK
    perhaps = np.flatnonzero(is_true(pc.match_substring_regex(texts, PERHAPS_LABEL)))
    for i, text in zip(perhaps, texts.take(pa.array(perhaps)).to_pylist()):
        folded = strip_accents_str(text).upper()
        kinds[i] = next((kind for begin, kind in BEGINNINGS if folded.startswith(begin)), kinds[i])
    return kinds


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column; the first one does."""
    return np.append(True, functools.reduce(np.logical_or, [c[1:] != c[:-1] for c in columns]))


def _read_parts(cells: pa.Table, rows_per_bucket: int) -> pa.RecordBatch | None:
    """The receipts (``READ``) in whole runs of rows. Cells above a run's first heading go on with an earlier receipt.
    They are kept apart by column, as the topmost of a column may be the value of a label at the end of the earlier rows."""
    encoded = cells["text"].dictionary_encode().combine_chunks()
    texts, code = pc.utf8_trim_whitespace(encoded.dictionary), encoded.indices.to_numpy()
    ids = pc.struct_field(pc.extract_regex(texts, TAX_ID), "id")
    kinds = _kinds(texts)

    # In reading order, without blanks and copies.
    filled = np.flatnonzero(kinds[code] != BLANK)
    if not len(filled):
        return None
    doc, row, col = (cells[name].to_numpy().astype(np.int64)[filled] for name in ("doc_id", "row", "col"))
    code, place = code[filled], (row << 32) + col - col.min()
    order = np.lexsort((place, doc))
    again = ~_changes(doc[order], place[order])
    if (again & _changes(code[order])).any():  # several texts in one place
        order = np.lexsort((pc.rank(encoded.dictionary).to_numpy()[code], place, doc))
    order = order[_changes(doc[order], place[order], code[order])]
    doc, row, col, code = doc[order], row[order], col[order], code[order]
    kind, run_of_rows, cell = kinds[code], np.maximum(row // rows_per_bucket, 0), np.arange(len(order))

    starts = _changes(doc, run_of_rows)
    run, headings = np.cumsum(starts) - 1, np.cumsum(kind == HEAD)
    local = headings - (headings - (kind == HEAD))[starts][run]
    last = local[np.append(starts[1:], True)][run] == local  # of its run
    column = col - col.min()
    width = int(column.max()) + 1
    part, above = headings.copy(), local == 0
    part[above] = headings[-1] + 1 + np.unique(run[above] * width + column[above], return_inverse=True)[1]

    # The value of a label: right of it, else below it. -1 stands for none.
    right = np.full(len(cell), -1)
    right[:-1] = np.where(~starts[1:] & (row[1:] == row[:-1]) & (kind[1:] == VALUE), cell[1:], -1)
    down = np.argsort(part * width + column, kind="stable")
    below = np.full(len(cell), -1)
    below[down[:-1]] = np.where(_changes(part[down], col[down])[1:], -1, down[1:])
    found = np.where(right >= 0, right, np.where(kind[below] == VALUE, below, -1))

    def first(which: np.ndarray) -> np.ndarray:
        """The first cell of each part among ``which``."""
        at = np.full(part.max() + 1, -1)
        at[part[which][::-1]] = cell[which][::-1]
        return at[present]

    def struct(at: np.ndarray, text: pa.Array, **more: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(row[at], pa.int32()), pa.array(col[at], pa.int32()), text, *map(pa.array, more.values())],
                                          ["row", "col", "text", *more], mask=pa.array(at < 0))

    def written(at: np.ndarray, texts: pa.Array) -> pa.Array:
        return texts.take(pa.array(code[at], mask=at < 0))

    present = np.unique(part[(local > 0) | (run_of_rows > 0)])  # what stands before the first heading belongs to no receipt
    top, key = first(cell >= 0), first(ids.is_valid().to_numpy(zero_copy_only=False)[code])
    values, keys, numbers = texts, pc.replace_substring_regex(ids, "[./-]", ""), pc.replace_substring_regex(texts, r"\.0$", "")
    labels = [first(kind == HEAD + 1 + i) for i in range(len(LABELS))]
    value_of = lambda at: np.where(at < 0, -1, found[at])
    columns = [pa.array(doc[top]), pa.array(run_of_rows[top]), pa.array(local[top]), pa.array(row[top], pa.int32()), pa.array(col[top], pa.int32()),
               written(key, keys), *[written(value_of(at), numbers if name == "protocol" else values) for name, at in zip(LABELS, labels)]]

    partial = above[top] | last[top]
    top, key, labels = top[partial], key[partial], [at[partial] for at in labels]
    places = [pa.array(above[top]), struct(top, written(np.where(kind[top] == VALUE, top, -1), values)), struct(key, written(key, keys)),
              *[struct(at, written(value_of(at), values), open=(right[at] < 0) & (below[at] < 0)) for at in labels]]
    parts = pa.StructArray.from_arrays(places, ["continued", "top", "key", *LABELS])
    columns.append(parts.take(pa.array(np.cumsum(partial) - 1, mask=~partial)))
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "_rb", "local", "row", "col", "key", *LABELS, "part"])


def whole_receipts(cells: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per receipt: ``doc_id``, ``receipt`` (1, 2, 3, ... in the document), ``row`` and ``col`` of its
    heading, ``key`` (14 digits, null when the receipt has none) and the fields of ``LABELS`` as written
    (null when missing). ``cells`` are workbook cells, as decoded or landed. What stands before the first
    heading belongs to no receipt."""
    tasks = enough_tasks(cells)
    cells = cells.filter("sheet = 0 and doc_id is not null and row is not null and col is not null")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)  # a task has few enough cells
        receipts = _read_parts(pa.Table.from_batches(held), rows_per_bucket) if held else None
        if receipts is not None:
            yield receipts

    run = ["doc_id", "_rb"]
    written = cells.filter(F.col("text").isNotNull() & ~F.col("text").isin(*BLANK_TEXTS)).select("doc_id", "row", "col", "text")
    dealt = written.repartition(tasks, "doc_id", F.greatest(F.floor(F.col("row") / F.lit(rows_per_bucket)), F.lit(0)))
    with few_cells_at_once(cells.sparkSession, tasks):
        found = stored(map_batches(dealt, read, READ))
    complete, partial = found.filter("part is null").drop("part"), found.filter("part is not null")

    # Each run's last receipt is among the partial ones, and its number is that of the run's headings.
    earlier = Window.partitionBy("doc_id").orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    before = (partial.groupBy(*run).agg(F.max("local").alias("_n"))
              .select(*run, F.sum("_n").over(earlier).alias("_before")).filter("_before > 0"))
    number = (F.col("local") + F.coalesce("_before", F.lit(0))).alias("receipt")
    fields = ["row", "col", "key", *LABELS]
    whole = (complete.filter("_rb = 0").select("doc_id", F.col("local").alias("receipt"), *fields)
             .union(complete.filter("_rb > 0").join(before, run, "left").select("doc_id", number, *fields)))

    grouped = (partial.join(before, run, "left").select("doc_id", number, "part").filter("receipt > 0")
               .groupBy("doc_id", "receipt").agg(F.collect_list("part").alias("_parts"))
               .select("doc_id", "receipt", F.array_min("_parts.top").alias("_at"), F.filter("_parts", lambda part: part["continued"])["top"].alias("_tops"),
                       *[F.array_min(f"_parts.{name}").alias(name) for name in ("key", *LABELS)]))

    def value(name: str) -> Column:
        label = F.col(name)
        below = F.array_min(F.filter("_tops", lambda top: (top["col"] == label["col"]) & (top["row"] > label["row"])))
        found = F.when(label["open"], below["text"]).otherwise(label["text"])
        return (F.regexp_replace(found, r"\.0$", "") if name == "protocol" else found).alias(name)

    joined = grouped.select("doc_id", "receipt", "_at.row", "_at.col", F.col("key.text").alias("key"), *map(value, LABELS))
    return whole.union(joined)


def month_of(period: Column) -> Column:
    """``MM/YYYY`` of a period in any of its written forms, else null."""
    return find_period_loose(period)


def cda_receipts(receipts: DataFrame) -> DataFrame:
    """CDA records of ``whole_receipts``: every receipt with a tax id and a protocol. The period reads
    ``YYYY-MM``; one that can't be read stays as written, so that it isn't taken for a missing filing."""
    month = month_of(F.col("period"))
    readable = F.concat(F.substring(month, 4, 4), F.lit("-"), F.substring(month, 1, 2))
    return receipts.filter("key is not null and protocol is not null").select(
        "doc_id", "receipt", mask_digits(F.col("key")).alias("CNPJ_Masked"), F.col("key").alias("CNPJ_Num"),
        F.col("name").alias("Participante"), F.col("protocol").alias("CDA_Protocolo"),
        F.coalesce(readable, "period", F.lit("")).alias("CDA_Competencia"),
        F.coalesce("status", F.lit("")).alias("CDA_Status"), parse_time(F.col("time")).alias("Data_Acao"))


def balancete_receipts(receipts: DataFrame, period_from_file: bool = False) -> DataFrame:
    """Balancete records of ``whole_receipts``: every receipt with a tax id. ``''`` stands for what a
    receipt lacks, and the sentinel for the protocol of an exchange-traded fund without one, which
    files elsewhere. With ``period_from_file`` the month in the file's name comes before the labelled
    one, if it is a month at all."""
    named = filename_period(F.col("file"))
    named = F.when(named.rlike(r"^(0[1-9]|1[0-2])/20\d\d$"), named)
    labelled = F.coalesce(month_of(F.col("period")), F.col("period"))
    period = F.coalesce(named, labelled) if period_from_file else labelled
    traded = F.coalesce(F.col("name").rlike(r"(?i)\bETF\b"), F.lit(False))
    return receipts.filter("key is not null").select(
        "doc_id", "receipt", mask_digits(F.col("key")).alias("CNPJ"),
        F.coalesce("protocol", F.when(traded, SENTINEL), F.lit("")).alias("Balancete_Protocolo"),
        F.coalesce(period, F.lit("")).alias("Balancete_Competencia"),
        F.coalesce("status", F.lit("")).alias("Balancete_Status"))
