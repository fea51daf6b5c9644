"""Receipts read from workbook cells and document texts. All funds, ids and protocols are made up
for the tests."""

from __future__ import annotations

import datetime
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlens import SENTINEL
from fundlens.functions.periods import find_period_loose
from fundlens.operators.checks import check_periods, consolidate_findings, findings_segments
from fundlens.operators.dedup import latest_per_key
from fundlens.operators.receipts import whole
from fundlens.operators.receipts.whole import balancete_receipts, cda_receipts, whole_receipts
from fundlens.sources import cells as cells_source
from fundlens.sources.cells import land_cells


def receipt(key, protocol, period, name="FUNDO ALFA", status="Ativo", time="05/09/2025 10:11:12",
            file="BAL_082025.xml", anchor="Nº Protocolo:"):
    """The rows of one receipt, label and value; a value may be missing."""
    return [("Protocolo de Confirmação", None), ("Status:", status), ("Competência:", period), ("Nome do Arquivo:", file),
            ("Participante:", name), (None, key), ("Tipo do Participante:", "FI"), ("Data Ação:", time),
            (anchor, protocol), ("Código de Verificação:", "65f8751c976ee238503230192b4e95dc")]


def landed(spark, documents, **how):
    rows = [(d, 0, i, 1 + c, text) for d, receipts in documents.items()
            for i, row in enumerate(r for one in receipts for r in one) for c, text in enumerate(row)]
    raw = spark.createDataFrame(rows, "doc_id long, sheet int, row int, col int, text string")
    return land_cells(raw, **how)


def test_land_cells_drops_blanks_copies_and_numbers(spark):
    raw = spark.createDataFrame(
        [(1, 0, 0, 0, " a "), (1, 0, 0, 0, " a "), (1, 0, 0, 1, "nan"), (1, 0, 1, 0, " "),
         (1, 1, 0, 0, "b"), (1, 0, 2, 3, "c"), (2, 0, 5, 0, None), (2, 0, 6, 0, "d")],
        "doc_id long, sheet int, row int, col int, text string")
    got = sorted(tuple(r) for r in land_cells(raw, rows_per_bucket=1).collect())
    assert got == [(1, 0, 0, 0, 1, "a"), (1, 0, 2, 3, 2, "c"), (1, 1, 0, 0, 3, "b"), (2, 0, 6, 0, 1, "d")]


def test_every_receipt_keeps_its_own_fields(spark):
    anchors = ["Nº Protocolo:", "N° do Protocolo:", "No Protocolo:", "nº protocolo"]
    made = [(f"11.222.{i:03d}/0001-81", None if i % 5 == 0 else f"SCW{1000 + i}", f"{i % 12 + 1:02d}/2024") for i in range(40)]
    cells = landed(spark, {7: [receipt(*m, anchor=anchors[i % 4]) for i, m in enumerate(made)]})
    for bucket in (3, 4096):
        got = {r.receipt: (r.key, r.protocol, r.period) for r in whole_receipts(cells, bucket).collect()}
        assert got == {i + 1: (k.replace(".", "").replace("/", "").replace("-", ""), p, m) for i, (k, p, m) in enumerate(made)}


def fields(spark, rows):
    """The receipts on a sheet given as rows of texts, without where they stand."""
    cells = [(1, 0, i, c, text) for i, row in enumerate(rows) for c, text in enumerate(row)]
    raw = spark.createDataFrame(cells, "doc_id long, sheet int, row int, col int, text string")
    return sorted((tuple(r) for r in whole_receipts(raw).drop("row", "col").collect()), key=lambda r: r[1])


def test_receipts_are_read_wherever_they_stand(spark):
    rows = [row for one in (receipt("11.222.333/0001-81", "SCW1", "07/2025"), receipt("11222333000262", None, "08/2025", status=None),
                            receipt(None, "3.0", "ago/25")) for row in one]
    plain = fields(spark, rows)
    assert [r[2:] for r in plain] == [
        ("11222333000181", "07/2025", "Ativo", "05/09/2025 10:11:12", "BAL_082025.xml", "FUNDO ALFA", "FI", "SCW1"),
        ("11222333000262", "08/2025", None, "05/09/2025 10:11:12", "BAL_082025.xml", "FUNDO ALFA", "FI", None),
        (None, "ago/25", "Ativo", "05/09/2025 10:11:12", "BAL_082025.xml", "FUNDO ALFA", "FI", "3")]
    assert fields(spark, [(str(i), None, *row) for i, row in enumerate(rows)]) == plain  # row numbers on the left
    below = [one for label, value in rows for one in ([(label,), (value,)] if label else [(None, value)])]
    assert fields(spark, below) == plain
    # Labels side by side, their values in the next row; what follows a missing value is another label.
    table = [("Protocolo de Confirmação",), ("Status:", "Competência:", "Nº Protocolo"), ("Ativo", None, "SCW5"), ("x", "Participante:", "y")]
    assert [r[2:] for r in fields(spark, table)] == [(None, None, "Ativo", None, None, "y", None, "SCW5")]


def test_cda_fields_and_forms(spark):
    cells = landed(spark, {1: [receipt("CNPJ: 11.222.333/0001-81", "1234567.0", "7/2025"), receipt("11222333000181", "SCW9", "set/25"),
                               receipt("11.222.333/0001-81", None, "07/2025"), receipt(None, "SCW8", "07/2025"),
                               receipt("11.222.333/0001-81", "SCW7", "sem data", time=None, status=None)]})
    got = [tuple(r)[3:] for r in cda_receipts(whole_receipts(cells)).drop("CNPJ_Masked", "Participante").orderBy("receipt").collect()]
    assert [g[:3] for g in got] == [("1234567", "2025-07", "Ativo"), ("SCW9", "2025-09", "Ativo"), ("SCW7", "sem data", "")]
    assert str(got[0][3]) == "2025-09-05 10:11:12" and got[2][3] is None


def test_balancete_fields_and_forms(spark):
    key = "11.222.333/0001-81"
    cells = landed(spark, {1: [receipt(key, "SCW1", "07/2025"), receipt(key, None, "07/2025", name="ALFA ETF INDICE"),
                               receipt(key, None, None, file="BAL_20250831.xml")]})
    fields = ["Balancete_Protocolo", "Balancete_Competencia"]
    by_label = balancete_receipts(whole_receipts(cells)).orderBy("receipt").select(*fields).collect()
    by_file = balancete_receipts(whole_receipts(cells), period_from_file=True).orderBy("receipt").select(*fields).collect()
    assert [tuple(r) for r in by_label] == [("SCW1", "07/2025"), (SENTINEL, "07/2025"), ("", "")]
    assert [tuple(r) for r in by_file] == [("SCW1", "08/2025"), (SENTINEL, "08/2025"), ("", "")]


def test_latest_per_key_with_large_ids_null_times_and_ties(spark):
    rows = [("a", 500_000_002, 1, "2025-01-01", "late id"), ("a", 500_000_001, 9, "2025-01-01", "first"),
            ("a", 1, 1, None, "no time"), ("b", 9_000_000_000, 2, None, "second"), ("b", 9_000_000_000, 1, None, "only")]
    df = spark.createDataFrame(rows, "k string, doc_id long, receipt long, t string, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", "t", ["doc_id", "receipt"]).collect()}
    assert got == {"a": "first", "b": "only"}


def test_findings_are_one_row_per_fund(spark):
    rows = [("11.222.333/0001-81", "ALFA", "01/07/2025", "01/08/2025"), ("11222333000181", "ALFA LTDA", "01/08/2025", "01/06/2025"),
            (None, "BETA", "01/07/2025", "01/08/2025"), (None, "GAMA", "01/07/2025", "01/08/2025")]
    sheet = spark.createDataFrame(rows, "CNPJ string, Nome_do_Fundo string, CDA_Competencia string, Balancete_Competencia string")
    got = findings_segments(consolidate_findings(check_periods(sheet, datetime.date(2025, 8, 1)))).collect()
    assert sorted((r.CNPJ or "", r.segment) for r in got) == [("", "cda_only"), ("", "cda_only"), ("11.222.333/0001-81", "both")]


def test_large_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    raw = spark.range(4000).select((F.col("id") % 400).alias("doc_id"), (F.col("id") % 2).cast("int").alias("sheet"), F.col("id").cast("int").alias("row"),
                                   F.lit(0).alias("col"), F.lit("value").alias("text"))
    monkeypatch.setattr(cells_source, "CELLS_PER_TASK", 20)
    cleaned = cells_source.clean_cells(raw)
    assert cleaned.rdd.getNumPartitions() == 200
    assert cleaned.count() == 4000


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 3, 5, 4096])
def test_receipts_go_on_across_runs_of_rows(spark, rows_per_bucket):
    # Two receipts made up for this test; values stand below their labels, with an empty row between.
    sheet = [(0, 0, "Notes"), (1, 0, "Protocolo de Confirmação"), (2, 0, "Status:"), (2, 1, "Competência:"), (4, 0, "Ativo"),
             (4, 1, "08/2025"), (5, 1, "12.345.678/0001-90"), (6, 0, "Nº Protocolo:"), (7, 0, "Protocolo de Confirmação"),
             (8, 0, "999999"), (9, 0, "Status:"), (10, 0, "Participante:"), (11, 0, "No fund")]
    raw = spark.createDataFrame([(1, 0, *cell) for cell in sheet for _ in range(2)], "doc_id long, sheet int, row int, col int, text string")
    got = whole_receipts(raw, rows_per_bucket).orderBy("receipt").select("receipt", "row", "key", "status", "period", "protocol", "name")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "12345678000190", "Ativo", "08/2025", None, None), (2, 7, None, None, None, None, "No fund")]


def test_cells_are_not_compared_by_windows(spark):
    """Sorting and windows over all cells cost more than all other work on them."""
    cells = spark.createDataFrame([(1, 0, 0, 0, "Protocolo de Confirmação")], "doc_id long, sheet int, row int, col int, text string")
    assert "lead(" not in whole_receipts(cells)._jdf.queryExecution().optimizedPlan().toString()


def test_cells_are_sent_to_python_without_adding_up_their_bytes(spark, monkeypatch):
    """Spark adds up a batch's size at every row if that is limited, which takes longer than sending a cell."""
    limit, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    monkeypatch.setattr(whole, "stored", lambda found: seen.append(spark.conf.get(limit, None)) or found)
    cells = spark.createDataFrame([(1, 0, 0, 0, "Protocolo de Confirmação")], "doc_id long, sheet int, row int, col int, text string")
    whole_receipts(cells)
    assert seen == ["2147483647"] and spark.conf.get(limit, None) is None
    spark.conf.set(limit, "1000000")
    try:
        whole_receipts(cells)
        assert seen[1:] == ["1000000"] == [spark.conf.get(limit)]
    finally:
        spark.conf.unset(limit)


def test_cells_with_several_texts_in_one_place_are_read_alike_in_any_order():
    # Ids and labels made up for this test.
    cells = [(1, 0, 0, "Protocolo de Confirmação"), (1, 1, 0, " Status:"), (1, 1, 1, "B"), (1, 1, 1, "A"), (1, 2, 0, "x12345678000190"),
             (1, 2, 0, "CNPJ 12345678000271."), (1, 2, 0, "123456780003520"), (1, 3, 0, "N\u00ba Protocolo"), (1, 3, 1, "7.0\u3000")]
    for order in (cells, cells[::-1]):
        table = pa.table(dict(zip(("doc_id", "row", "col", "text"), map(list, zip(*order)))))
        (read,) = whole._read_parts(table, 4096).select(["key", "status", "protocol"]).to_pylist()
        assert read == {"key": "12345678000271", "status": "A", "protocol": "7"}


def test_tasks_read_few_cells_however_well_files_compress(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "cells")
    spark.range(40_000).selectExpr("id as doc_id", "0 as sheet", "1 as row", "1 as col", "'value' as text").repartition(40).write.parquet(path)
    monkeypatch.setattr(cells_source, "CELLS_PER_TASK", 250)
    tasks = cells_source.enough_tasks(spark.read.parquet(path))
    with cells_source.few_cells_at_once(spark, tasks):
        assert tasks == 160 and spark.read.parquet(path).rdd.getNumPartitions() == 40
    assert spark.read.parquet(path).rdd.getNumPartitions() < 40


def test_only_the_last_receipt_of_a_run_of_rows_waits_for_more():
    cells = pa.table({"doc_id": [1] * 6, "row": list(range(6)), "col": [0] * 6, "text": ["Protocolo de Confirmação", "12.345.678/0001-90"] * 3})
    read = whole._read_parts(cells, 4096).select(["local", "key", "part"]).to_pylist()
    assert [(r["local"], r["key"], r["part"] is None) for r in read] == [(i, "12345678000190", i < 3) for i in (1, 2, 3)]


def test_receipts_are_the_same_however_rows_are_dealt(spark):
    rows = [row for i in range(6) for row in receipt(f"11.222.{i:03d}/0001-81", f"SCW{i}", f"{i + 1:02d}/2024")]
    apart = [one for label, value in rows for one in ([(label,), (value,)] if label else [(None,), (value,)])]  # values below labels
    cells = [(d, 0, i, c, text) for d in (1, 2) for i, row in enumerate(apart) for c, text in enumerate(row)]
    raw = spark.createDataFrame(cells + cells[::3], "doc_id long, sheet int, row int, col int, text string")
    whole = sorted(map(tuple, whole_receipts(raw).collect()))
    assert [r[:2] for r in whole] == [(d, i) for d in (1, 2) for i in range(1, 7)] and whole[1][4] == "11222001000181"
    for rows_per_bucket in (1, 2, 7):
        assert sorted(map(tuple, whole_receipts(raw, rows_per_bucket).collect())) == whole


def test_months_with_the_year_first_read_like_all_others(spark):
    texts = [("2025-07",), ("2025-13",), ("1999-07",), ("2025-7",), ("2025-07-01",), ("2025/12",)]
    periods = spark.createDataFrame(texts, "t string")
    spaced = F.concat(F.lit(" "), "t")  # not a usual form
    got = [tuple(r) for r in periods.select(find_period_loose(F.col("t")), find_period_loose(spaced)).collect()]
    assert all(usual == other for usual, other in got) and got[0][0] == "07/2025"
