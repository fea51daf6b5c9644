"""The history of filings and the jobs built on it, against a plain reading of the same tables, and
the jobs that keep or publish tables."""

from __future__ import annotations

import calendar
import datetime
import os
import re

import pytest
from pyspark.sql import functions as F
from fundlens.operators.joins import attach
from fundlens.plans import history
from fundlens.sinks.published import newest, publish
from fundlens.sinks.upsert import merge_rows, quarantined

FIELDS = {"status": "STATUS", "period": "COMPET", "file_name": "NOME DO ARQUIVO", "participant": "PARTICIPANTE",
          "participant_type": "TIPO DO PARTICIPANTE", "action_time": "DATA ACAO", "protocol": ("N PROTOCOLO", "NO PROTOCOLO", "N DO PROTOCOLO", "NO DO PROTOCOLO")}


def read_time(text):
    for form in ("%d/%m/%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y", "%Y-%m-%d"):
        try:
            return datetime.datetime.strptime(text, form)
        except ValueError:
            pass
    return None


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_month_of_a_receipt_is_read_once(spark, small_dir):
    plan = history.by_month(history.received(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", ^(0[1-9]|1[0-2])/[1-9][0-9]{3}") == 1


def test_a_failed_run_changes_nothing_published(spark, tmp_path):
    def write(folder, numbers, fail=False):
        spark.range(numbers).write.mode("overwrite").parquet(f"{folder}/a")
        if fail:
            raise OSError("made up for the test")
        spark.range(numbers).write.mode("overwrite").parquet(f"{folder}/b")
    root = str(tmp_path)
    for n in (3, 4, 5):
        publish(spark, root, lambda folder: write(folder, n))
        with pytest.raises(OSError):
            publish(spark, root, lambda folder: write(folder, 9, fail=True))
        current = newest(spark, root)[1]
        assert [spark.read.parquet(f"{current}/{t}").count() for t in "ab"] == [n, n]


def test_a_merge_rewrites_only_its_partitions(spark, small_dir, tmp_path):
    sheet, root = spark.read.parquet(os.path.join(small_dir, "filing_sheet.parquet")), str(tmp_path)
    sheet = sheet.unionByName(sheet.orderBy("sheet_row").limit(1).withColumns({"CNPJ": F.lit("sem cadastro"), "sheet_row": F.lit(-1).cast("long")}))
    before = rows_of(merge_rows(spark, sheet, root))
    held = quarantined(spark, root).count()
    stamps = lambda: {str(p): p.stat().st_mtime_ns for p in tmp_path.glob("table/*/*/*.parquet")}
    old = stamps()
    one = sheet.filter(F.col("CNPJ").isNotNull() & (F.col("sheet_row") > 0)).orderBy("sheet_row").limit(1).withColumn("sheet_row", F.lit(10 ** 6).cast("long"))
    after = rows_of(merge_rows(spark, one, root))
    assert len(set(after) - set(before)) == 1 and len(after) == len(before)
    assert len({os.path.dirname(p) for p in stamps().keys() - old.keys()}) == 1 and old.items() <= stamps().items()
    merge_rows(spark, sheet, root)
    assert quarantined(spark, root).count() == held > 0


@pytest.mark.parametrize("part_rows", [7, 10 ** 6])
def test_attached_details_equal_a_plain_join(spark, part_rows):
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3 * (F.col("id") % 20)).alias("k"), F.lit("x").alias("l"))
    details = spark.createDataFrame([(k, "x", f"d{k}") for k in range(0, 40, 2)] + [(None, "x", "never")], "k long, l string, d string")
    got = attach(rows, details, ["k", "l"], part_rows)
    assert got.columns == ["id", "k", "l", "d"]
    assert rows_of(got) == rows_of(rows.join(details, ["k", "l"], "left").select("id", "k", "l", "d"))
