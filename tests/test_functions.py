"""Column functions on hand-built values, including odd ones."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from fundlens.functions import (
    cnpj_masked,
    cnpj_num,
    cnpj_num_strict,
    coerce_period,
    filename_period,
    find_period_document,
    find_period_filing,
    find_period_loose,
    first_of_month,
    fold,
    month_checked,
    month_period,
    set_day,
)
from fundlens.functions.text import slug


def values(spark, fn, inputs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_keys(spark):
    raw = ["11.222.333/0001-81", "11222333000181", "123", "123.0", "112223330001810",
           "sem cadastro", "", None, " 1 2 3 "]
    assert values(spark, cnpj_masked, raw) == [
        "11.222.333/0001-81", "11.222.333/0001-81", "00.000.000/0001-23", "00.000.000/0012-30",
        None, None, None, None, "00.000.000/0001-23"]
    assert values(spark, cnpj_num_strict, raw)[:4] == ["11222333000181", "11222333000181", None, None]
    nums = values(spark, cnpj_num, raw)
    assert values(spark, cnpj_num, nums) == nums


def python_fold(s):
    return unicodedata.normalize("NFKD", s or "").encode("ascii", "ignore").decode("ascii").strip().upper()


def test_fold_matches_python_nfkd(spark):
    raw = ["Ações Nº 1", "N° 1", "ﬁm ß", " pacífico ", None, "½ №5 ™", "ＦＵＮＤＯ", "𝐀bc", " x "]
    got = values(spark, fold, raw)
    assert got == [python_fold(s) for s in raw]
    assert got[0] == "ACOES NO 1" and got[1] == "N 1"
    assert values(spark, fold, got) == got


def test_slug():
    assert slug("Situação do Fundo") == "situacao_do_fundo"
    assert slug("  Link do Drive ") == "link_do_drive"
    assert slug("Nome_do_Fundo") == "nome_do_fundo"


PERIODS = ["08/2025", "8/2025", "2025-08", "31/08/2025", "13/2025", "2025-08-31 00:00:00",
           "Março 2025", "jun/25", "Não possui", ""]


def test_finders(spark):
    assert values(spark, find_period_filing, PERIODS) == [
        "2025-08", None, "2025-08", "2025-08", None, "2025-08", None, None, None, None]
    assert values(spark, find_period_document, PERIODS) == [
        "2025-08", "2025-08", "2025-08", "2025-08", None, "2025-08", "2025-03", None, None, None]
    assert values(spark, find_period_loose, PERIODS) == [
        "08/2025", "08/2025", "08/2025", "08/2025", None, "08/2025", "03/2025", "06/2025", None, None]


def test_standardizers(spark):
    assert values(spark, month_period, PERIODS) == [
        "08/2025", None, "08/2025", "08/2025", "13/2025", None, None, None, None, None]
    assert values(spark, month_checked, PERIODS) == [
        "08/2025", "08/2025", "08/2025", "08/2025", None, None, None, None, None, None]
    assert values(spark, coerce_period, PERIODS) == [
        "01/08/2025", "8/2025", "01/08/2025", "31/08/2025", "01/13/2025", "2025-08-31 00:00:00",
        "Março 2025", "jun/25", "Não possui", ""]
    assert values(spark, first_of_month, PERIODS) == [
        "01/08/2025", "01/08/2025", "01/08/2025", "01/08/2025", None, None, None, None, "Não possui", ""]
    assert values(spark, lambda c: set_day(c, 15), PERIODS) == [
        "15/08/2025", "8/2025", "15/08/2025", "15/08/2025", "15/13/2025", "2025-08-31 00:00:00",
        "Março 2025", "jun/25", "Não possui", ""]
    assert values(spark, first_of_month, [None, "  NÃO POSSUI "]) == [None, "NÃO POSSUI"]


def test_filename_period(spark):
    assert values(spark, filename_period, ["BAL_082025.xml", "BAL_20250831.xml", "nada", None]) == [
        "08/2025", "25/0831", None, None]
