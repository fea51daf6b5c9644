"""What is read from whole documents, and the day check, against values worked out by hand."""

from __future__ import annotations

import pandas as pd

from fundlens.operators.checks import check_day


def test_day_check_reports_other_days_only(spark):
    rows = [("a", "A", "15/08/2025", "01/08/2025"), ("b", "B", None, "08/2025"), ("c", "C", "Não possui", "")]
    sheet = spark.createDataFrame(rows, "CNPJ string, Nome_do_Fundo string, CDA_Competencia string, Balancete_Competencia string")
    assert sorted(tuple(r) for r in check_day(sheet).collect()) == [
        ("a", "A", "CDA", "15/08/2025", "01/08/2025"), ("b", "B", "Balancete", "08/2025", "01/08/2025")]
