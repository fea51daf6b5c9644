"""Written periods and protocols, and what they should be read as."""

from __future__ import annotations

import datetime

import pytest
from fundlens.functions.text import slug
from fundlens.operators.checks import check_periods


def test_header_slugs():
    assert slug("  Situação do Fundo (atual) ") == "situacao_do_fundo_atual"


TARGET = datetime.date(2025, 8, 1)


@pytest.mark.parametrize("exact, count_sentinel, wrong", [
    (False, True, ["07/2025", "", "sem data", "não possui ", "2025-09"]), (False, False, ["07/2025", "", "sem data", "2025-09"]),
    (True, False, ["07/2025", "", "sem data", "31/08/2025", "2025-09"])])
def test_findings_of_written_periods(spark, exact, count_sentinel, wrong):
    values = ["08/2025", "07/2025", "", None, "sem data", "não possui ", "31/08/2025", "2025-8", "2025-09", "01/08/2025"]
    sheet = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "CNPJ string, CDA_Competencia string")
    found = check_periods(sheet, TARGET, exact, count_sentinel).collect()
    assert sorted(r["Competência atual"] for r in found) == sorted(wrong)
    assert {r["Competência esperada"] for r in found} == {"01/08/2025" if exact else "Qualquer dia/08/2025"}


def test_a_target_must_be_a_date(spark):
    with pytest.raises(ValueError):
        check_periods(spark.createDataFrame([], "CNPJ string, CDA_Competencia string"), "13/2025")
