"""Period checks over an enriched report, and their summaries.

Each check reads whichever of ``CDA_Competencia`` and ``Balancete_Competencia`` exist, skips
null values (unless ``flag_null``) and emits one *finding* per failing row and origin:
``CNPJ``, ``Nome do fundo``, ``Origem``, ``Competência atual``, ``Competência esperada``. A
value that reads as the sentinel is a finding only when ``count_sentinel`` is true.

- ``check_periods``: the value must be the target day, or lie in its month.
- ``check_day``: the value must equal itself with its day set to ``day``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_num, mask_digits
from fundlens.functions.periods import coerce_period, is_sentinel, month_period, set_day

ORIGINS = (("CDA_Competencia", "CDA"), ("Balancete_Competencia", "Balancete"))
NAME_COLUMNS = ("Nome do fundo", "Nome_do_Fundo", "Denominacao_Social", "Denominacao Social", "Denominacao")
FINDING_COLUMNS = ("CNPJ", "Nome do fundo", "Origem", "Competência atual", "Competência esperada")

DEFAULT_TARGET = datetime.date(2025, 8, 1)
"""The day, or its month, that the filings checked by default should cover."""


def expected_period(target: datetime.date, exact: bool) -> str:
    """What a finding says it expected: the day itself, or any day of its month."""
    if not isinstance(target, datetime.date):
        raise ValueError(f"the target of a period check must be a date, not {target!r}")
    return f"{target:%d/%m/%Y}" if exact else f"Qualquer dia/{target:%m/%Y}"


def is_finding(value: Column, target: datetime.date, exact: bool, count_sentinel: bool, flag_null: bool = False) -> Column:
    """Whether a period isn't the target day (``exact``) or not in its month. Null counts if ``flag_null``,
    the sentinel if ``count_sentinel``; what can't be read always does."""
    met = coerce_period(value) == f"{target:%d/%m/%Y}" if exact else month_period(value) == f"{target:%m/%Y}"
    return (F.when(value.isNull(), F.lit(flag_null))
            .when(F.coalesce(is_sentinel(value), F.lit(False)), F.lit(count_sentinel))
            .otherwise(~F.coalesce(met, F.lit(False))))


def _values(df: DataFrame, key_col: str) -> DataFrame:
    """Unpivot the present period columns: key, name, ``origin``, ``value``."""
    present = [(c, o) for c, o in ORIGINS if c in df.columns]
    name_col = next((c for c in NAME_COLUMNS if c in df.columns), None)
    name = F.col(name_col) if name_col else F.lit(None).cast("string")
    if not present:
        return df.sparkSession.createDataFrame(
            [], "CNPJ string, name string, origin string, value string")
    pairs = F.array(*[F.struct(F.lit(o).alias("origin"), F.col(c).cast("string").alias("value"))
                      for c, o in present])
    return df.select(F.col(key_col).alias("CNPJ"), name.alias("name"), F.inline(pairs))


def check_periods(df: DataFrame, target: datetime.date = DEFAULT_TARGET, exact: bool = False, count_sentinel: bool = True,
                  flag_null: bool = False, key_col: str = "CNPJ") -> DataFrame:
    """The findings of the periods in ``df``: one row for each that ``is_finding``."""
    value, expected = F.col("value"), expected_period(target, exact)
    return _values(df, key_col).filter(is_finding(value, target, exact, count_sentinel, flag_null)).select(
        "CNPJ", F.col("name").alias("Nome do fundo"), F.col("origin").alias("Origem"),
        value.alias("Competência atual"), F.lit(expected).alias("Competência esperada"))


def findings_by_row(report: DataFrame, target: datetime.date, exact: bool, count_sentinel: bool) -> DataFrame:
    """The rows of a report (``sheet_row``, ``CNPJ``, ``Nome_do_Fundo``, both periods) with a finding, each side's
    actual and expected period next to each other (null where that side is in order), and ``segment``."""
    expected = expected_period(target, exact)
    sides = []
    for column, side in (("CDA_Competencia", "cda"), ("Balancete_Competencia", "balancete")):
        fails = is_finding(F.col(column), target, exact, count_sentinel)
        sides += [F.when(fails, F.col(column)).alias(f"{side}_actual"), F.when(fails, F.lit(expected)).alias(f"{side}_expected")]
    cda, balancete = F.col("cda_expected").isNotNull(), F.col("balancete_expected").isNotNull()
    return (report.select("sheet_row", "CNPJ", F.col("Nome_do_Fundo").alias("name"), *sides)
            .withColumn("segment", F.when(cda & balancete, "both").when(cda, "cda_only").when(balancete, "balancete_only"))
            .filter("segment is not null"))


def check_day(df: DataFrame, day: int = 1, count_sentinel: bool = True, key_col: str = "CNPJ") -> DataFrame:
    v = _values(df, key_col)
    value = F.col("value")
    expected = set_day(value, day)
    skip = F.coalesce(is_sentinel(value), F.lit(False)) & F.lit(not count_sentinel)
    return (v.filter(value.isNotNull() & ~skip & (value != expected))
             .select("CNPJ", F.col("name").alias("Nome do fundo"), F.col("origin").alias("Origem"),
                     value.alias("Competência atual"), expected.alias("Competência esperada")))


def findings_summary(findings: DataFrame, base: DataFrame, key_col: str = "CNPJ") -> DataFrame:
    """One row: ``total_fundos`` (distinct non-null keys of ``base``), ``linhas`` (findings),
    ``fundos_com_erro``, ``somente_cda``, ``somente_balancete``, ``ambos`` and ``perc``."""
    per_key = (findings.filter(F.col("CNPJ").isNotNull())
               .groupBy("CNPJ")
               .agg(F.bool_or(F.col("Origem") == "CDA").alias("c"),
                    F.bool_or(F.col("Origem") == "Balancete").alias("b")))
    by_key = per_key.agg(
        F.count(F.lit(1)).cast("long").alias("fundos_com_erro"),
        F.count_if(F.col("c") & ~F.col("b")).cast("long").alias("somente_cda"),
        F.count_if(F.col("b") & ~F.col("c")).cast("long").alias("somente_balancete"),
        F.count_if(F.col("c") & F.col("b")).cast("long").alias("ambos"))
    lines = findings.agg(F.count(F.lit(1)).cast("long").alias("linhas"))
    total = base.agg(F.count_distinct(F.col(key_col)).cast("long").alias("total_fundos"))
    out = total.crossJoin(lines).crossJoin(by_key)
    perc = F.when(F.col("total_fundos") > 0,
                  F.col("fundos_com_erro") / F.col("total_fundos")).otherwise(F.lit(0.0))
    return out.select("total_fundos", "linhas", "fundos_com_erro", "somente_cda",
                      "somente_balancete", "ambos", perc.cast("double").alias("perc"))


def consolidate_findings(findings: DataFrame) -> DataFrame:
    """One row per fund with both origins side by side: ``CNPJ`` (masked), ``Nome do fundo``,
    ``CDA atual``, ``CDA esperada``, ``Balancete atual``, ``Balancete esperada``. A fund is its
    digit key, however its id is written; findings without a readable id stay apart by what is
    written and by name. Of several findings of an origin the smallest is shown."""
    key = cnpj_num(F.col("CNPJ"))
    side = lambda origin: F.min(F.when(F.col("Origem") == origin, F.struct("Competência atual", "Competência esperada")))
    sides = [F.col(f"{o}.Competência {which}").alias(f"{o} {which}") for o in ("CDA", "Balancete") for which in ("atual", "esperada")]
    return (findings.withColumns({"_key": key, "_id": F.when(key.isNull(), F.struct("CNPJ", "Nome do fundo"))})
            .groupBy("_key", "_id")
            .agg(F.min("CNPJ").alias("_written"), F.min("Nome do fundo").alias("Nome do fundo"),
                 side("CDA").alias("CDA"), side("Balancete").alias("Balancete"))
            .select(F.coalesce(mask_digits(F.col("_key")), "_written").alias("CNPJ"), "Nome do fundo", *sides))


SEGMENTS = ("cda_only", "balancete_only", "both")


def findings_segments(consolidated: DataFrame) -> DataFrame:
    """Label each consolidated row ``cda_only``, ``balancete_only`` or ``both``."""
    c = F.col("CDA atual").isNotNull() | F.col("CDA esperada").isNotNull()
    b = F.col("Balancete atual").isNotNull() | F.col("Balancete esperada").isNotNull()
    return consolidated.withColumn(
        "segment", F.when(c & b, "both").when(c, "cda_only").when(b, "balancete_only"))
