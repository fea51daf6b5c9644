"""Period checks over the filing sheet and their summaries, and the whole audit."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_num
from fundlens.operators import checks
from fundlens.functions.periods import first_of_month
from fundlens.operators.joins import attach
from fundlens.operators.reconcile import keyed_registry
from fundlens.plans.documents import enrich_sheet_balancete
from fundlens.session import checkpointed, folder_tag, output_path
from fundlens.sinks.published import publish
from fundlens.sinks.reports import write_partitions
from fundlens.sources import tables as T


def sheet_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the month check with its defaults on the filing sheet."""
    return checks.check_periods(T.read_table(spark, data_dir, T.FILING_SHEET))


def period_findings(spark: SparkSession, data_dir: str, target: datetime.date = checks.DEFAULT_TARGET) -> DataFrame:
    """Every filing-sheet period that does not fall in the month of ``target``: one row per failing
    row and origin (the sentinel counts as failing, a null value is skipped)."""
    return checks.check_periods(T.read_table(spark, data_dir, T.FILING_SHEET), target)


def date_findings(spark: SparkSession, data_dir: str, target: datetime.date = checks.DEFAULT_TARGET) -> DataFrame:
    """Every filing-sheet period whose day form (a month gets day 01) is not ``target``."""
    return checks.check_periods(T.read_table(spark, data_dir, T.FILING_SHEET), target, exact=True)


def day_findings(spark: SparkSession, data_dir: str, day: int = 1) -> DataFrame:
    """Every filing-sheet period that differs from itself with its day set to ``day``."""
    return checks.check_day(T.read_table(spark, data_dir, T.FILING_SHEET), day)


def findings_by_fund(spark: SparkSession, data_dir: str,
                     target: datetime.date = checks.DEFAULT_TARGET) -> DataFrame:
    """The month findings of the filing sheet side by side per fund (CDA and Balancete actual
    and expected periods), labelled by which origins fail."""
    findings = checks.check_periods(T.read_table(spark, data_dir, T.FILING_SHEET), target)
    return checks.findings_segments(checks.consolidate_findings(findings))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = T.read_table(spark, data_dir, T.FILING_SHEET)
    return checks.findings_summary(checks.check_periods(sheet), sheet)


def audit_by_administrator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings and affected funds per administrator of the finding's registry fund (the
    earliest registry row of its key, scope ignored); unmatched findings go to null."""
    f = sheet_findings(spark, data_dir).select(cnpj_num(F.col("CNPJ")).alias("cnpj_num"))
    reg = keyed_registry(T.read_table(spark, data_dir, T.REGISTRY), ["Administrador"]).select(
        "cnpj_num", F.col("Administrador").alias("administrator"))
    return (attach(f, reg, ["cnpj_num"]).groupBy("administrator")
            .agg(F.count(F.lit(1)).cast("long").alias("findings"),
                 F.count_distinct("cnpj_num").cast("long").alias("funds")))


def audit_export(spark: SparkSession, data_dir: str, target: datetime.date = checks.DEFAULT_TARGET, exact: bool = True,
                 count_sentinel: bool = False) -> DataFrame:
    """Audit the filing sheet, its Balancete columns taken from the receipts, and publish the outcome:
    ``findings`` (one line per row and origin), ``funds`` (one line per row with findings, a partition for
    each segment) and ``summary``. Returns the funds as published.

    ``target`` is the day that every filing should cover, or with ``exact=False`` stands for its month.
    ``Não possui`` is an error only with ``count_sentinel``. All three tables appear together, and only once
    all are complete: a run that fails leaves those of the run before in place."""
    checks.expected_period(target, exact)  # an impossible target fails before anything is read
    report = enrich_sheet_balancete(spark, data_dir)
    report = checkpointed(report.withColumn("CDA_Competencia", first_of_month(F.col("CDA_Competencia"))))
    findings = checks.check_periods(report, target, exact, count_sentinel)

    def write(folder: str) -> None:
        findings.write.mode("overwrite").parquet(f"{folder}/findings")
        funds = checks.findings_by_row(report, target, exact, count_sentinel)
        write_partitions(funds, f"{folder}/funds", "segment", checks.SEGMENTS)
        checks.findings_summary(findings, report).write.mode("overwrite").parquet(f"{folder}/summary")

    folder = publish(spark, output_path(spark, "audit", folder_tag(data_dir)), write)
    return spark.read.parquet(f"{folder}/funds")
