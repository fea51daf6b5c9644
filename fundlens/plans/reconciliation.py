"""Step 1 of the audit: which in-scope funds are in the registry and the control ledger, in
only one of them, and with which folder links; plus the key-quality jobs around it.

Every job takes ``(spark, data_dir)``; jobs that write take the shared folder from the
session (``fundlens.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_num, cnpj_num_strict, mask_digits
from fundlens.functions.text import fold
from fundlens.operators import conform, filters, reconcile as R
from fundlens.operators.dedup import duplicate_keys, first_per_key
from fundlens.operators.joins import attach
from fundlens.plans.cleaning import KEY_SOURCES, key_quarantine_rows, written_keys
from fundlens.session import folder_tag, output_path
from fundlens.sinks.published import publish
from fundlens.sinks.reports import write_reports, write_table
from fundlens.sources import tables as T

DEFAULT_ADMIN = "ÍRIS ADMINISTRAÇÃO FIDUCIÁRIA DTVM S.A."
"""Administrator whose funds the audit covers by default."""


def registry_scope(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    reg = T.read_table(spark, data_dir, T.REGISTRY)
    return filters.registry_scope(reg, admin, T.exclusion_literals(spark, data_dir, "registry"))


def active_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.active_only(T.read_table(spark, data_dir, T.LEDGER))


def exclude_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.exclude_status(T.read_table(spark, data_dir, T.LEDGER))


def exclude_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.exclude_names(T.read_table(spark, data_dir, T.LEDGER),
                                 T.exclusion_literals(spark, data_dir, "ledger"))


def first_ledger_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyed_ledger(T.read_table(spark, data_dir, T.LEDGER))


def reconciled(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    """``report`` (``both``/``registry_only``/``ledger_only``), ``CNPJ``, ``name``, ``Drive``."""
    return R.reconcile(
        T.read_table(spark, data_dir, T.REGISTRY), T.read_table(spark, data_dir, T.LEDGER), admin,
        registry_names=T.exclusion_literals(spark, data_dir, "registry"),
        ledger_names=T.exclusion_literals(spark, data_dir, "ledger"))


def reconcile_counts(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    return R.reconcile_counts(reconciled(spark, data_dir, admin))


def reconcile_funds(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    """Compare registry and ledger and publish the three reports as one table under the shared folder;
    returns what was written. The reports of the run before stay readable until the next one."""
    reports = reconciled(spark, data_dir, admin)
    folder = publish(spark, output_path(spark, "reconciled", folder_tag(data_dir)),
                     lambda path: reports.write.mode("overwrite").parquet(path))
    return spark.read.parquet(folder)


def report_export(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    """Write the three reports under the shared folder (one Parquet partition per report and
    one headed CSV per report, replacing earlier output) and return what was written, read
    back."""
    return write_reports(reconciled(spark, data_dir, admin), output_path(spark, "reports", folder_tag(data_dir)))


GFI_TYPES = ("FI", "FAPI", "FMP-FGTS", "FIIM", "Findice")
"""Fund types of the registry protocol (GFI) report."""


def gfi_report(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN,
               types=GFI_TYPES) -> DataFrame:
    """In-scope registry funds also in the control ledger, with their registry protocol number.

    Keys are strict here (exactly 14 written digits); the earliest registry row per key is
    kept. Columns: ``CNPJ`` (masked), ``Nome do fundo``, ``Número de Protocolo (GFI)`` (the
    registry's GFI value; the sentinel only when the registry has no GFI column)."""
    reg = T.read_table(spark, data_dir, T.REGISTRY)
    scoped = filters.registry_scope(reg, admin, T.exclusion_literals(spark, data_dir, "registry"), types)
    gfi = F.col("GFI") if "GFI" in reg.columns else F.lit("Não possui")
    keyed = first_per_key(
        scoped.select(cnpj_num_strict(F.col("CNPJ_Fundo")).alias("cnpj_num"), "_ord",
                      "Denominacao_Social", gfi.alias("GFI")),
        "cnpj_num")
    ledger = (T.read_table(spark, data_dir, T.LEDGER)
              .select(cnpj_num_strict(F.col("CNPJ")).alias("cnpj_num"))
              .filter(F.col("cnpj_num").isNotNull()))
    both = keyed.join(ledger, "cnpj_num", "left_semi")
    return both.select(mask_digits(F.col("cnpj_num")).alias("CNPJ"),
                       F.col("Denominacao_Social").alias("Nome do fundo"),
                       F.col("GFI").alias("Número de Protocolo (GFI)"))


def attach_link(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = T.read_table(spark, data_dir, T.FILING_SHEET).select("sheet_row", "CNPJ")
    links = R.ledger_links(T.read_table(spark, data_dir, T.LEDGER))
    return R.attach_link(sheet, links).select("sheet_row", "CNPJ", "Drive")


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in both registry and ledger (earliest row each, no scope) whose ledger status
    reads as active but whose registry status is not exactly the operating status."""
    reg = R.keyed_registry(T.read_table(spark, data_dir, T.REGISTRY), ["Situacao"]).select(
        "cnpj_num", F.col("Situacao").alias("registry_status"))
    led = R.keyed_ledger(T.read_table(spark, data_dir, T.LEDGER), columns=["Situacao"]).select(
        "cnpj_num", F.col("Situacao").alias("ledger_status"))
    j = led.join(reg, "cnpj_num", "inner")
    operating = F.coalesce(F.trim(F.col("registry_status")) == F.lit(filters.OPERATING_STATUS), F.lit(False))
    return (j.filter(filters.is_active(F.col("ledger_status")) & ~operating)
             .select(mask_digits(F.col("cnpj_num")).alias("CNPJ"), "ledger_status", "registry_status"))


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for t, c in ((T.REGISTRY, "CNPJ_Fundo"), (T.LEDGER, "CNPJ"), (T.DESK_LEDGER, "CNPJ")):
        df = T.read_table(spark, data_dir, t).select(cnpj_num(F.col(c)).alias("cnpj_num"), "_ord")
        parts.append(duplicate_keys(df, "cnpj_num").select(F.lit(t).alias("source"), "cnpj_num", "rows", "first_ord"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of unreadable tax ids under the shared folder and return it."""
    return write_table(key_quarantine_rows(spark, data_dir), output_path(spark, "key_quarantine", folder_tag(data_dir)))


def approx_distinct_funds(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per table, an estimate (HyperLogLog++, relative standard deviation ``rsd``) of its
    distinct non-null digit keys. One aggregation pass per table, no shuffle of keys."""
    tables = spark.createDataFrame([(t,) for t, _, _ in KEY_SOURCES], "source string")
    found = (written_keys(spark, data_dir).groupBy("source")
             .agg(F.approx_count_distinct(cnpj_num(F.col("raw")), rsd).cast("double").alias("funds")))
    return tables.join(found, "source", "left").select("source", F.coalesce("funds", F.lit(0.0)).alias("funds"))


def conform_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = conform.conform_table(T.read_table(spark, data_dir, T.REGISTRY))
    return reg.select("_ord", "CNPJ_Fundo", "Denominacao_Social", "Tipo_Fundo", "Situacao",
                      "Administrador", "GFI", "Data_Atualizacao")


def conform_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    a = conform.conform_roles(T.read_table(spark, data_dir, T.LEDGER), T.LEDGER)
    b = conform.conform_roles(T.read_table(spark, data_dir, T.DESK_LEDGER), T.DESK_LEDGER)
    return a.unionByName(b)


def reconcile_ledgers(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    """The reconciliation of the registry with each control ledger on its own, whatever the
    ledger's headers: the reports of ``reconcile_funds`` with the ledger's name as ``source``."""
    registry = T.read_table(spark, data_dir, T.REGISTRY)
    names = T.exclusion_literals(spark, data_dir, "registry"), T.exclusion_literals(spark, data_dir, "ledger")
    parts = []
    for table in (T.LEDGER, T.DESK_LEDGER):
        ledger = T.read_table(spark, data_dir, table)
        roles = {f"{role}_col": column for role, column in conform.find_role_columns(ledger).items()}
        parts.append(R.reconcile(registry, ledger, admin, *names, **roles)
                     .select(F.lit(table).alias("source"), "report", "CNPJ", "name", "Drive"))
    return parts[0].unionByName(parts[1])


def recover_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ledger rows whose tax id is missing, unreadable or unknown to the registry: how many
    registry funds bear the row's name, and the id of that fund if there is just one. Names are equal
    when their letters and digits are, case, accents and whatever stands between words aside."""
    def plain(name: Column) -> Column:
        return F.nullif(F.trim(F.regexp_replace(fold(name), "[^A-Z0-9]+", " ")), F.lit(""))

    registry = (T.read_table(spark, data_dir, T.REGISTRY)
                .select(cnpj_num(F.col("CNPJ_Fundo")).alias("_key"), plain(F.col("Denominacao_Social")).alias("_name"))
                .filter("_key is not null"))
    known = registry.select("_key").distinct().withColumn("_known", F.lit(True))
    bearers = (registry.distinct().filter("_name is not null").groupBy("_name")
               .agg(F.count("*").alias("candidates"), F.min("_key").alias("_only")))
    ledgers = conform_ledgers(spark, data_dir).select(
        "source", "_ord", F.col("CNPJ").alias("raw"), "name", cnpj_num(F.col("CNPJ")).alias("_key"), plain(F.col("name")).alias("_name"))
    lost = attach(ledgers, known, ["_key"]).filter("_known is null").drop("_key", "_known")
    return attach(lost, bearers, ["_name"]).select(
        "source", "_ord", "raw", "name", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, mask_digits(F.col("_only"))).alias("CNPJ"))
