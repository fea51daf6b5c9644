"""Reconciling the fund registry with a control ledger.

Both sides are keyed by the digit key and reduced to one row per key (the earliest), then
compared in one full outer join, labelled ``both``, ``registry_only`` or ``ledger_only``.
Inactive or excluded ledger funds are dropped **only** from the ledger-only side, after the
join, so an inactive ledger fund that the registry holds still counts as ``both``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.keys import mask_digits
from fundlens.functions.text import py_strip
from fundlens.operators.dedup import first_per_key, with_keys
from fundlens.operators.joins import attach
from fundlens.operators.filters import (
    INACTIVE_CODES,
    is_inactive_code,
    mark_excluded,
    registry_scope,
)

REPORTS = ("both", "registry_only", "ledger_only")


def keyed_registry(registry: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One registry row per digit key of ``CNPJ_Fundo`` (the smallest ``_ord``), with only the
    given columns: an aggregate of whole rows would read all of them."""
    return first_per_key(with_keys(registry, "CNPJ_Fundo").select("cnpj_num", "_ord", *columns), "cnpj_num")


def keyed_ledger(ledger: DataFrame, key_col: str = "CNPJ", columns: Sequence[str] | None = None) -> DataFrame:
    """One ledger row per digit key (the smallest ``_ord``), with the given columns or all."""
    if key_col not in ledger.columns:
        raise ValueError(f"ledger has no {key_col} column")
    keyed = with_keys(ledger, key_col)
    return first_per_key(keyed if columns is None else keyed.select("cnpj_num", "_ord", *dict.fromkeys(columns)), "cnpj_num")


def reconcile(registry: DataFrame, ledger: DataFrame, admin: str,
              registry_names: DataFrame, ledger_names: DataFrame,
              inactive_codes: Sequence[str] = INACTIVE_CODES,
              status_col: str | None = "Situacao", name_col: str | None = "Nome_do_Fundo",
              link_col: str | None = "Link_do_Drive") -> DataFrame:
    """The three linked reports, ``registry_names`` and ``ledger_names`` being excluded, in one DataFrame: ``report``, ``CNPJ`` (masked key),
    ``name`` and ``Drive``."""
    reg = keyed_registry(registry_scope(registry, admin, registry_names), ["Denominacao_Social"]).select(
        "cnpj_num", F.col("Denominacao_Social").alias("_reg_name"))
    led_cols = [F.col(c).alias(a) for c, a in ((status_col, "_status"), (name_col, "_name"),
                                               (link_col, "_link")) if c and c in ledger.columns]
    used = [c for c in (status_col, name_col, link_col) if c and c in ledger.columns]
    led = keyed_ledger(ledger, columns=used).select("cnpj_num", F.lit(True).alias("_in_ledger"), *led_cols)
    for a in ("_status", "_name", "_link"):
        if a not in led.columns:
            led = led.withColumn(a, F.lit(None).cast("string"))
    reg = reg.withColumn("_in_registry", F.lit(True))
    joined = reg.join(led, "cnpj_num", "full_outer")
    report = (F.when(F.col("_in_registry") & F.col("_in_ledger"), F.lit("both"))
              .when(F.col("_in_registry"), F.lit("registry_only"))
              .otherwise(F.lit("ledger_only")))
    inactive = F.coalesce(is_inactive_code(F.col("_status"), inactive_codes), F.lit(False))
    marked = mark_excluded(joined.withColumn("report", report), ledger_names, "_name", "_excluded")
    out = marked.filter(~((F.col("report") == "ledger_only") & (inactive | F.col("_excluded"))))
    name = F.when(F.col("report") == "ledger_only", py_strip(F.col("_name"))).otherwise(F.col("_reg_name"))
    drive = F.when(F.col("report") == "registry_only", F.lit("")).otherwise(F.coalesce(F.col("_link"), F.lit("")))
    return out.select("report", mask_digits(F.col("cnpj_num")).alias("CNPJ"), name.alias("name"),
                      drive.alias("Drive"))


def reconcile_counts(reports: DataFrame) -> DataFrame:
    """One row with the row count of each report, zeros included."""
    return reports.agg(*[F.count_if(F.col("report") == r).cast("long").alias(r) for r in REPORTS])


def ledger_links(ledger: DataFrame, link_col: str = "Link_do_Drive") -> DataFrame:
    """Per digit key of the ledger, the link of its earliest row: ``cnpj_num``, ``link``."""
    return keyed_ledger(ledger, columns=[link_col]).select("cnpj_num", F.col(link_col).alias("link"))


def attach_link(base: DataFrame, links: DataFrame, key_col: str = "CNPJ", out: str = "Drive") -> DataFrame:
    """Replace ``out`` with the link of the row's digit key; no match or null gives ``''``."""
    keyed = with_keys(base.drop(out) if out in base.columns else base, key_col, num="_k")
    joined = attach(keyed, links.withColumnRenamed("cnpj_num", "_k"), ["_k"])
    return joined.withColumn(out, F.coalesce(F.col("link"), F.lit(""))).drop("_k", "link")
