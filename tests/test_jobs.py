"""Whole jobs over the test tables: reference SQL, a plain pandas reading of the
reconciliation, invariants, and every job on the table copy with nulls and repeated keys."""

from __future__ import annotations

import math
import os
import unicodedata

import duckdb
import pandas as pd
import pytest

from fundlens.plans import reconciliation


def _norm(rows):
    def cell(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 9)
        return x
    return sorted((tuple(cell(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(data_dir):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
    return con


def _fold(s):
    return unicodedata.normalize("NFKD", s or "").encode("ascii", "ignore").decode("ascii").strip().upper()


def _key(s):
    d = "".join(ch for ch in str(s) if ch.isdigit()) if s is not None else ""
    return d.zfill(14) if 1 <= len(d) <= 14 else None


def reconcile_pandas(data_dir, admin=reconciliation.DEFAULT_ADMIN):
    """Row-by-row reading of the reconciliation rules with pandas."""
    reg = pd.read_parquet(os.path.join(data_dir, "fund_registry.parquet")).sort_values("_ord")
    led = pd.read_parquet(os.path.join(data_dir, "fund_ledger.parquet")).sort_values("_ord")
    ex = pd.read_parquet(os.path.join(data_dir, "name_exclusions.parquet"))
    reg_names = ["fic", "cotas", "fc"] + list(ex[ex.scope == "registry"].literal)
    led_names = [_fold(x) for x in ex[ex.scope == "ledger"].literal]

    def in_scope(r):
        name = r.Denominacao_Social
        dropped = name is not None and any(x.casefold() in name.casefold() for x in reg_names)
        return (r.Administrador == admin and r.Situacao == "Em Funcionamento Normal"
                and r.Tipo_Fundo in ("FI", "FAPI", "FIIM") and not dropped)

    reg = reg[reg.apply(in_scope, axis=1)].copy()
    reg["k"] = reg.CNPJ_Fundo.map(_key)
    led = led.copy()
    led["k"] = led.CNPJ.map(_key)
    reg = reg[reg.k.notna()].drop_duplicates("k")
    led = led[led.k.notna()].drop_duplicates("k")
    rk, lk = set(reg.k), set(led.k)
    out = []
    for r in reg.itertuples():
        row = led[led.k == r.k]
        drive = "" if row.empty or row.iloc[0].Link_do_Drive is None else row.iloc[0].Link_do_Drive
        out.append(("both" if r.k in lk else "registry_only", r.k, r.Denominacao_Social,
                    drive if r.k in lk else ""))
    for r in led.itertuples():
        if r.k in rk:
            continue
        status = _fold(r.Situacao)
        if status[:1] in ("I", "P") or any(x in _fold(r.Nome_do_Fundo) for x in led_names):
            continue
        name = r.Nome_do_Fundo.strip() if r.Nome_do_Fundo is not None else None
        out.append(("ledger_only", r.k, name, r.Link_do_Drive or ""))
    return [(rep, f"{k[:2]}.{k[2:5]}.{k[5:8]}/{k[8:12]}-{k[12:]}", n, d) for rep, k, n, d in out]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_reconcile_matches_pandas(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in reconciliation.reconcile_funds(spark, data_dir).collect()]
    assert _norm(got) == _norm(reconcile_pandas(data_dir))
    counts = reconciliation.reconcile_counts(spark, data_dir).collect()[0]
    assert counts.both + counts.registry_only + counts.ledger_only == len(got)


def test_report_export_round_trip(spark, small_dir):
    written = _norm(tuple(r) for r in reconciliation.report_export(spark, small_dir).collect())
    again = _norm(tuple(r) for r in reconciliation.report_export(spark, small_dir).collect())
    want = _norm(tuple(r) for r in reconciliation.reconcile_funds(spark, small_dir).collect())
    assert written == want == again
    assert any(r[3] == "" for r in written)


def test_upsert_is_idempotent_and_split_free(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from fundlens.sinks.upsert import merge_rows
    sheet = spark.read.parquet(os.path.join(small_dir, "filing_sheet.parquet"))
    whole = merge_rows(spark, sheet, str(tmp_path / "a"))
    merge_rows(spark, sheet.filter(F.col("sheet_row") % 2 == 1), str(tmp_path / "b"))
    split = merge_rows(spark, sheet.filter(F.col("sheet_row") % 2 == 0), str(tmp_path / "b"))
    again = merge_rows(spark, sheet, str(tmp_path / "a"))
    rows = sorted(tuple(r) for r in whole.collect())
    assert rows == sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in again.collect())
    assert len({r[0] for r in rows}) == len(rows)
