"""Row filters over registries and ledgers.

Exclusion lists are tables of literals. A short list is compiled into one regular expression, so the
filter stays a single predicate on the big table. A long one is joined through short fragments of the
literals, each chosen to be rare, and only names that share a fragment are searched.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import fold
from fundlens.operators.joins import attach

AUDITED_TYPES = ("FI", "FAPI", "FIIM")
"""Fund types the audit covers."""

OPERATING_STATUS = "Em Funcionamento Normal"
"""Registry status of an operating fund."""

FUND_OF_FUNDS_MARKERS = ("fic", "cotas", "fc")
"""Name fragments marking a fund of funds, matched ignoring case."""

ACTIVE_STATUSES = ("EM FUNCIONAMENTO NORMAL", "EM FUNCIONAMENTO", "ATIVO", "ATIVA",
                   "EM ATIVIDADE", "A")
"""Folded ledger statuses that read as active."""

INACTIVE_CODES = ("I", "P")
"""First letters of folded ledger statuses marking an inactive or paralysed fund."""

SHORT_LIST = 1000
"""Lists with more literals than this are joined, not compiled."""

FRAGMENT = 8
"""Characters of a literal by which it is looked up; shorter literals are looked up whole."""


def fold_str(s: str) -> str:
    """Python twin of ``fold`` for parameters: NFKD, ASCII only, trimmed, upper case."""
    return unicodedata.normalize("NFKD", s or "").encode("ascii", "ignore").decode("ascii").strip().upper()


def java_quote(s: str) -> str:
    """A Java regex matching ``s`` literally."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _any_substring(literals: Iterable[str], flags: str = "") -> str | None:
    parts = [java_quote(x) for x in dict.fromkeys(literals) if x != ""]
    if not parts:
        return None
    return f"{flags}(?:{'|'.join(parts)})"


def contains_any(c: Column, literals: Sequence[str], ignore_case: bool = False) -> Column:
    """True when ``c`` contains one of ``literals``; false when none or ``c`` is null."""
    pattern = _any_substring(literals, "(?iu)" if ignore_case else "")
    if pattern is None:
        return F.lit(False)
    return F.coalesce(c.rlike(pattern), F.lit(False))


def _fragments(text: Column, length: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - length + 1), lambda i: F.substr(text, i, length)))


def mark_containing(df: DataFrame, text: Column, literals: DataFrame, out: str, ignore_case: bool = False,
                    short_list: int = SHORT_LIST) -> DataFrame:
    """Add ``out``: whether ``text`` contains one of the first column of ``literals``. Null contains nothing;
    null and empty literals are in nothing."""
    literals = literals.select(F.col(literals.columns[0]).alias("_literal")).filter("_literal != ''").distinct()
    listed = [r[0] for r in literals.limit(short_list + 1).collect()]
    if len(listed) <= short_list:
        return df.withColumn(out, contains_any(text, listed, ignore_case))
    if ignore_case:
        one_case = lambda c: F.lower(F.upper(c))
        text, literals = one_case(text), literals.select(one_case(F.col("_literal")).alias("_literal")).distinct()
    size = F.least(F.length("_literal"), F.lit(FRAGMENT))
    parts = literals.select("_literal", size.alias("_size"), F.explode(_fragments(F.col("_literal"), size)).alias("_part"))
    # The fragment that the fewest literals have: what many names share as well is left aside.
    common = parts.groupBy("_part").agg(F.count("*").alias("_times"))
    keys = parts.join(common, "_part").groupBy("_literal").agg(F.min(F.struct("_times", "_part", "_size")).alias("_key"))
    keys = keys.select("_literal", "_key._part")
    sizes = [r[0] for r in parts.select("_size").distinct().collect()]  # FRAGMENT of them at most
    texts = df.select(text.alias("_text")).filter("_text != ''").distinct()
    long_enough = [F.when(F.length("_text") >= n, _fragments(F.col("_text"), F.lit(n))) for n in sizes]
    found = (texts.withColumn("_part", F.explode(F.flatten(F.array_compact(F.array(*long_enough))))).join(keys, "_part")
             .filter(F.contains("_text", "_literal")).select("_text").distinct().withColumn(out, F.lit(True)))
    return (attach(df.withColumn("_text", text), found, ["_text"]).drop("_text")
            .withColumn(out, F.coalesce(out, F.lit(False))))


def registry_scope(registry: DataFrame, admin: str, excluded: DataFrame,
                   types: Sequence[str] = AUDITED_TYPES) -> DataFrame:
    """Funds of one administrator that operate normally, of the given types, and whose name
    holds no fund-of-funds marker nor a literal of ``excluded`` (ignoring case, not accents). All
    other comparisons are exact; a null name is kept; repeated funds stay."""
    operating = registry.filter(
        (F.col("Administrador") == F.lit(admin)) & (F.col("Situacao") == F.lit(OPERATING_STATUS)) & F.col("Tipo_Fundo").isin(*types)
        & ~contains_any(F.col("Denominacao_Social"), FUND_OF_FUNDS_MARKERS, ignore_case=True))
    marked = mark_containing(operating, F.col("Denominacao_Social"), excluded, "_excluded", ignore_case=True)
    return marked.filter(~F.col("_excluded")).drop("_excluded")


def active_only(ledger: DataFrame, status_col: str | None = "Situacao") -> DataFrame:
    """Rows whose folded status is one of the active statuses. No status column: no-op."""
    if status_col is None or status_col not in ledger.columns:
        return ledger
    return ledger.filter(is_active(F.col(status_col)))


def is_active(status: Column) -> Column:
    return fold(status).isin(*ACTIVE_STATUSES)


def is_inactive_code(status: Column, codes: Sequence[str] = INACTIVE_CODES) -> Column:
    """True when the first letter of the folded status is one of ``codes``; blank is never."""
    firsts = sorted({fold_str(c)[:1] for c in codes} - {""})
    return F.substring(fold(status), 1, 1).isin(*firsts)


def exclude_status(ledger: DataFrame, codes: Sequence[str] = INACTIVE_CODES,
                   status_col: str | None = "Situacao") -> DataFrame:
    """Drop rows whose folded status starts with one of ``codes``. Null status stays."""
    if status_col is None or status_col not in ledger.columns:
        return ledger
    return ledger.filter(~is_inactive_code(F.col(status_col), codes))


def mark_excluded(ledger: DataFrame, excluded: DataFrame, name_col: str, out: str) -> DataFrame:
    """Add ``out``: whether the folded name contains a folded literal of ``excluded``."""
    return mark_containing(ledger, fold(F.col(name_col)), excluded.select(fold(F.col(excluded.columns[0])).alias("literal")), out)


def exclude_names(ledger: DataFrame, excluded: DataFrame, name_col: str | None = "Nome_do_Fundo") -> DataFrame:
    """Drop rows whose folded name contains a folded literal. Null names stay."""
    if name_col is None or name_col not in ledger.columns:
        return ledger
    return mark_excluded(ledger, excluded, name_col, "_excluded").filter(~F.col("_excluded")).drop("_excluded")
