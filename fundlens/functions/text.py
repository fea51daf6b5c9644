"""Text folding for comparisons.

``fold`` is Unicode NFKD decomposition, removal of everything outside ASCII, trimming of outer
white space and upper-casing, with null read as ``''``. Spark has no NFKD function, so the
folding is compiled into native expressions from a table that ``unicodedata`` derives once per
process: characters whose decomposition leaves one ASCII character go through ``translate``,
those that leave several are looked up in a literal map, and whatever else is not ASCII is
deleted. Decomposition works character by character, so this equals folding the whole string.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())
"""Every character that Python's ``str.strip`` removes (derived from ``str.isspace``)."""


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """(single-source, single-target, multi-map) for every non-ASCII code point whose NFKD
    form keeps at least one ASCII character."""
    src, dst, multi = [], [], {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if not unicodedata.decomposition(ch):
            continue
        kept = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if not kept:
            continue
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        else:
            multi[ch] = kept
    return "".join(src), "".join(dst), multi


def py_strip(c: Column) -> Column:
    """Remove outer white space as Python's ``str.strip`` does (Unicode aware). Looking for so many
    characters is slow, so texts that begin and end with a visible ASCII character are left as they are."""
    visible = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@functools.lru_cache(maxsize=1)
def _multi_parts() -> tuple[str, str]:
    """(the one-to-many characters, SQL text of their literal map)."""
    _, _, multi = _fold_table()
    pairs = ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in multi.items())
    return "".join(multi), f"map({pairs})"


def _fold_ascii(c: Column) -> Column:
    src, dst, _ = _fold_table()
    several, map_sql = _multi_parts()
    s = F.coalesce(c.cast("string"), F.lit(""))
    multi_map = F.expr(map_sql)
    expanded = F.array_join(
        F.transform(
            F.regexp_extract_all(s, F.lit(r"(?s)(.)"), 1),
            lambda ch: F.coalesce(F.element_at(multi_map, ch), ch),
        ),
        "",
    )
    # Deleting characters looks each one up in a table; a regular expression would try them all in turn.
    plain = F.when(F.translate(s, several, "") != s, expanded).otherwise(s)
    plain = F.regexp_replace(F.translate(plain, src, dst), r"[^\x{00}-\x{7F}]", "")
    # A text with as many bytes as characters is ASCII already.
    return F.when(F.octet_length(s) == F.char_length(s), s).otherwise(plain)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once and bound to ``v`` (a one-element
    ``transform``), so a large expression is not copied into every place it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold(c: Column) -> Column:
    """NFKD, ASCII only, trimmed, upper case; null gives ``''``. Idempotent."""
    return F.upper(fold_keep_case(c))


def fold_keep_case(c: Column) -> Column:
    """NFKD, ASCII only, trimmed; case kept."""
    return F.btrim(_fold_ascii(c), F.lit("".join(ch for ch in WHITESPACE if ch.isascii())))


def strip_accents_str(s: str) -> str:
    """Plain-Python NFKD/ASCII folding of a header name, keeping case and trimming."""
    return unicodedata.normalize("NFKD", str(s)).encode("ascii", "ignore").decode("ascii").strip()


def slug(s: str) -> str:
    """Header slug: accents stripped, lower case, runs of other characters one ``_``, outer
    ``_`` removed. ``'Situação do Fundo'`` gives ``situacao_do_fundo``."""
    return "_".join(re.findall("[a-z0-9]+", strip_accents_str(s).lower()))
