"""Reading filing periods (competência) from free text and rewriting period columns.

Finders search anywhere in a text; each of their rules looks at its first match only, and a
month outside 1-12 (or an unknown month word) passes to the next rule. Standardizers read the
whole trimmed value. ``D``/``M`` below are one or two digits, ``DD``/``MM`` exactly two.

Profiles:

- ``find_period_filing``: ``20YY-MM`` then ``MM-20YY`` (``-`` or ``/``) -> ``YYYY-MM``.
- ``find_period_document``: folded and word-bounded ``M-YYYY``, ``YYYY-M``, month name and
  ``YYYY`` -> ``YYYY-MM``.
- ``find_period_loose``: folded with ``.``, ``-``, ``\\`` read as ``/``: ``DD/MM/YYYY``,
  ``M/YYYY``, a month word (or its first three letters) and ``YY`` or ``YYYY``, ``20YY/M`` ->
  ``MM/YYYY``.
- ``month_period``: whole ``DD/MM/20YY`` or ``MM/20YY`` (month unchecked), ``20YY-M`` ->
  ``MM/YYYY``.
- ``month_checked``: whole ``D/M/20YY``, ``M/20YY``, ``20YY-M`` -> ``MM/YYYY``.
- ``coerce_period``: ``DD/MM/20YY`` kept, else ``01/`` + month form, else the value.
- ``first_of_month``: whole ``20YY-M``, ``M/20YY``, ``D/M/20YY`` -> ``01/MM/YYYY``, else null.
- ``set_day``: ``DD/`` + month form, else the value.

The last three pass null, ``''`` and the sentinel (any case) through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.text import fold, let, py_strip

MONTHS_PT = {
    # Portuguese month names and abbreviations (folded, upper case) and their month numbers.
    "JAN": 1, "JANEIRO": 1,
    "FEV": 2, "FEVEREIRO": 2,
    "MAR": 3, "MARCO": 3,
    "ABR": 4, "ABRIL": 4,
    "MAI": 5, "MAIO": 5,
    "JUN": 6, "JUNHO": 6,
    "JUL": 7, "JULHO": 7,
    "AGO": 8, "AGOSTO": 8,
    "SET": 9, "SETEMBRO": 9, "SETEM": 9, "SETEMB": 9,
    "OUT": 10, "OUTUBRO": 10,
    "NOV": 11, "NOVEMBRO": 11,
    "DEZ": 12, "DEZEMBRO": 12,
}

SENTINEL_UPPER = "NÃO POSSUI"


def _months_map() -> Column:
    return F.expr("map(" + ", ".join(f"'{k}', {v}" for k, v in MONTHS_PT.items()) + ")")


def _int(s: Column) -> Column:
    return s.try_cast("int")


def _mm(month: Column) -> Column:
    return F.lpad(month.cast("string"), 2, "0")


def _valid_month(m: Column) -> Column:
    return m.between(1, 12)


def _rule(s: Column, pattern: str, build) -> Column:
    """Value of ``build(group)`` for the first match of ``pattern`` in ``s``; null when there
    is no match or ``build`` gives null."""
    def group(i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    return F.when(s.rlike(pattern), build(group))


# ---------------------------------------------------------------- finders


def find_period_filing(text: Column) -> Column:
    s = py_strip(text)
    r1 = _rule(s, r"(20\d{2})[/\-](\d{2})",
               lambda g: F.when(_valid_month(_int(g(2))), F.concat(g(1), F.lit("-"), g(2))))
    r2 = _rule(s, r"(\d{2})[/\-](20\d{2})",
               lambda g: F.when(_valid_month(_int(g(1))), F.concat(g(2), F.lit("-"), g(1))))
    return F.coalesce(r1, r2)


def _yyyy_mm(year: Column, month: Column) -> Column:
    return F.concat(F.lpad(_int(year).cast("string"), 4, "0"), F.lit("-"), _mm(month))


def find_period_document(text: Column) -> Column:
    return let(fold(text), _document_rules)


def _document_rules(t: Column) -> Column:
    r1 = _rule(t, r"\b(\d{1,2})[/\-](\d{4})\b",
               lambda g: F.when(_valid_month(_int(g(1))), _yyyy_mm(g(2), _int(g(1)))))
    r2 = _rule(t, r"\b(\d{4})[/\-](\d{1,2})\b",
               lambda g: F.when(_valid_month(_int(g(2))), _yyyy_mm(g(1), _int(g(2)))))
    r3 = _rule(t, r"(?i)\b([A-Z]+)[\s/.\-]*(\d{4})\b",
               lambda g: F.when(F.try_element_at(_months_map(), g(1)).isNotNull(),
                                _yyyy_mm(g(2), F.try_element_at(_months_map(), g(1)))))
    return F.coalesce(r1, r2, r3)


def _mm_yyyy_int(month: Column, year: Column) -> Column:
    return F.concat(_mm(month), F.lit("/"), _int(year).cast("string"))


def find_period_loose(text: Column) -> Column:
    t = F.translate(fold(text), ".-\\", "///")
    found = let(py_strip(F.regexp_replace(t, "  ", " ")), _loose_rules)
    # Most periods are written as they are to read: one look tells, where the rules need many.
    return (F.when(text.rlike(r"^(0[1-9]|1[0-2])/[1-9][0-9]{3}\z"), text)
            .when(text.rlike(r"^20[0-9]{2}-(0[1-9]|1[0-2])\z"), F.concat(F.substring(text, 6, 2), F.lit("/"), F.substring(text, 1, 4)))
            .otherwise(found))


def _loose_rules(t: Column) -> Column:
    months = _months_map()
    r1 = _rule(t, r"(\d{2})/(\d{2})/(\d{4})",
               lambda g: F.when(_valid_month(_int(g(2))), _mm_yyyy_int(_int(g(2)), g(3))))
    r2 = _rule(t, r"\b(\d{1,2})/(\d{4})\b",
               lambda g: F.when(_valid_month(_int(g(1))), _mm_yyyy_int(_int(g(1)), g(2))))

    def word_rule(g):
        word = g(1)
        month = F.coalesce(F.try_element_at(months, word),
                           F.try_element_at(months, F.substring(word, 1, 3)))
        year = F.when(F.length(g(2)) == 2, _int(g(2)) + 2000).otherwise(_int(g(2)))
        return F.when(month.isNotNull(), _mm_yyyy_int(month, year))

    r3 = _rule(t, r"(?i)\b([A-Z]{3,10})[^\dA-Z]*(\d{2}|\d{4})\b", word_rule)
    r4 = _rule(t, r"\b(20\d{2})[/\-](\d{1,2})\b",
               lambda g: F.when(_valid_month(_int(g(2))), _mm_yyyy_int(_int(g(2)), g(1))))
    return F.coalesce(r1, r2, r3, r4)


def filename_period(text: Column) -> Column:
    """``MM/YYYY`` from the last six digits of the first run of six or more digits, not
    validated: ``BAL_082025.xml`` gives ``08/2025``, ``BAL_20250831.xml`` gives ``25/0831``."""
    run = F.regexp_extract(text, r"(\d{6,})", 1)
    six = F.substring(run, -6, 6)
    return F.when(F.length(run) >= 6,
                  F.concat(F.substring(six, 1, 2), F.lit("/"), F.substring(six, 3, 4)))


# ---------------------------------------------------------------- standardizers


def _full(t: Column, pattern: str, build) -> Column:
    return _rule(t, f"^(?:{pattern})$", build)


def month_period(value: Column) -> Column:
    t = py_strip(value)
    r1 = _full(t, r"(\d{2})/(\d{2})/(20\d{2})", lambda g: F.concat(g(2), F.lit("/"), g(3)))
    r2 = _full(t, r"(\d{2})/(20\d{2})", lambda g: F.concat(g(1), F.lit("/"), g(2)))
    r3 = _full(t, r"(20\d{2})-(\d{1,2})",
               lambda g: F.when(_valid_month(_int(g(2))), F.concat(_mm(_int(g(2))), F.lit("/"), g(1))))
    return F.coalesce(r1, r2, r3)


def month_checked(value: Column) -> Column:
    t = py_strip(value)
    r1 = _full(t, r"(\d{1,2})/(\d{1,2})/(20\d{2})",
               lambda g: F.when(_valid_month(_int(g(2))), F.concat(_mm(_int(g(2))), F.lit("/"), g(3))))
    r2 = _full(t, r"(\d{1,2})/(20\d{2})",
               lambda g: F.when(_valid_month(_int(g(1))), F.concat(_mm(_int(g(1))), F.lit("/"), g(2))))
    r3 = _full(t, r"(20\d{2})-(\d{1,2})",
               lambda g: F.when(_valid_month(_int(g(2))), F.concat(_mm(_int(g(2))), F.lit("/"), g(1))))
    return F.coalesce(r1, r2, r3)


def is_sentinel(value: Column) -> Column:
    """True when the trimmed value reads as the sentinel, ignoring case."""
    return F.upper(py_strip(value)) == F.lit(SENTINEL_UPPER)


def _pass_through(value: Column, rewritten: Column) -> Column:
    t = py_strip(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when((t == "") | (F.upper(t) == F.lit(SENTINEL_UPPER)), t)
            .otherwise(rewritten))


def coerce_period(value: Column) -> Column:
    t = py_strip(value)
    rewritten = F.coalesce(
        F.when(t.rlike(r"^\d{2}/\d{2}/20\d{2}$"), t),
        F.concat(F.lit("01/"), month_period(t)),
        t,
    )
    return _pass_through(value, rewritten)


def first_of_month(value: Column) -> Column:
    t = py_strip(value)
    r1 = _full(t, r"(20\d{2})-(\d{1,2})",
               lambda g: F.when(_valid_month(_int(g(2))),
                                F.concat(F.lit("01/"), _mm(_int(g(2))), F.lit("/"), g(1))))
    r2 = _full(t, r"(\d{1,2})/(20\d{2})",
               lambda g: F.when(_valid_month(_int(g(1))),
                                F.concat(F.lit("01/"), _mm(_int(g(1))), F.lit("/"), g(2))))
    r3 = _full(t, r"(\d{1,2})/(\d{1,2})/(20\d{2})",
               lambda g: F.when(_valid_month(_int(g(2))),
                                F.concat(F.lit("01/"), _mm(_int(g(2))), F.lit("/"), g(3))))
    return _pass_through(value, F.coalesce(r1, r2, r3))


def set_day(value: Column, day: int) -> Column:
    t = py_strip(value)
    rewritten = F.coalesce(F.concat(F.lit(f"{int(day):02d}/"), month_period(t)), t)
    return _pass_through(value, rewritten)
