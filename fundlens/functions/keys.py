"""Tax id (CNPJ) keys.

A written id becomes a *digit key*: every non-digit removed, 1 to 14 digits left-padded with
zeros to 14; no digits or more than 14 give null. Its check digits are tested apart
(``has_valid_check_digits``), so ``123`` gives ``00000000000123`` and ``123.0`` gives ``00000000001230``. The *masked* form is
``NN.NNN.NNN/NNNN-NN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASKED_KEY_PATTERN = r"\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}"
"""A masked tax id as written in receipts."""


def _digits(raw: Column) -> Column:
    return F.regexp_replace(raw, r"[^0-9]", "")


def cnpj_num(raw: Column) -> Column:
    """Digit key of a written id, or null."""
    d = _digits(raw)
    return F.when(F.length(d).between(1, 14), F.lpad(d, 14, "0"))


def cnpj_num_strict(raw: Column) -> Column:
    """Digit key only when exactly 14 digits are written, else null."""
    d = _digits(raw)
    return F.when(F.length(d) == 14, d)


def mask_digits(num: Column) -> Column:
    """``NN.NNN.NNN/NNNN-NN`` from a 14-digit key; null stays null."""
    return F.when(
        F.length(num) == 14,
        F.concat(
            F.substring(num, 1, 2), F.lit("."),
            F.substring(num, 3, 3), F.lit("."),
            F.substring(num, 6, 3), F.lit("/"),
            F.substring(num, 9, 4), F.lit("-"),
            F.substring(num, 13, 2),
        ),
    )


def cnpj_masked(raw: Column) -> Column:
    """Masked key of a written id, or null."""
    return mask_digits(cnpj_num(raw))


CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
"""Weights of the 13 digits before the second check digit; the first one takes the last 12 of them."""


def _check_digit(num: Column, before: int) -> Column:
    """The check digit that must follow the first ``before`` digits."""
    total = sum(F.substring(num, i + 1, 1).cast("int") * weight for i, weight in enumerate(CHECK_WEIGHTS[-before:]))
    return F.when(total % 11 < 2, 0).otherwise(11 - total % 11)


def has_valid_check_digits(num: Column) -> Column:
    """Whether both check digits of a 14-digit key are right and it isn't all zeros; null for null."""
    digit = lambda i: F.substring(num, i, 1).cast("int")
    return (digit(13) == _check_digit(num, 12)) & (digit(14) == _check_digit(num, 13)) & (num != "0" * 14)


def without_decimal_ending(raw: Column) -> Column:
    """What an id was before a spreadsheet took it for a number and added ``.0``; null for others."""
    return F.when(F.rtrim(raw).endswith(".0"), F.regexp_replace(F.rtrim(raw), r"\.0$", ""))
