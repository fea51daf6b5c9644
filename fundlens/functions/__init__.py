"""Column expressions: every function takes and returns a ``Column`` and stays JVM-side."""

from fundlens.functions.keys import cnpj_masked, cnpj_num, cnpj_num_strict, mask_digits
from fundlens.functions.text import fold, py_strip, slug
from fundlens.functions.periods import (
    coerce_period,
    filename_period,
    find_period_document,
    find_period_filing,
    find_period_loose,
    first_of_month,
    month_checked,
    month_period,
    set_day,
)

__all__ = [
    "cnpj_masked",
    "cnpj_num",
    "cnpj_num_strict",
    "mask_digits",
    "fold",
    "py_strip",
    "slug",
    "coerce_period",
    "filename_period",
    "find_period_document",
    "find_period_filing",
    "find_period_loose",
    "first_of_month",
    "month_checked",
    "month_period",
    "set_day",
]
