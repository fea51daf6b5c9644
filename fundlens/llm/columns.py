"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
"""The separators between words: the six ASCII white-space characters, and no others."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with so many leading underscores that no column of ``df`` can have them."""
    return ["_" * max(map(len, df.columns), default=1) + name for name in names]


def words(text: Column) -> Column:
    """The words of a text: maximal runs of anything but ASCII white space; none for null."""
    return F.coalesce(F.array_remove(F.split(text, SPACES), ""), F.array().cast("array<string>"))


def running_sums(numbers: Column) -> Column:
    """The running sums of an array of whole numbers, each including its own element. Whole
    blocks are summed first, so the cost of a long array stays far from its square."""
    block = 8
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    def sums(blocks: Column) -> Column:
        at = lambda i: F.shiftright(i, block)
        return F.transform(numbers, lambda x, i: total(F.slice(blocks, F.lit(1), at(i))) + total(
            F.slice(numbers, F.shiftleft(at(i), block) + 1, i.bitwiseAND(F.lit((1 << block) - 1)) + 1)))
    return let(F.transform(F.sequence(F.lit(0), F.shiftright(F.size(numbers), block)),
                           lambda b: total(F.slice(numbers, F.shiftleft(b, block) + 1, F.lit(1 << block)))), sums)


def running_maxima(numbers: Column) -> Column:
    """The greatest number so far at each place of an array, by blocks like ``running_sums``."""
    block = 8
    def maxima(blocks: Column) -> Column:
        at = lambda i: F.shiftright(i, block)
        return F.transform(numbers, lambda x, i: F.greatest(F.array_max(F.slice(blocks, F.lit(1), at(i))), F.array_max(
            F.slice(numbers, F.shiftleft(at(i), block) + 1, i.bitwiseAND(F.lit((1 << block) - 1)) + 1))))
    return let(F.transform(F.sequence(F.lit(0), F.shiftright(F.size(numbers), block)),
                           lambda b: F.array_max(F.slice(numbers, F.shiftleft(b, block) + 1, F.lit(1 << block)))), maxima)


CUT = 12


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``2 ** CUT`` code points, for ``cut``."""
    return F.transform(F.sequence(F.lit(0), F.shiftright(F.length(text), CUT)),
                       lambda b: F.substr(text, F.shiftleft(b, CUT) + 1, F.lit(1 << CUT)))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` (left out) of a text given as ``text_blocks``. Finding
    a place in a long text means reading all before it; here that is one block at most."""
    def part(b: Column) -> Column:
        first = F.greatest(start - F.shiftleft(b, CUT), F.lit(0))
        return F.substr(F.get(blocks, b), (first + 1).cast("int"), (F.least(end - F.shiftleft(b, CUT), F.lit(1 << CUT)) - first).cast("int"))
    return F.array_join(F.transform(F.sequence(F.shiftright(start, CUT).cast("int"), F.shiftright(end, CUT).cast("int")), part), "")


def first_rows(ordered: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a sorted table, chosen on the executors. Collecting a plain ``limit``
    would send ``n`` rows of every partition to the driver."""
    return ordered.limit(n).coalesce(1)


def sample_texts(docs: DataFrame, n: int, chars: int) -> list[Row]:
    """Up to ``n`` rows of ``docs`` (``doc_id, text``) with texts of at most ``chars`` characters: those
    first in order of a hash of their id. The lowest hashes, about ``2 * n`` of them, are enough to
    find these, so no more are sorted, however large the table."""
    key = F.xxhash64("doc_id")
    highest = min(2**63 - 1, 2**65 * n // max(1, docs.count()) - 2**63)
    lowest = docs.select("doc_id", "text").filter((key <= highest) & (F.length("text") <= chars))
    return first_rows(lowest.orderBy(key, "doc_id", "text"), n).collect()
