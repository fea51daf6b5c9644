"""Find and mask personal data: patterns propose, check digits confirm, context decides.

A recogniser's pattern proposes spans. What can be checked is: Luhn's sum for card numbers, the
remainder by 97 for bank accounts, ranges for addresses, digit counts for phone numbers.
A confirmed span counts as it is. An unconfirmed one starts with a low score, which a word such
as "phone" or "card" close by can lift over the threshold.

The patterns use possessive repetition throughout: what they match is the same, but no text, a
million digits in a row included, makes them backtrack or recurse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.llm.columns import cut, let, running_maxima, running_sums, text_blocks

KINDS = ["email", "ip", "card", "phone", "iban"]
THRESHOLD = 0.6
CONFIRMED, PROPOSED, CONTEXT = 0.9, 0.3, 0.4
NEARBY = 40  # code points before a span, and half as many after it, that count as close by


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes Luhn's check."""
    def worth(d: Column, i: Column) -> Column:
        value = d.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)
    return F.aggregate(F.transform(F.reverse(F.split(number, "")), worth), F.lit(0), lambda acc, d: acc + d) % 10 == 0


def iban_checks(account: Column) -> Column:
    """Whether an account number leaves 1 by 97, its first four characters moved to the end and
    letters read as 10 to 35."""
    moved = lambda a: F.concat(F.substring(a, 5, 64), F.substring(a, 1, 4))
    def step(acc: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved(F.regexp_replace(account, " ", "")), ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Recogniser:
    """``worth_a_look`` is a cheap test of the whole text; ``confirmed`` and ``plausible`` judge
    one proposed span, the latter telling whether context may still lift it."""
    kind: str
    pattern: str
    worth_a_look: Callable[[Column], Column]
    confirmed: Callable[[Column], Column]
    plausible: Callable[[Column], Column]
    context: str


def _n_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda m: F.length(digits(m)).between(low, high)


_never = lambda m: F.lit(False)
_has_digit = lambda t: t.rlike("[0-9]")
_phone_words = r"(?i)\b(phone|tel|telefon\w*|mobile|call|fax|cell|whatsapp)\b"

RECOGNISERS = [
    Recogniser("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
               lambda t: F.contains(t, F.lit("@")), lambda m: F.lit(True), _never, "@"),
    Recogniser("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_digit,
               lambda m: F.forall(F.split(m, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                                  & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)), _never, "@"),
    Recogniser("card", r"[0-9](?:[\x20-]?[0-9])++", _has_digit,
               lambda m: F.when(_n_digits(14, 19)(m), luhn(digits(m))).otherwise(False),
               _n_digits(13, 19), r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"),
    Recogniser("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: F.contains(t, F.lit("+")),
               _n_digits(10, 15), _n_digits(8, 15), _phone_words),
    Recogniser("phone", r"(?<![0-9+]|[0-9][\x20.-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
               _has_digit, _never, _n_digits(9, 12), _phone_words),
    Recogniser("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
               _has_digit, iban_checks, lambda m: F.lit(True), r"(?i)\b(iban|account|konto|compte|cuenta)\b"),
]


def _judged(r: Recogniser, blocks: Column, found: Column, ends: Column) -> Column:
    """``confirmed`` and ``score`` of each found span. What is close by is read from the text itself
    (``blocks``), so that one word can speak for a whole list of numbers."""
    def judge(m: Column, i: Column) -> Column:
        end = F.get(ends, i)
        start = end - F.length(m)
        near = F.concat_ws("\n", cut(blocks, F.greatest(start - NEARBY, F.lit(0)), start), cut(blocks, end, end + NEARBY // 2))
        return let(r.confirmed(m), lambda sure: F.struct(
            sure.alias("confirmed"),
            F.when(sure, CONFIRMED).when(~r.plausible(m), 0.0)
            .otherwise(PROPOSED + F.when(near.rlike(r.context), CONTEXT).otherwise(0.0)).alias("score")))
    return F.transform(found, judge)


def _spans_of(r: Recogniser, text: Column, blocks: Column) -> Column:
    def located(pieces: Column, found: Column) -> Column:
        lengths = F.transform(found, lambda m, i: F.length(F.get(pieces, i)) + F.length(m))
        return let(let(lengths, running_sums), lambda ends: let(_judged(r, blocks, found, ends), lambda judged: F.transform(
            found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.lit(KINDS.index(r.kind)).alias("kind_rank"),
                F.get(ends, i).alias("end"), F.get(judged, i)["confirmed"].alias("confirmed"),
                F.get(judged, i)["score"].alias("score")))))
    none = F.array().cast("array<struct<start:bigint,kind_rank:int,end:bigint,confirmed:boolean,score:double>>")
    return F.when(r.worth_a_look(text), let(F.split(text, r.pattern, -1), lambda pieces: let(
        F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)), lambda found: located(pieces, found)))).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All spans that score at least ``THRESHOLD``, by start and kind: an array of ``start`` and
    ``end`` in code points (the end left out), ``kind_rank`` (a place in ``KINDS``),
    ``confirmed`` and ``score``. Null and empty texts have none. Spans of different kinds may
    overlap."""
    given = F.coalesce(text, F.lit(""))
    found = let(text_blocks(given), lambda blocks: F.concat(*[_spans_of(r, given, blocks) for r in RECOGNISERS]))
    return F.array_sort(F.filter(found, lambda s: s["score"] >= THRESHOLD))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.lit(KINDS), s["kind_rank"]), s["start"], s["end"])), ",")


def masked(text: Column) -> Column:
    """The text with every such span replaced by its kind in angle brackets, for example
    ``<EMAIL>``; a null text stays null. Spans that overlap are masked as one, named after the
    longest of those confirmed, or of all if none is."""
    def replaced(spans: Column, ends: Column, blocks: Column) -> Column:
        # ``heads``: the places of the spans that overlap none before them, and the number of spans.
        heads = F.concat(F.filter(F.sequence(F.lit(0), F.size(spans) - 1), lambda i: (i == 0) | (
            F.get(spans, i)["start"] >= F.get(ends, i - 1))), F.array(F.size(spans)))
        def name(first: Column, after: Column) -> Column:
            best = F.array_max(F.transform(F.slice(spans, first + 1, after - first), lambda s: F.struct(
                s["confirmed"], s["end"] - s["start"], s["kind_rank"].alias("kind_rank"))))
            return F.concat(F.lit("<"), F.upper(F.get(F.lit(KINDS), best["kind_rank"])), F.lit(">"))
        def part(heads: Column) -> Column:
            return F.transform(heads, lambda head, k: F.concat(
                cut(blocks, F.when(head == 0, 0).otherwise(F.get(ends, head - 1)),
                    F.coalesce(F.get(spans, head)["start"], F.length(text))),
                F.when(head < F.size(spans), name(head, F.get(heads, k + 1))).otherwise("")))
        return F.array_join(let(heads, part), "")
    return let(personal_spans(text), lambda spans: F.when(F.size(spans) == 0, text).otherwise(
        let(running_maxima(F.transform(spans, lambda s: s["end"])), lambda ends: let(
            text_blocks(text), lambda blocks: replaced(spans, ends, blocks)))))
