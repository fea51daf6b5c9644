"""Quality rules: counts that speak for themselves, and the divergence of a document's make-up
from its language's.

Two histograms describe a document: how its characters fall into classes (small and capital
letters, digits, marks, symbols ...) and how its words fall on the language's common words.
Both are compared with those of the document's own language and of the ``SENT`` largest ones by
Jensen-Shannon distance (0 to 1); the nearest counts, so a wrong language label does no harm. A short document
strays by chance, so the allowed distance grows as the text gets shorter, and below
``LEAST_WORDS`` only the plain counts decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.llm.columns import unused_names
from fundlens.session import checkpointed, map_batches

LEAST_WORDS = 50
MOST_REPEATED = 0.5
CLASS_LIMIT, CLASS_SLACK = 0.2, 0.8
WORD_LIMIT, WORD_SLACK = 0.2, 1.6
"""A document of n words may be ``limit + slack / sqrt(n)`` away from the nearest language."""
COMMON = 0.002  # share of a language's words from which a word is common: at most 500 of them
LANGUAGE, LANGUAGE_SHARE = 5000, 0.005
"""A language has a reference from so many words, when a common word is expected ten times; in a small
collection, from this share of all words."""
SENT = 200
"""The references of so many languages go to every task; the others are joined to their documents."""
BROADCAST_LANGUAGES = 100_000
FLUSH = 300_000

SYMBOLS = b"#*$%&|<>"
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:?'\"()-",
           bytes(range(0xC0, 0x100))]  # the last: first bytes of all characters beyond ASCII
OTHER, FOLLOWING = len(CLASSES), len(CLASSES) + 1  # other ASCII; later bytes of a character
CLASS_OF = np.full(256, OTHER, np.int64)
CLASS_OF[0x80:0xC0] = FOLLOWING
for _k, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _k


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(data, np.uint8)], minlength=FOLLOWING + 1)[:FOLLOWING]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= twice
    return int(inside.sum())


def plain_counts(text: str, data: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, repeated words."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, 0 to 1."""
    middle = (p + q) / 2
    part = lambda x: np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0]))
    return float(np.sqrt(max(0.0, (part(p) + part(q)) / 2)))


@dataclass(frozen=True)
class Reference:
    """A language's share of each character class, its common words, and their shares followed
    by that of all other words."""
    classes: np.ndarray
    common: dict[bytes, int]
    words: np.ndarray


def reference(total: int, counted: list[dict]) -> Reference:
    """From a language's number of words and the counts (``key, n``) of its classes and common words."""
    own = {bytes(r["key"]): r["n"] for r in counted}
    classes = np.array([own.get(b" %d" % k, 0) for k in range(FOLLOWING)], float)
    common = sorted(k for k in own if not k.startswith(b" "))
    shares = np.array([own[w] / total for w in common])
    return Reference(classes / max(classes.sum(), 1), {w: i for i, w in enumerate(common)},
                     np.append(shares, max(0.0, 1 - shares.sum())))


def language_references(docs: DataFrame) -> tuple[dict[str, Reference], DataFrame | None]:
    """References from every text of every document: those of the ``SENT`` languages with the most
    words by ``lang``, and what those of all others are made from as a table ``lang, total, counted``,
    if there are any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            langs, keys = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(keys, pa.binary()),
                                               pa.array(held.values(), pa.int64())], ["lang", "key", "n"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode("utf-8", "replace")
                words = data.lower().split()
                held.update(zip([lang] * len(words), words))
                held[lang, b" words"] += len(words)
                for k, n in enumerate(class_counts(data)):  # keys with a blank can't be words
                    held[lang, b" %d" % k] += int(n)
                if len(held) >= FLUSH:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    texts = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = (map_batches(texts, run, "lang string, key binary, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")))
    counts = checkpointed(counts.filter("n > 1 or substr(key, 1, 1) = X'20'"))
    every = counts.filter(F.col("key") == F.lit(b" words")).select("lang", F.col("n").alias("total"))
    words = every.agg(F.sum("total")).first()[0] or 0
    totals = checkpointed(every.filter(F.col("total") >= min(LANGUAGE, LANGUAGE_SHARE * words)))
    n_languages = totals.count()
    made = checkpointed(
        counts.join(F.broadcast(totals) if n_languages <= BROADCAST_LANGUAGES else totals, "lang")
        .filter((F.col("n") >= COMMON * F.col("total")) | F.expr("substr(key, 1, 1) = X'20'"))
        .groupBy("lang", "total").agg(F.collect_list(F.struct("key", "n")).alias("counted")))
    largest = [r["lang"] for r in totals.orderBy(F.col("total").desc(), "lang").limit(SENT).collect()]
    sent = made.filter(F.col("lang").isin(largest)).collect()
    return ({r["lang"]: reference(r["total"], r["counted"]) for r in sent},
            made.filter(~F.col("lang").isin(largest)) if n_languages > SENT else None)


def divergence(data: bytes, words: list[bytes], references: dict[str, Reference]) -> tuple[float, float]:
    """The distances to the nearest language by character classes and by common words."""
    classes = class_counts(data)
    classes = classes / classes.sum()
    lowered = [w.lower() for w in words]
    by_words = []
    for r in references.values():
        hits = np.bincount([r.common.get(w, len(r.common)) for w in lowered], minlength=len(r.words))
        by_words.append(distance(hits / len(words), r.words))
    return min(distance(classes, r.classes) for r in references.values()), min(by_words)


MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge_documents(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The given columns of ``docs`` (all by default) and the ``MEASURES``, one row per row.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or over half of them in repeated windows.
    ``kept``: not failed, and near enough to some language. The distances are null where they
    aren't taken: failed documents, and documents in a language with too few words for a reference,
    which divergence must not reject. A null text has no words. Columns of ``docs`` named like a
    measure are replaced.
    """
    references, others = language_references(docs)
    measured = [m.split()[0] for m in MEASURES.split(", ")]
    names = [c for c in columns or docs.columns if c not in measured]
    added = unused_names(docs, "lang", "text", "total", "counted", "other")
    lang_of, text_of, total_of, counted_of, other = added

    def verdict(lang: str | None, text: str, own: dict[str, Reference]) -> tuple:
        data = text.encode("utf-8", "replace")
        words = data.split()
        counts = plain_counts(text, data, words)
        n, repeated = counts[0], counts[-1]
        if n < LEAST_WORDS or repeated > MOST_REPEATED * n:
            return *counts, True, False, None, None
        if not references or (lang is not None and lang not in references and lang not in own):
            return *counts, False, True, None, None
        by_class, by_words = divergence(data, words, references | own)
        near = by_class <= CLASS_LIMIT + CLASS_SLACK / n ** 0.5 and by_words <= WORD_LIMIT + WORD_SLACK / n ** 0.5
        return *counts, False, near, by_class, by_words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[str, Reference] = {}  # that of the last joined language: rows come sorted by it
        for batch in batches:
            found = []
            for lang, text, total, counted in zip(*[batch.column(c) for c in added[:4]]):
                lang = lang.as_py()
                if lang not in own:
                    own = {lang: reference(total.as_py(), counted.as_py())} if total.is_valid else {}
                found.append(verdict(lang, text.as_py() or "", own))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(v, t) for v, t in zip(zip(*found), types)] if found
                else [batch.column(c) for c in names] + [pa.array([], t) for t in types], [*names, *measured])

    schema = StructType([*docs.select(*names).schema, *StructType.fromDDL(MEASURES)])
    texts = docs.select(*names, F.col("lang").alias(lang_of), F.col("text").alias(text_of))
    none = [F.lit(None).cast("bigint").alias(total_of), F.lit(None).cast("array<struct<key:binary,n:bigint>>").alias(counted_of)]
    if others is None:
        return map_batches(texts.select("*", *none), run, schema)
    known = F.col(lang_of).isNull() | F.col(lang_of).isin(list(references))
    joined = texts.filter(~known).join(others.toDF(other, total_of, counted_of), F.col(lang_of) == F.col(other), "left").drop(other)
    return map_batches(texts.filter(known).select("*", *none), run, schema).unionByName(
        map_batches(joined.sortWithinPartitions(lang_of), run, schema))
