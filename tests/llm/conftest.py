"""Documents made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD = [None, "", " \n\t ", "a", "a b c d", "É ß 日本 🎉", "word " * 40, "same text here for all of you", "same text here for all of you"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(1, 6))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, ordinary ones, near copies, nulls in every column but the id, and one more
    column named like an operator's own."""
    texts = ODD + [prose(i, 30 + 10 * i) for i in range(20)]
    texts += [" ".join(prose(i, 30 + 10 * i).split()[:-3]) for i in range(10, 20)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long")
