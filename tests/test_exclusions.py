"""Exclusion lists of any length, and reading the cells of some documents only."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fundlens.operators.filters import mark_containing
from fundlens.sources.cells import cells_of, write_by_document


@pytest.mark.parametrize("ignore_case", [False, True])
def test_long_lists_mark_the_same_names_as_short_ones(spark, ignore_case):
    rng = random.Random(3)
    words = ["".join(rng.choice("ABCDEÇÃO") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    names = [" ".join(["FUNDO DE INVESTIMENTO", *rng.choices(words, k=3)]) for _ in range(300)] + [None, "", "A", "FUNDO"]
    literals = [None, "", "fundo x", "Q", *(" ".join(rng.choices(words, k=2)) for _ in range(80)), *(f"FUNDO DE INVESTIMENTO {w}" for w in words[:5])]
    df = spark.createDataFrame([(i, n if i % 3 else n and n.lower()) for i, n in enumerate(names)], "id long, name string")
    listed = spark.createDataFrame([(x,) for x in literals], "literal string")
    short, long = ({r.id: r.hit for r in mark_containing(df, F.col("name"), listed, "hit", ignore_case, n).collect()} for n in (1000, 5))
    assert short == long and len(short) == len(names) and 0 < sum(short.values()) < len(names)


def test_a_hundred_thousand_literals(spark):
    names = spark.range(2000).select(F.concat(F.lit("FUNDO "), F.hex(F.xxhash64("id")), F.lit(" LTDA")).alias("name"), "id")
    literals = spark.range(1000, 101000).select(F.hex(F.xxhash64("id")).alias("literal"))
    assert {r.id for r in mark_containing(names, F.col("name"), literals, "hit").filter("hit").collect()} == set(range(1000, 2000))


@pytest.mark.parametrize("step", [1, 400])
def test_cells_of_some_documents(spark, tmp_path, step):
    cells = spark.range(6000).select((F.col("id") % 2000).alias("doc_id"), F.lit(0).alias("sheet"), F.col("id").cast("int").alias("row"), F.lit(0).alias("col"))
    write_by_document(cells, str(tmp_path / "cells"))
    stored = spark.read.parquet(str(tmp_path / "cells"))
    wanted = cells_of(stored, spark.range(0, 1600, step).select(F.col("id").alias("doc_id")))
    assert wanted.count() == 3 * len(range(0, 1600, step))
    plan = wanted._jdf.queryExecution().toString()
    assert "PushedFilters: [" in plan and ("In(doc_id" in plan or "GreaterThanOrEqual(doc_id" in plan)
