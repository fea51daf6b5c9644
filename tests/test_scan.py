"""Chunked scans give exactly the single-window result, whatever the chunk size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.operators.scan import fill_nearest, number_rows, prefix_sum


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for doc in range(4):
        n = rng.choice([1, 5, 40, 97])
        for pos in range(1, n + 1):
            v = rng.choice([None, None, None, "a", "b", "c"])
            data.append((doc, pos, v, rng.randint(0, 3)))
    return spark.createDataFrame(data, "doc long, pos long, v string, x long")


@pytest.mark.parametrize("chunk", [1, 3, 16, 1 << 16])
@pytest.mark.parametrize("direction", ["before", "after"])
@pytest.mark.parametrize("include_current", [True, False])
def test_fill_nearest_matches_window(spark, rows, chunk, direction, include_current):
    got = fill_nearest(rows, ["doc"], "pos", {"f": F.col("v")}, direction=direction,
                       include_current=include_current, chunk_size=chunk)
    order = F.col("pos").asc() if direction == "before" else F.col("pos").desc()
    w = Window.partitionBy("doc").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                              0 if include_current else -1)
    want = rows.withColumn("f", F.last("v", ignorenulls=True).over(w))
    key = ["doc", "pos"]
    assert sorted(got.select(*key, "f").collect()) == sorted(want.select(*key, "f").collect())


@pytest.mark.parametrize("bucket", [1, 4, 1000])
def test_prefix_sum_and_numbering(spark, rows, bucket):
    b = [F.floor(F.col("pos") / bucket)]
    got = prefix_sum(rows, ["doc"], b, ["pos"], F.col("x"), "s", inclusive=False)
    w = Window.partitionBy("doc").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("s", F.coalesce(F.sum("x").over(w), F.lit(0)))
    assert sorted(got.select("doc", "pos", "s").collect()) == sorted(want.select("doc", "pos", "s").collect())
    numbered = number_rows(rows.drop("pos").withColumn("k", F.rand(3)), ["doc"],
                           [F.floor(F.col("k") * 10)], ["k"], "n")
    ranks = numbered.withColumn("r", F.row_number().over(Window.partitionBy("doc").orderBy("k")))
    assert ranks.filter(F.col("n") != F.col("r")).count() == 0
