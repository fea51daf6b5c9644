"""Joining a small or large table of details to rows whose keys are spread unevenly.

In a plain shuffled join all rows of one key land in one task, and so do all rows without a key. Here
rows without a key, which match nothing, are dealt out evenly, and a key with very many rows is split
into parts, its details being repeated for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import shuffle_parallelism

PART_ROWS = 1_000_000
"""Rows of one key that may go to one task. Keys with more are at most one in so many rows, so a list
of them is small enough for every task."""


def attach(rows: DataFrame, details: DataFrame, keys: Sequence[str], part_rows: int = PART_ROWS) -> DataFrame:
    """``rows.join(details, keys, "left")``, split as described. A row with a null in any key matches
    nothing. The columns of ``rows`` must tell its rows apart well enough to deal out those of a key."""
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    large = (rows.filter(known).groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > part_rows)
             .select(*keys, F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    anywhere = F.pmod(F.xxhash64(*rows.columns), F.when(known, parts).otherwise(shuffle_parallelism(rows.sparkSession) * 16))
    # Negative parts hold no details, and without a key there is nothing to match anyway.
    dealt = (rows.join(F.broadcast(large), list(keys), "left")
             .withColumn("_part", F.when(known, anywhere).otherwise(-1 - anywhere)).drop("_parts"))
    repeated = (details.filter(known).join(F.broadcast(large), list(keys), "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - F.lit(1).cast("bigint")))).drop("_parts"))
    filled = dealt.withColumns({f"_k{i}": F.coalesce(F.col(key).cast("string"), F.lit("")) for i, key in enumerate(keys)})
    on = [f"_k{i}" for i in range(len(keys))]
    named = repeated.withColumns({k: F.col(key).cast("string") for k, key in zip(on, keys)}).drop(*keys)
    added = [c for c in details.columns if c not in keys]
    return filled.join(named, [*on, "_part"], "left").select(*rows.columns, *added)
