"""A current-status table keyed by tax id, merged from batches of filing-sheet rows.

The table is dealt into partitions by a hash of the key. A merge reads and rewrites only the partitions
that its rows fall into; per key the row with the largest ``sheet_row`` stays. Each partition has two
places, and the one not in use is written, so readers and a merge that fails find the former state
whole. A log (``sinks.published``) says which places are current.

Rows whose tax id cannot be read have a partition of their own, the quarantine, where equal rows count
once. Merging rows again, or in batches of any split, therefore gives the same table and quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_num
from fundlens.operators.dedup import last_per_key
from fundlens.sinks.published import announce, newest

PARTITIONS = 64
"""Partitions of a new table; a table keeps the number that it began with."""


def _read(spark: SparkSession, root: str, places: str, parts: list[int]) -> DataFrame | None:
    """The given partitions; ``places`` has a character for each, ``-`` where nothing was written yet."""
    paths = [f"{root}/table/place={places[p]}/part={p}" for p in parts if places[p] != "-"]
    return spark.read.option("basePath", f"{root}/table").parquet(*paths).drop("place", "part") if paths else None


def merge_rows(spark: SparkSession, rows: DataFrame, root: str, key_col: str = "CNPJ",
               order_col: str = "sheet_row", partitions: int = PARTITIONS) -> DataFrame:
    """Merge ``rows`` into the table at ``root`` and return the new current table:
    ``cnpj_num`` and the rows' own columns."""
    number, places = newest(spark, root)
    places = places or "-" * (partitions + 1)
    quarantine = len(places) - 1
    part = F.coalesce(F.pmod(F.xxhash64("cnpj_num"), F.when(F.col("cnpj_num").isNotNull(), quarantine)), F.lit(quarantine)).cast("int")
    fresh = rows.withColumn("cnpj_num", cnpj_num(F.col(key_col))).select("cnpj_num", *rows.columns)
    touched = sorted(r[0] for r in fresh.select(part).distinct().collect())
    before = _read(spark, root, places, touched)
    merged = fresh if before is None else before.select(*fresh.columns).unionByName(fresh)
    keyless = merged.filter("cnpj_num is null").distinct()
    other = {"0": "1", "1": "0", "-": "0"}
    following = "".join(other[place] if p in touched else place for p, place in enumerate(places))
    place = F.substring(F.lit(following), F.col("part") + 1, F.lit(1))
    if touched:
        (last_per_key(merged, "cnpj_num", order_col).select(*fresh.columns).unionByName(keyless)
         .withColumn("part", part).withColumn("place", place).repartition("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", "part").parquet(f"{root}/table"))
        announce(spark, root, number + 1, following)
    table = _read(spark, root, following, list(range(quarantine)))
    return fresh.filter("false") if table is None else table.select(*fresh.columns)


def quarantined(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows without a readable tax id merged so far, None if there are none."""
    _, places = newest(spark, root)
    return _read(spark, root, places, [len(places) - 1]) if places else None
