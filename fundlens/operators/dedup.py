"""One row per key.

Selections are aggregates of a struct whose leading fields are the ordering, not windows over
the key: Spark then combines partially on the map side, so a key holding a third of all rows
costs one row per map task in the shuffle instead of one task holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_masked, cnpj_num


def with_keys(df: DataFrame, raw_col: str, num: str = "cnpj_num", masked: str | None = None) -> DataFrame:
    """Add the digit key (and optionally the masked key) of a written tax id column."""
    out = df.withColumn(num, cnpj_num(F.col(raw_col)))
    if masked:
        out = out.withColumn(masked, cnpj_masked(F.col(raw_col)))
    return out


def _pick(df: DataFrame, key: str, order: Sequence[Column], pick_max: bool) -> DataFrame:
    payload = [c for c in df.columns if c != key]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.struct(*ordering, F.struct(*[F.col(c) for c in payload]).alias("_row"))
    agg = F.max(best) if pick_max else F.min(best)
    return (df.groupBy(key).agg(agg.alias("_best"))
              .select(key, *[F.col(f"_best._row.{c}").alias(c) for c in payload]))


def first_per_key(df: DataFrame, key: str, order_col: str = "_ord") -> DataFrame:
    """Rows whose ``key`` is not null, one per key: the one with the smallest ``order_col``
    (which must be unique). Output columns: ``key`` first, then the others in order."""
    return _pick(df.filter(F.col(key).isNotNull()), key, [F.col(order_col)], pick_max=False)


def last_per_key(df: DataFrame, key: str, order_col: str = "_ord") -> DataFrame:
    """Like ``first_per_key`` but the row with the largest ``order_col`` wins."""
    return _pick(df.filter(F.col(key).isNotNull()), key, [F.col(order_col)], pick_max=True)


def latest_per_key(df: DataFrame, key: str, time_col: str, order_cols: Sequence[str],
                   preferred: Column | None = None) -> DataFrame:
    """Per key the row with the newest ``time_col``; null times lose; ties go to the row that is
    first by ``order_cols`` (numbers). Where ``preferred`` holds for some rows of a key, only those
    compete."""
    first = F.lit(True) if preferred is None else F.coalesce(preferred, F.lit(False))
    order = [first, F.col(time_col).isNotNull(), F.col(time_col), *[-F.col(c) for c in order_cols]]
    return _pick(df.filter(F.col(key).isNotNull()), key, order, pick_max=True)


def duplicate_keys(df: DataFrame, key: str, order_col: str = "_ord") -> DataFrame:
    """Keys held by two or more rows: ``key``, ``rows`` and ``first_ord``."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"), F.min(order_col).alias("first_ord"))
              .filter(F.col("rows") >= 2))
