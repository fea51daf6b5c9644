"""Ordered scans within documents that stay parallel when one document is huge.

A window partitioned by document puts a whole document in one task, and one consolidated
export may hold a large share of all cells. These operators cut each document into chunks,
work inside chunks in parallel, and carry what crosses a chunk border through a small table
with one row per chunk (the classic two-level prefix scan):

- ``prefix_sum`` / ``number_rows``: running sums and dense 1, 2, 3, ... numbering per
  document in a given order.
- ``fill_nearest``: for every row, the nearest non-null value at or before (or after) it.

Both give exactly the result of the single-window version, whatever the chunk size.

Plan shape: the rows are shuffled once by (partition, chunk) and windowed there; each chunk's
summary is read off the windowed rows (its first row in scan order), so the big side is never
aggregated; running-sum bucket totals are a hash aggregate over the same partitioning. The
summary branch reads the same input as the row branch: Spark reuses the shuffle when both
branches keep the same columns, so callers that chain scans should cut lineage in between
(``fundlens.session.checkpointed``) rather than rely on that. Rows whose partition value is
null belong to no document and are left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def _bucket(c: Column) -> Column:
    """A never-null long bucket id (null sorts first, as in ascending order)."""
    return F.coalesce(c.cast("long"), F.lit(-1).cast("long"))


def prefix_sum(df: DataFrame, part: Sequence[str], bucket: Sequence[Column | str],
               order: Sequence[str], value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``part`` in ``order`` (the row itself
    included or not).

    ``bucket`` coarsens ``order`` consistently (sorting by ``bucket`` then ``order`` equals
    sorting by ``order``), e.g. ``sheet`` and ``row div 4096``: expressions, or names of
    existing never-null columns (then a ``df`` already partitioned by ``part`` and those
    columns is not shuffled again). Each bucket is summed in its own task; bucket offsets come
    from a running sum over the small table of bucket totals.
    """
    names, added = [], {}
    for i, b in enumerate(bucket):
        if isinstance(b, str):
            names.append(b)
        else:
            names.append(f"_b{i}")
            added[f"_b{i}"] = _bucket(b)
    keyed = df.withColumns(added).withColumn("_x", value)
    w = (Window.partitionBy(*part, *names).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = keyed.withColumn("_run", F.coalesce(F.sum("_x").over(w), F.lit(0)))
    # Bucket totals are a hash aggregate over the same partitioning: no sort, no shuffle of rows.
    totals = keyed.groupBy(*part, *names).agg(F.coalesce(F.sum("_x"), F.lit(0)).alias("_t"))
    w_off = (Window.partitionBy(*part).orderBy(*names)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part, *names, F.coalesce(F.sum("_t").over(w_off), F.lit(0)).alias("_off"))
    return (local.join(offsets, on=[*part, *names], how="inner")
                 .withColumn(out, F.col("_off") + F.col("_run"))
                 .drop("_off", "_x", "_run", *added))


def number_rows(df: DataFrame, part: Sequence[str], bucket: Sequence[Column],
                order: Sequence[str], out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``part`` ordered by ``order``
    (unique), computed bucket by bucket as in ``prefix_sum``."""
    return prefix_sum(df, part, bucket, order, F.lit(1).cast("long"), out)


def fill_nearest(df: DataFrame, part: Sequence[str], pos: str, values: Mapping[str, Column],
                 direction: str = "before", include_current: bool = True,
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add one column per entry of ``values``: the value of the nearest row (in ``pos`` order
    within ``part``) where the expression is not null, looking ``before`` or ``after`` the
    row, the row itself included or not. ``pos`` must be a non-null integer, unique within
    ``part``."""
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    before = direction == "before"
    tmp = {name: f"_v_{name}" for name in values}
    base = (df.withColumn("_chunk", _bucket(F.floor(F.col(pos) / F.lit(chunk_size))))
              .withColumns({tmp[n]: v for n, v in values.items()}))

    # Scan order: ascending positions to look before, descending to look after.
    w = Window.partitionBy(*part, "_chunk").orderBy(F.col(pos).asc() if before else F.col(pos).desc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = base.withColumns({
        **{f"_l_{n}": F.last(F.col(t), ignorenulls=True).over(upto) for n, t in tmp.items()},
        # The chunk's last value in scan order: what it hands on to the following chunks.
        **{f"_s_{n}": F.last(F.col(t), ignorenulls=True).over(whole) for n, t in tmp.items()},
        "_rn": F.row_number().over(w),
    })
    w_carry = (Window.partitionBy(*part)
               .orderBy(F.col("_chunk").asc() if before else F.col("_chunk").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (local.filter(F.col("_rn") == 1)
                  .select(*part, "_chunk", *[
                      F.last(F.col(f"_s_{n}"), ignorenulls=True).over(w_carry).alias(f"_c_{n}")
                      for n in tmp]))
    joined = local.join(carry, on=[*part, "_chunk"], how="inner")
    return (joined
            .withColumns({n: F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n in tmp})
            .drop("_chunk", "_rn", *tmp.values(), *[f"_{k}_{n}" for n in tmp for k in "lsc"]))
