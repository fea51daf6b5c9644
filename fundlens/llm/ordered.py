"""Running totals over a whole table in a given order, without ever putting the table, or one
group of it, into a single task.

Rows are dealt out by range of the order, so every task holds one stretch of it. Each stretch
is summed on its own; a small table with one row per stretch and group carries the totals over.
A group with most of the rows is spread over many stretches like any other run of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import checkpointed


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   totals: Mapping[str, Column]) -> DataFrame:
    """Add one column per entry of ``totals``: the sum of its expression over the rows that come
    before this one in ``order`` within the same ``group`` (the row itself left out; 0 for the
    first). ``group`` columns must not be null. ``order`` should leave no ties but between rows
    that are alike in every way that matters."""
    values = {f"_v_{name}": value for name, value in totals.items()}
    # Which rows share a stretch depends on sampled bounds, so it is settled once, on storage.
    placed = checkpointed(df.withColumns(values).repartitionByRange(*group, *order)
                          .withColumn("_stretch", F.spark_partition_id()))
    before = (Window.partitionBy("_stretch", *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*group or [F.lit(0)]).orderBy("_stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = placed.groupBy("_stretch", *group).agg(*[F.sum(v).alias(v) for v in values])
    carried = sums.select("_stretch", *group,
                          *[F.sum(v).over(earlier).alias(f"_c{v}") for v in values])
    zero = F.lit(0)
    return (placed.withColumns({f"_b{v}": F.sum(v).over(before) for v in values})
            .join(carried, ["_stretch", *group])
            .withColumns({name: F.coalesce(F.col(f"_b_v_{name}"), zero)
                          + F.coalesce(F.col(f"_c_v_{name}"), zero) for name in totals})
            .drop("_stretch", *values, *[f"_b{v}" for v in values], *[f"_c{v}" for v in values]))
