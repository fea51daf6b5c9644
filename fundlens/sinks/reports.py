"""Writing reports and tables.

Reports go out as one Parquet dataset partitioned by ``report`` plus one headed CSV folder per
report. Parquet keeps ``''`` distinct from null, which the period checks rely on; the CSV
writer quotes empty strings (``""``) and leaves nulls empty, so both survive a round trip.
Writes replace earlier output, and a report with no rows still gets its (empty) partition
with the schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.reconcile import REPORTS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, column: str, names: Sequence[str]) -> None:
    """Write ``df`` as Parquet at ``path``, replacing it, with one partition for each value of ``column``. Each
    of ``names`` gets a partition, even one without rows."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    present = {r[0] for r in df.sparkSession.read.schema(df.schema).parquet(path).select(column).distinct().collect()}
    for name in names:
        if name not in present:
            df.filter(F.lit(False)).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def write_reports(reports: DataFrame, path: str, names: Sequence[str] = REPORTS) -> DataFrame:
    """Write ``reports`` (with a ``report`` column) under ``path``: ``dataset/`` partitioned
    by report and ``csv/<report>/`` headed CSV. Returns the dataset read back."""
    spark = reports.sparkSession
    dataset = f"{path}/dataset"
    data_cols = [c for c in reports.columns if c != "report"]
    write_partitions(reports, dataset, "report", names)
    for name in names:
        (spark.read.parquet(f"{dataset}/report={name}").select(*data_cols)
              .write.mode("overwrite").option("header", True).csv(f"{path}/csv/{name}"))
    return spark.read.parquet(dataset).select("report", *data_cols)
