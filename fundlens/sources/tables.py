"""Reading the audit's input tables from a folder of Parquet files.

Each table is ``<data_dir>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY = "fund_registry"
LEDGER = "fund_ledger"
DESK_LEDGER = "desk_ledger"
FILING_SHEET = "filing_sheet"
RECEIPT_FILES = "receipt_files"
RECEIPT_CELLS = "receipt_cells"
RECEIPT_PAGES = "receipt_pages"
NAME_EXCLUSIONS = "name_exclusions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exclusion_literals(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    """The ``literal`` column of the name exclusions of one scope (``registry``/``ledger``)."""
    ex = read_table(spark, data_dir, NAME_EXCLUSIONS)
    return ex.filter(ex.scope == scope).select("literal")
