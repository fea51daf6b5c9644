"""Making the results of a run visible all at once.

A run writes to a place that no reader looks at and then adds one line to a small log. The log's
newest line says what is current, so readers see the former results or the new ones, never a mixture,
and a run that fails changes nothing. Places are used in turn: the disk holds two generations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LOG = "published"


def newest(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and text of the newest line of the log at ``root``; 0 and ``''`` before the first."""
    try:
        lines = spark.read.text(f"{root}/{LOG}").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, ""
    return max((int(number), text) for number, _, text in (line[0].partition(" ") for line in lines))


def announce(spark: SparkSession, root: str, number: int, text: str) -> None:
    """Add a line to the log. It appears whole or not at all."""
    spark.createDataFrame([(f"{number} {text}",)], "value string").coalesce(1).write.mode("append").text(f"{root}/{LOG}")


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a folder under ``root``, make that the current one and return it."""
    number = newest(spark, root)[0] + 1
    folder = f"{root}/run={number % 2}"
    write(folder)
    announce(spark, root, number, folder)
    return folder
