"""Session settings the jobs rely on.

Jobs that write intermediate or output tables put them under the shared folder that the
cluster names in ``spark.checkpoint.dir``. When a session names none, the jobs fall back to a
folder inside the session's table warehouse (``spark.sql.warehouse.dir``, which a cluster keeps
on shared storage) and register it as the checkpoint folder; they never pick a machine-local
temporary folder themselves.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FALLBACK = "_fundlens_shared"
_shipped: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder,
    else ``<warehouse>/_fundlens_shared`` (then also set as the checkpoint folder)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + FALLBACK
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the SparkContext gets the shared folder unless it
    already has a checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "reports")``."""
    return "/".join([shared_dir(spark), "fundlens", *parts])


def folder_tag(data_dir: str) -> str:
    """A short name for an input folder, so that jobs on different folders write apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def shuffle_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count (its default parallelism when set to ``auto``)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut: later
    steps, and tasks that run again after an executor is lost, start from there.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` set, Spark deletes the files as
    soon as nothing refers to the result any more."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in a new place in the shared folder. It takes less room than
    a checkpoint, and later steps read only the columns they use."""
    path = output_path(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Within this, what is computed has these settings, except for those that the session sets itself."""
    added = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in added.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def map_batches(df: DataFrame, run: Callable[[Iterator], Iterator], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` for functions that use this package: its code is sent to
    the executors once per application, so they need no installation of it."""
    context = df.sparkSession.sparkContext
    if _shipped.get("application") != context.applicationId:
        package = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="fundlens-")
        context.addPyFile(shutil.make_archive(os.path.join(folder, "fundlens_code"), "zip",
                                              os.path.dirname(package), os.path.basename(package)))
        _shipped["application"] = context.applicationId
    return df.mapInArrow(run, schema)
