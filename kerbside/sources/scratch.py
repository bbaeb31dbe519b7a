"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import defaulting, run_concurrently
from kerbside.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to a scratch table and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]

# Once a DataFrame is materialised, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A session on one machine may leave it unset and gets a temporary folder. On a cluster that would lose
    data, so it is an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_folder(spark)
    return run_concurrently(spark, (df.checkpoint for df in dfs))


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    This is slightly more expensive than `checkpoint`, but allows column pruning and gives the planner
    accurate size statistics. Use it for data that several downstream jobs read.
    """
    return _write_and_read_back(df, new_folder(df.sparkSession, "rows"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with defaulting(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `write_scratch_table` for intermediate results. Its tables are deleted on exit."""
    work_dir = new_folder(spark, "work")
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, work_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield lambda df: _write_and_read_back(df, f"{work_dir}/{uuid.uuid4().hex}")
    finally:
        file_system.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        # If the package is not a directory, it was submitted as an archive that the executors already have.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_folder(spark, 'code')}.zip"
        folders.write_file(spark, path, buffer.getvalue())
        sc.addPyFile(folders.full_uri(spark, path))
        _shipped_to.add(sc.applicationId)
