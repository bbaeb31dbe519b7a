"""Utilities for creating and configuring a Spark session and sharing it between jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# TIMESTAMP_MICROS is faster to read and write than legacy INT96, and its statistics let time filters skip row groups.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    **PARQUET_TIMESTAMP_SETTINGS,
    # Let Spark clean up an iterative job's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # AQE regenerates the plan description after every stage, and iterative jobs reuse the same generated code.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum input bytes scanned per task. Can be overridden in the session config.
BYTES_PER_TASK = 16 << 20
BYTES_PER_TASK_SETTING = "spark.kerbside.scan.bytesPerTask"

# Maximum bytes per Arrow batch sent to Python. Can be overridden in the session config.
BYTES_PER_ARROW_BATCH = 2 << 20
BYTES_PER_ARROW_BATCH_SETTING = "spark.kerbside.arrow.bytesPerBatch"

# Target size in bytes when coalescing shuffle partitions of narrow rows.
NARROW_BYTES_PER_TASK = 16 << 20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Without `master`, `spark-submit` chooses the cluster."""
    builder = SparkSession.builder.appName("kerbside").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_split_size(spark: SparkSession) -> None:
    """Cap the session's file split size at `BYTES_PER_TASK`.

    A task that ranks rows before a shuffle sorts its whole split, and feed rows are about 20 times larger in memory
    than in Parquet. Splits are planned at execution time, so the setting must remain set on the session.
    """
    _cap_size_setting(
        spark,
        _MAX_PARTITION_BYTES_SETTING,
        spark.conf.get(BYTES_PER_TASK_SETTING, str(BYTES_PER_TASK)),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python at `BYTES_PER_ARROW_BATCH`. Individual rows are never split.

    Several copies of a batch are held in Python and in off-heap buffers that outlive the task. Batches are built at
    execution time, so the setting must remain set on the session.
    """
    _cap_size_setting(
        spark,
        _ARROW_BATCH_SETTING,
        spark.conf.get(BYTES_PER_ARROW_BATCH_SETTING, str(BYTES_PER_ARROW_BATCH)),
    )


@contextmanager
def narrow_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the advisory shuffle partition size at `NARROW_BYTES_PER_TASK`.

    AQE coalesces partitions by compressed size, so narrower rows mean that each task must hold more of them.
    """
    original_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None)
    _cap_size_setting(
        spark, _ADVISORY_PARTITION_SIZE_SETTING, str(NARROW_BYTES_PER_TASK)
    )
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(_ADVISORY_PARTITION_SIZE_SETTING)
        else:
            spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, original_size)


def _cap_size_setting(spark: SparkSession, setting: str, max_size: str) -> None:
    if _parse_bytes(spark.conf.get(setting)) > _parse_bytes(max_size):
        spark.conf.set(setting, _parse_bytes(max_size))


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def defaulting(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not explicitly set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a small number of independent jobs concurrently so that their stages share the cluster.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """

    def run_with_active_session(job: Callable[[], Result]) -> Result:
        # A new thread has no active session, which Spark needs for lookups such as resolving data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return job()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_active_session), job)
            for job in jobs
        ]
    return [future.result() for future in futures]
