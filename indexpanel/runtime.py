"""Helpers for Spark session setup, partition sizing, checkpointing and running actions concurrently."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from indexpanel.sources import filesystem

T = TypeVar("T")

_LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Without this, checkpoint files accumulate for the lifetime of the session.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default cache size of 100 classes, a large job is recompiled every time the session reruns it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Panels and feeds compress to a few bytes per row, so Spark's default size thresholds would put too many rows in a task.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Roughly one million rows of panel data in Parquet, which one task can aggregate or sort without spilling.
FILE_BYTES_PER_TASK = 8 << 20

# Above this partition count Spark buffers and sorts shuffle output, so exceed it only if the session is configured
# to.
_MOST_PARTITIONS = 200

_FILES_LOOKED_UP = 64


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession tuned for this library's tables. The jobs also run on any existing session."""
    builder = SparkSession.builder.appName("indexpanel").config(
        map={**_LAUNCH_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _TASK_SIZES)
    if _is_local_mode(spark):
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)})


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int | None:
    """Estimate a partition count from the input file sizes of ``rows``, or return ``None`` if the defaults suffice.

    For tables with many files, the total size is extrapolated from an evenly spaced sample.
    """
    spark = rows.sparkSession
    input_files = sorted(rows.inputFiles())
    if not input_files:
        return None
    sample_sizes = [
        filesystem.get_size_bytes(spark, unquote(path))
        for path in input_files[:: math.ceil(len(input_files) / _FILES_LOOKED_UP)]
    ]
    target_partitions = math.ceil(
        sum(sample_sizes) / len(sample_sizes) * len(input_files) / FILE_BYTES_PER_TASK
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    num_partitions = min(target_partitions, max(shuffle_partitions, _MOST_PARTITIONS))
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name it. A single-machine session without the setting uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/job-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [future.result() for future in [pool.submit(task) for task in tasks]]


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
