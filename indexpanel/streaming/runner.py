"""Helpers for reading input tables as streams and running sinks over all available input."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from indexpanel.operators.series import Keys
from indexpanel.runtime import set_defaults
from indexpanel.sources import filesystem
from indexpanel.sources.store import JobOutput, VersionedTable
from indexpanel.sources.tables import SCHEMAS, table_path

DEFAULT_NUM_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_MIN_ROWS_PER_FILE = 25_000

# State with no TTL outgrows the heap, so store it in RocksDB and checkpoint only each micro-batch's changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    output: JobOutput, data_dir: str, name: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read a Parquet input table as a stream that processes its backlog in about ``num_batches`` micro-batches.

    A directory is read in place, so files added later are picked up by the next run. A single file cannot span
    micro-batches, so on the first run it is split into several files under the job's output directory.
    """
    spark = output.spark
    input_path = table_path(data_dir, name)
    if not filesystem.is_folder(spark, input_path):
        input_path = _split_into_files(output, data_dir, name, num_batches)
    num_files = filesystem.count_files(spark, input_path) - filesystem.exists(
        spark, f"{input_path}/_SUCCESS"
    )
    files_per_batch = min(
        max(math.ceil(num_files / num_batches), 1), _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_path)
    )


def _split_into_files(
    output: JobOutput, data_dir: str, name: str, num_batches: int
) -> str:
    """Stage a copy of a table with one file per core per micro-batch, or fewer if the files would be too small."""
    spark = output.spark
    staging_table = output.table(f"landed/{name}")
    source_path = table_path(data_dir, name)
    if not staging_table.exists():
        df = spark.read.schema(SCHEMAS[name]).parquet(source_path)
        rows_per_batch = math.ceil(df.count() / num_batches)
        files_per_batch = max(
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // _MIN_ROWS_PER_FILE,
            ),
            1,
        )
        return staging_table.overwrite(
            df, maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch)
        ).folder
    staging_dir = staging_table.current()[0].folder
    if filesystem.get_modification_time(
        spark, source_path
    ) > filesystem.get_modification_time(spark, f"{staging_dir}/_SUCCESS"):
        raise ValueError(
            f"{source_path} has changed since the stream read it. A table that grows must be a folder."
        )
    return staging_dir


def append_to(df: DataFrame, output: JobOutput, name: str) -> DataStreamWriter:
    """Append a stream to a Parquet directory. The file sink's metadata log provides exactly-once semantics."""
    path = f"{output.path}/{name}"
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def upsert_into(
    updates_df: DataFrame,
    table: VersionedTable,
    keys: Keys,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Upsert each micro-batch, applying ``transform`` first if given. Replaying a failed batch is idempotent."""
    return for_each_batch(
        updates_df,
        table,
        lambda batch_df: table.upsert(
            transform(batch_df) if transform else batch_df, keys
        ),
    )


def for_each_batch(
    updates_df: DataFrame, table: VersionedTable, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, checkpointing under the path of ``table``. Failed batches are replayed."""
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: handler(batch_df)
    )
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


def run_available_now(spark: SparkSession, *sinks: DataStreamWriter) -> None:
    """Run the sinks concurrently over all available input. If one fails, the others are stopped."""
    with ExitStack() as stack:
        queries = []
        with _use_rocksdb_state_store(spark):
            for sink in sinks:
                queries.append(sink.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults to the session.

    A query copies the session config when it starts, so the caller's session only needs to change during startup.
    """
    with _QUERY_START_LOCK:
        applied_keys = set_defaults(spark, _ROCKSDB_STATE_CONFIG)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
