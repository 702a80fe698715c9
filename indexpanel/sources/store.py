"""Versioned output tables with atomic writes.

Spark's overwrite mode deletes the old table before writing the new one, so a job that fails in between loses the
data. Here each write goes to a new numbered folder and is committed only once Spark has written ``_SUCCESS`` to it::

    quarterly_panel/000001-all.csv/                             full snapshot
    quarterly_panel/000002-country-industry-variable.parquet/   upsert that replaces all rows with the same keys

Files are never deleted or modified, which also suits object stores. Folders older than the latest committed snapshot
are no longer read and can be left to a retention policy. Concurrent writers to one table are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from indexpanel.operators.joins import upsert_by_key
from indexpanel.runtime import new_checkpoint_path
from indexpanel.sources import filesystem

logger = logging.getLogger(__name__)

# Standard CSV that round-trips losslessly. By default Spark trims whitespace, escapes quotes with a backslash and
# truncates timestamps to milliseconds. Multiline CSV files are not splittable, so records per file are capped.
_COMMON_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**_COMMON_CSV_OPTIONS, "enforceSchema": False, "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 1_000_000,
}

_FULL_SNAPSHOT_LABEL = "all"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-([\w-]+)\.(csv|parquet)")


def get_read_options(file_format: str) -> dict:
    # With a nullValue that never occurs, an unquoted empty field is still null but a quoted one is an empty string.
    return {**CSV_READ_OPTIONS, "nullValue": "\0"} if file_format == "csv" else {}


def get_write_options(file_format: str) -> dict:
    return CSV_WRITE_OPTIONS if file_format == "csv" else {}


class TableVersion(NamedTuple):
    """A single write to a table. ``keys`` is empty for a full snapshot."""

    number: int
    keys: tuple[str, ...]
    file_format: str
    folder: str


@dataclass
class VersionedTable:
    """A versioned table at ``path``. Reading CSV requires a ``schema``, which defaults to that of the first write."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    upserts_between_rewrites: tuple[int, int] = (8, 500)
    _sizes: dict[TableVersion, int] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        return bool(self.current())

    def current(self) -> list[TableVersion]:
        """List the active versions: the latest committed snapshot, followed by the upserts committed after it."""
        versions = []
        for version in sorted(self._attempts(), reverse=True):
            if filesystem.exists(self.spark, f"{version.folder}/_SUCCESS"):
                versions.insert(0, version)
                if not version.keys:
                    break
        return versions

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame.

        ``key_filter`` filters by key. It is applied to each version before the merge, so rows with other keys are
        never shuffled.
        """
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"No complete table under {self.path}")
        df = key_filter(self._scan(versions[:1], self.schema))
        versioned_schema = StructType(
            [*df.schema, StructField("_version", IntegerType())]
        )
        for keys, group in groupby(versions[1:], key=lambda version: version.keys):
            upserts = list(group)
            updates_df = key_filter(self._scan(upserts, versioned_schema))
            df = upsert_by_key(
                df, updates_df, keys, "_version" if len(upserts) > 1 else None
            )
        return df

    def overwrite(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> TableVersion:
        """Overwrite the table with a new snapshot. ``options`` are passed to the DataFrameWriter."""
        return self._write(df, (), file_format, partition_by, options)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace all stored rows for each key in ``df`` and insert new keys. Returns ``df`` as read back.

        The operation is idempotent and writes only the given rows. The table is periodically compacted into a full
        snapshot to keep reads cheap.
        """
        existing_versions = self.current()
        new_version = self._write(
            df, tuple(keys) if existing_versions else (), "parquet", (), {}
        )
        if self._is_due_for_rewrite([*existing_versions, new_version]):
            self.overwrite(self.read())
        return self._scan([new_version], df.schema)

    def obsolete(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to delete."""
        min_active_version = min(
            (version.number for version in self.current()), default=0
        )
        return [
            version.folder
            for version in sorted(self._attempts())
            if version.number < min_active_version
        ]

    def _attempts(self) -> Iterator[TableVersion]:
        """Yield all versions, including uncommitted ones."""
        for name in filesystem.list_names(self.spark, self.path):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                number, key_label, file_format = match.groups()
                keys = (
                    ()
                    if key_label == _FULL_SNAPSHOT_LABEL
                    else tuple(key_label.split("-"))
                )
                yield TableVersion(
                    int(number), keys, file_format, f"{self.path}/{name}"
                )

    def _is_due_for_rewrite(self, versions: list[TableVersion]) -> bool:
        """Check whether to compact. Waiting until upserts total half the snapshot size limits write amplification."""
        min_upserts, max_upserts = self.upserts_between_rewrites
        if len(versions) <= min_upserts:
            return False
        for version in set(versions) - self._sizes.keys():
            self._sizes[version] = filesystem.get_size_bytes(self.spark, version.folder)
        snapshot_size, *upsert_sizes = (self._sizes[version] for version in versions)
        return (
            len(upsert_sizes) >= max_upserts or sum(upsert_sizes) >= snapshot_size / 2
        )

    def _scan(
        self, versions: list[TableVersion], schema: StructType | str | None
    ) -> DataFrame:
        file_format = versions[0].file_format
        folders = [version.folder for version in versions]
        return self.spark.read.load(
            folders, file_format, schema, **get_read_options(file_format)
        )

    def _write(
        self,
        df: DataFrame,
        keys: tuple[str, ...],
        file_format: str,
        partition_by: Sequence[str],
        options: dict,
    ) -> TableVersion:
        version_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        folder_name = f"{version_number:06d}-{'-'.join(keys) or _FULL_SNAPSHOT_LABEL}.{file_format}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(folder_name) or keys == (
            _FULL_SNAPSHOT_LABEL,
        ):
            raise ValueError(
                f"Can't store a table as {file_format!r} with the keys {keys}"
            )
        output_df = df.withColumn("_version", lit(version_number)) if keys else df
        writer = output_df.write.options(
            **{**get_write_options(file_format), **options}
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        version = TableVersion(
            version_number, keys, file_format, f"{self.path}/{folder_name}"
        )
        writer.save(
            version.folder, file_format, "errorifexists", list(partition_by) or None
        )
        logger.info("Wrote %s", version.folder)
        self.schema = self.schema or df.schema
        return version


class JobOutput:
    """A job's output directory, holding its tables and, under ``quarantine/``, its rejected records."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = str(out_dir) if out_dir else new_checkpoint_path(spark)

    def table(
        self, name: str, schema: StructType | str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", schema)

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        table = self.table(name)
        table.overwrite(df, file_format, partition_by)
        return table.read()

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Overwrite a source's quarantine table, rebalancing first to avoid writing one small file per task."""
        self.table(f"quarantine/{name}").overwrite(rejected_df.hint("rebalance"))

    def quarantined(self, name: str) -> DataFrame:
        """Read a source's quarantined records, whether overwritten by a batch job or appended by a stream."""
        table = self.table(f"quarantine/{name}")
        return table.read() if table.exists() else self.spark.read.parquet(table.path)

    def quarantine_counts(self) -> dict[str, int]:
        names = sorted(filesystem.list_names(self.spark, f"{self.path}/quarantine"))
        return {name: self.quarantined(name).count() for name in names}
