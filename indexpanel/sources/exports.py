"""Export results for external consumers to a path that is stable across runs.

Spark writes and commits each *edition* (version) of an export to a staging directory, which then replaces the previous
edition as a whole. Old and new files therefore never mix, no stale partitions remain, and the number of driver-side
operations is independent of the file count. ``_SUCCESS`` is written last, and an export without it is incomplete.

Nothing is deleted. Previous editions are archived under ``_editions`` next to the export, named by replacement time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexpanel.sources import filesystem
from indexpanel.sources.store import get_read_options, get_write_options

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_DRAFT, _REPLACED = "-draft", "-replaced"
_SPARK_OUTPUT_PATTERN = re.compile(rf"{_SUCCESS_MARKER}|_temporary|part-.+|\w+=.+")


def export(
    df: DataFrame,
    folder: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the export at ``folder`` with ``df``, preserving row order, and read it back."""
    with new_edition(df.sparkSession, folder) as staging_dir:
        write_part(df, staging_dir, file_format, partition_by)
    return read_export(df.sparkSession, folder, file_format, df.schema)


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path to write to, and publish its contents as the export at ``folder`` if the block succeeds.

    The previous edition stays in place until then. Non-Spark files in ``folder`` are preserved, including any left
    in the archive by a run that was interrupted during the swap.
    """
    parent_dir, export_name = split(folder.rstrip("/"))
    editions_dir = join(parent_dir, "_editions", export_name)
    recovery_candidates = (
        []
        if is_export_complete(spark, folder)
        else filesystem.list_names(spark, editions_dir)
    )
    replaced_dirs = [
        join(editions_dir, name)
        for name in sorted(recovery_candidates)
        if name.endswith(_REPLACED)
    ]
    if filesystem.exists(spark, folder):
        edition_prefix = join(
            editions_dir, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        )
        yield edition_prefix + _DRAFT
        replaced_dirs.append(edition_prefix + _REPLACED)
        filesystem.rename(spark, folder, edition_prefix + _REPLACED)
        filesystem.rename(spark, edition_prefix + _DRAFT, folder)
    else:
        yield folder
    for edition_dir in reversed(replaced_dirs):
        _restore_extra_files(spark, edition_dir, folder)
    filesystem.create_empty_file(spark, join(folder, _SUCCESS_MARKER))
    logger.info("Wrote %s", folder)


def _restore_extra_files(spark: SparkSession, edition_dir: str, folder: str) -> None:
    """Move non-Spark files from a replaced edition back to ``folder``, skipping any that already exist there."""
    for name in set(filesystem.list_names(spark, edition_dir)) - set(
        filesystem.list_names(spark, folder)
    ):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            filesystem.rename(spark, join(edition_dir, name), join(folder, name))


def write_part(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one table of an edition without a ``_SUCCESS`` marker, since only the whole edition is marked complete."""
    options = {
        **get_write_options(file_format),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    df.write.save(
        folder, file_format, "errorifexists", list(partition_by) or None, **options
    )


def is_export_complete(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, join(folder, _SUCCESS_MARKER))


def read_export(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str | None = None,
    subdir: str = "",
) -> DataFrame:
    """Read an export, or the table in its ``subdir``. Raise ``FileNotFoundError`` if the export is incomplete."""
    if not is_export_complete(spark, folder):
        raise FileNotFoundError(f"No finished export at {folder}")
    return spark.read.load(
        join(folder, subdir), file_format, schema, **get_read_options(file_format)
    )
