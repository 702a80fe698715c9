"""Ingest downloaded files from an inbox directory into the input tables.

The inbox directory layout encodes each file's target table and metadata::

    release_files/country=UK/kind=per_hour/released_on=2025-11-13/per hour.csv
    workbook_files/country=US/kind=sectors/released_on=2025-09-04/sectors.xlsx
    labelled_files/dataset=gdp_growth/released_on=2025-11-20/growth.csv
    coded_gva/released_on=2025-11-14/download.csv
    coded_productivity/released_on=2025-11-14/download.csv

Each file is ingested once. If it is modified later, it is ingested again as a correction. The inbox is never written
to, and Spark skips zero-byte files in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from indexpanel.functions.numbers import parse_number
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.sources import filesystem
from indexpanel.sources.feeds import FEEDS, Feed
from indexpanel.sources.files import parse_csv_by_header, header_error, rejected
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import SCHEMAS, table_path

# Maps each file table to the partition columns that precede ``released_on`` in its inbox path.
_FILE_TABLES = {
    "release_files": ("country", "kind"),
    "workbook_files": ("country", "kind"),
    "labelled_files": ("dataset",),
}
_DOWNLOADS_SCHEMA = "file_id bigint, released_on date, landed_at timestamp_ntz, file_name string, content string"


def land(spark: SparkSession, inbox_dir: str, data_dir: str) -> dict[str, int]:
    """Append new inbox files to the tables in ``data_dir`` and return the number of new files per table.

    An interrupted run is safe to retry, since already ingested files are identified from the target tables.
    """
    inbox_entries = filesystem.list_names(spark, inbox_dir)
    file_counts = {}
    for table, partition_cols in _FILE_TABLES.items():
        if table in inbox_entries:
            file_counts[table] = _append_files(
                spark,
                f"{inbox_dir}/{table}",
                partition_cols,
                table_path(data_dir, table),
                SCHEMAS[table],
            )
    for feed in FEEDS:
        if feed.table in inbox_entries:
            downloads_path = table_path(data_dir, f"{feed.table}_downloads")
            file_counts[feed.table] = _append_files(
                spark,
                f"{inbox_dir}/{feed.table}",
                (),
                downloads_path,
                _DOWNLOADS_SCHEMA,
            )
            _append_observations(
                _read_table_or_empty(spark, downloads_path, _DOWNLOADS_SCHEMA),
                feed,
                data_dir,
            )
    return file_counts


def _read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *([path] if filesystem.exists(spark, path) else [])
    )


def _append_files(
    spark: SparkSession,
    source_dir: str,
    partition_cols: tuple[str, ...],
    target_path: str,
    schema: str,
) -> int:
    """Append new files with sequential IDs in arrival order and return how many were added.

    IDs are assigned from file metadata alone. Content is read only from ``released_on`` partitions with new files.
    """
    ddl_fields = [
        "path string",
        "modificationTime timestamp",
        "length bigint",
        "content binary",
    ]
    ddl_fields += [*(f"{name} string" for name in partition_cols), "released_on date"]
    modified_at_utc = expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_millis(modificationTime) * INTERVAL '0.001' SECOND"
    )
    files_df = spark.read.load(
        source_dir, "binaryFile", ", ".join(ddl_fields)
    ).withColumns(
        {"file_name": substring_index("path", "/", -1), "landed_at": modified_at_utc}
    )
    join_keys = [*partition_cols, "released_on", "file_name", "landed_at"]
    existing_df = _read_table_or_empty(spark, target_path, schema)
    new_files_df = files_df.join(existing_df, join_keys, "left_anti").select(
        "landed_at", "path", "released_on"
    )
    numbered_df = with_global_row_number(new_files_df, ["landed_at", "path"])
    new_file_count, release_dates = numbered_df.agg(
        count("*"), collect_set("released_on")
    ).first()
    if new_file_count:
        max_file_id = existing_df.agg(F.max("file_id")).first()[0] or 0
        file_ids_df = numbered_df.select(
            "path", (col("position") + max_file_id).alias("file_id")
        )
        to_append_df = files_df.filter(col("released_on").isin(release_dates)).join(
            file_ids_df, "path"
        )
        _cast_to_schema(to_append_df, existing_df.schema).write.mode("append").parquet(
            target_path
        )
    return new_file_count


def _append_observations(downloads_df: DataFrame, feed: Feed, data_dir: str) -> None:
    """Parse new SDMX-CSV downloads and append them to the feed's table, quarantining any that lack a required column.

    The version timestamp comes from the ``LAST UPDATE`` field, falling back to the ``released_on`` partition value.
    """
    spark = downloads_df.sparkSession
    target_path = table_path(data_dir, feed.table)
    existing_df = _read_table_or_empty(spark, target_path, SCHEMAS[feed.table])
    dimensions = {
        "unit": "unit",
        "s_adj": "s_adj",
        "geo": "geo",
        feed.item: feed.item,
        "time_period": "TIME_PERIOD",
    }
    rejection_reason = header_error([*dimensions.values(), "OBS_VALUE"])

    new_downloads_df = downloads_df.join(
        existing_df.select(col("fetch_id").alias("file_id")).distinct(),
        "file_id",
        "left_anti",
    )
    JobOutput(spark, data_dir).quarantine(
        f"{feed.table}_downloads", rejected(new_downloads_df, rejection_reason)
    )
    headers = {
        **dimensions,
        "obs_value": "OBS_VALUE",
        "obs_flag": "OBS_FLAG",
        "stamp": "LAST UPDATE",
    }
    last_update = coalesce(
        _parse_timestamp("stamp"), col("released_on").cast("timestamp_ntz")
    )
    observations_df = (
        parse_csv_by_header(
            new_downloads_df.filter(rejection_reason.isNull()),
            headers,
            ("file_id", "landed_at", "released_on"),
        )
        .withColumnsRenamed({"file_id": "fetch_id", "landed_at": "fetched_at"})
        .withColumns(
            {"obs_value": parse_number("obs_value"), "last_update": last_update}
        )
        .fillna("", list(dimensions))
    )
    _cast_to_schema(observations_df, existing_df.schema).write.mode("append").parquet(
        target_path
    )


def _parse_timestamp(col_name: str) -> Column:
    """Parse a timestamp like ``14/11/25 23:00:00`` independently of the session time zone, or return null if invalid."""
    day, month, year = (substring(col_name, pos, 2) for pos in (1, 4, 7))
    iso_date = concat_ws("-", concat(lit("20"), year), month, day)
    return concat(iso_date, substring(col_name, 9, 9)).try_cast("timestamp_ntz")


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])
