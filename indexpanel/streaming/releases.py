"""Streaming jobs that incrementally update tables as release files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from indexpanel.functions.periods import in_years, quarter
from indexpanel.model import PANEL_BASE_YEAR
from indexpanel.operators.rebase import rebase
from indexpanel.sources import releases
from indexpanel.sources.files import is_empty_file
from indexpanel.sources.store import JobOutput
from indexpanel.streaming.runner import (
    append_to,
    run_available_now,
    read_stream,
    upsert_into,
)


def _read_productivity_files(output: JobOutput, data_dir: str) -> DataFrame:
    return read_stream(output, data_dir, "release_files").filter(
        col("kind").isin(*releases.PRODUCTIVITY_KINDS)
    )


def stream_release_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Upsert the rebased values of the latest valid release per country and kind into ``releases_<base_year>``.

    A newer file replaces the whole series. Files without data records are quarantined. Neither they nor late-arriving
    older releases overwrite existing data.
    """
    output = JobOutput(spark, out_dir)
    table = output.table(f"releases_{base_year}")
    keys = ("country", "kind")

    def parse_and_rebase(batch_df: DataFrame) -> DataFrame:
        parsed_df = releases.figures(
            batch_df, {"value": releases.PRODUCTIVITY}, carry=keys
        )
        return rebase(parsed_df, ["file_id"], in_years(base_year), on_missing="null")

    files_df = _read_productivity_files(output, data_dir)
    latest_valid_df = (
        files_df.filter(releases.problem().isNull())
        .groupBy(*keys)
        .agg(F.max(struct("released_on", "file_id", "content")).alias("file"))
        .select(*keys, "file.*")
    )
    run_available_now(
        spark,
        upsert_into(latest_valid_df, table, keys, parse_and_rebase),
        append_to(releases.unusable(files_df), output, "quarantine/streamed_releases"),
    )
    return table.read().select(*keys, quarter(), "file_id", "value")


def stream_release_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track which releases are ready to build in the ``release_pairs`` table.

    ``ready_at`` is the later ``landed_at`` of a release's first per-hour and per-worker files, or null until both land.
    """
    output = JobOutput(spark, out_dir)
    table = output.table("release_pairs")
    keys = ("country", "released_on")

    def get_earliest_file(kind: str) -> Column:
        return F.min(when(col("kind") == kind, struct("landed_at", "file_id")))

    has_both_files = col("hour").isNotNull() & col("worker").isNotNull()
    pairs_df = (
        _read_productivity_files(output, data_dir)
        .filter(~is_empty_file())
        .groupBy(*keys)
        .agg(
            get_earliest_file("per_hour").alias("hour"),
            get_earliest_file("per_worker").alias("worker"),
        )
        .select(
            *keys,
            col("hour.file_id").alias("hour_file_id"),
            col("worker.file_id").alias("worker_file_id"),
            when(has_both_files, greatest("hour.landed_at", "worker.landed_at")).alias(
                "ready_at"
            ),
        )
    )
    run_available_now(spark, upsert_into(pairs_df, table, keys))
    return table.read()
