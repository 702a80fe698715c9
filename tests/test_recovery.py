"""Failure recovery and idempotency of jobs that are interrupted and restarted."""

import itertools
import shutil
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from indexpanel.catalog import JOBS
from indexpanel.plans import build, maintain
from indexpanel.sources.store import JobOutput, VersionedTable
from indexpanel.sources.tables import load
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    gva,
    make_file_row,
    productivity,
    make_productivity_release,
    series,
)

STREAM_INPUT_TABLES = {
    "stream_latest_observations": "coded_gva",
    "stream_base_year_alerts": "coded_gva",
    "stream_feed_activity": "coded_gva",
    "stream_rebased_growth": "coded_productivity",
    "stream_drop_redeliveries": "coded_productivity",
    "stream_panel_updates": "coded_productivity",
    "stream_release_ingest": "release_files",
    "stream_release_pairs": "release_files",
}


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_at(folder: str, *, half_written: bool):
    """Fail the first write whose path contains ``folder``, omitting its _SUCCESS marker if ``half_written``."""
    save = DataFrameWriter.save
    match_counter = itertools.count()

    def failing_save(writer, path, *args):
        if folder not in path or next(match_counter):
            return save(writer, path, *args)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", not half_written
        )
        save(writer, path, *args)
        raise SimulatedFailure

    with patch.object(DataFrameWriter, "save", failing_save), pytest.raises(
        (SimulatedFailure, StreamingQueryException)
    ):
        yield


def _make_df(spark, *rows: tuple[str, int, int]):
    return spark.sql(f"VALUES {', '.join(map(str, rows))}").toDF(
        "name", "part", "value"
    )


def test_uncommitted_write_is_not_visible_to_readers(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    with stop_at(out_dir, half_written=True):
        table.overwrite(_make_df(spark, ("a", 1, 0)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(_make_df(spark, ("a", 1, 1)))
    with stop_at(out_dir, half_written=True):
        table.overwrite(_make_df(spark, ("a", 1, 2)))
    with stop_at(out_dir, half_written=True):
        table.upsert(_make_df(spark, ("a", 1, 3)), ["name"])
    assert collect_rows(VersionedTable(spark, out_dir).read()) == [("a", 1, 1)]


def test_upserts_with_different_keys_apply_in_order_and_survive_compaction(
    spark, out_dir
):
    table = VersionedTable(spark, out_dir, upserts_between_rewrites=(4, 4))
    table.upsert(_make_df(spark, ("a", 1, 1), ("a", 2, 1), ("b", 1, 1)), ["name"])
    snapshot = table.read()
    table.upsert(_make_df(spark, ("a", 3, 2), ("b", 2, 2)), ["name", "part"])
    table.upsert(_make_df(spark, ("b", 2, 3)), ["name", "part"])
    table.upsert(_make_df(spark, ("a", 9, 4)), ["name"])
    expected = [("a", 9, 4), ("b", 1, 1), ("b", 2, 3)]
    assert_same_rows(table.read(), expected)
    table.upsert(_make_df(spark, ("c", 1, 5)), ["name"])
    assert (len(table.current()), len(table.obsolete())) == (1, 5)
    assert_same_rows(table.read(), [*expected, ("c", 1, 5)])
    assert snapshot.count() == 3


def test_small_upserts_do_not_compact_large_table(spark, out_dir):
    table = VersionedTable(spark, out_dir, upserts_between_rewrites=(1, 10))
    table.overwrite(spark.range(100_000))
    for _ in range(2):
        table.upsert(spark.range(5), ["id"])
    assert len(table.current()) == 3
    table.upsert(spark.range(80_000), ["id"])
    assert (len(table.current()), table.read().count()) == (1, 100_000)


@pytest.mark.parametrize(
    ("name", "write"),
    [
        ("build_quarterly_panel", "/quarterly_panel/"),
        ("build_annual_panel", "/annual_panel/"),
        ("upsert_quarterly_panel", "000002"),
        ("replace_released_series", "000002"),
        ("release_report", "charts/gdp"),
    ],
)
def test_job_can_be_rerun_after_failed_write(spark, messy_dir, out_dir, name, write):
    with stop_at(write, half_written=True):
        JOBS[name](spark, messy_dir, out_dir)
    assert_same_rows(
        JOBS[name](spark, messy_dir, out_dir),
        brute_force.compute_expected_rows(name, messy_dir),
    )


@pytest.mark.parametrize(
    "job", [maintain.upsert_quarterly_panel, maintain.replace_released_series]
)
def test_panel_update_is_idempotent(spark, messy_dir, out_dir, job):
    job(spark, messy_dir, out_dir)
    first_run = collect_rows(load(spark, out_dir, "quarterly_panel"))
    job(spark, messy_dir, out_dir)
    assert_same_rows(load(spark, out_dir, "quarterly_panel"), first_run, tolerance=0)


def test_built_panel_supports_upsert_and_series_replacement(spark, tables):
    def read_panel_rows() -> list[tuple]:
        return sorted(
            collect_rows(
                load(spark, tables.path, "quarterly_panel"),
                "country",
                "quarter",
                "value",
            )
        )

    tables.add("quarterly_panel", *series("Before the build", "2020 Q1", [1.0]))
    tables.add(
        "coded_productivity",
        productivity("2020-Q1", 90.0),
        productivity("2020-Q1", 80.0, geo="BB"),
    )
    build.build_quarterly_panel(spark, tables.path, tables.path)
    assert read_panel_rows() == [("AA", 2020, 90), ("BB", 2020, 80)]
    tables.add(
        "coded_productivity",
        productivity("2020-Q1", 91.0, "2024-02-01"),
        productivity("2020-Q2", 92.0),
    )
    maintain.upsert_quarterly_panel(spark, tables.path, tables.path)
    tables.add(
        "release_files",
        make_file_row(1, "per_hour", make_productivity_release("2020 Q4", [7]), "BB"),
    )
    maintain.replace_released_series(spark, tables.path, tables.path)
    assert read_panel_rows() == [
        ("AA", 2020, 91),
        ("AA", 2020.25, 92),
        ("BB", 2020.75, 100),
    ]


def test_stale_or_duplicate_download_does_not_overwrite_release(spark, tables):
    download = [
        productivity("2020-Q1", 90.0, "2024-06-01"),
        productivity("2020-Q2", 91.0, "2024-06-01"),
    ]
    JOBS["stream_panel_updates"](
        spark, tables.add("coded_productivity", *download).path, tables.path
    )
    tables.add(
        "release_files",
        make_file_row(
            1, "per_hour", make_productivity_release("2020 Q1", [1, 3]), "AA"
        ),
    )
    maintain.replace_released_series(spark, tables.path, tables.path)
    tables.add(
        "coded_productivity",
        productivity("2020-Q1", 80.0, "2024-01-01"),
        download[1],
        productivity("Q5", 1.0),
    )
    panel = JOBS["stream_panel_updates"](spark, tables.path, tables.path)
    assert sorted(collect_rows(panel, "quarter", "value")) == [
        (2020, 50),
        (2020.25, 150),
    ]
    assert collect_rows(
        JobOutput(spark, tables.path).quarantined("streamed_coded_productivity"),
        "time_period",
    ) == [("Q5",)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_panel_updates_write_only_changes_when_codes_map_to_same_country(
    spark, tables, monkeypatch, broadcast_bytes
):
    def ingest_batch(*rows: dict) -> tuple[list[tuple], int]:
        panel = JOBS["stream_panel_updates"](
            spark, tables.add("coded_productivity", *rows).path, tables.path
        )
        return collect_rows(panel, "country", "value"), len(
            output.table("quarterly_panel").current()
        )

    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    tables.add(
        "area_codes", {"code": "AA", "label": "Aland"}, {"code": "BB", "label": "Aland"}
    )
    output = JobOutput(spark, tables.path)
    invalid_row = productivity("Q5", None)
    initial_row = productivity("2020-Q1", 90.0, "2024-06-01")
    assert ingest_batch(initial_row, invalid_row) == ([("Aland", 90)], 2)
    assert ingest_batch(
        initial_row,
        productivity("2020-Q1", 95.0, "2024-01-01", geo="BB"),
        invalid_row,
        invalid_row,
    ) == ([("Aland", 90)], 2)
    assert ingest_batch(productivity("2020-Q1", None, "2024-07-01", geo="BB")) == (
        [("Aland", None)],
        3,
    )
    assert collect_rows(
        output.quarantined("streamed_coded_productivity"), "time_period", "copies"
    ) == [("Q5", 3)]
    assert (
        len(list(Path(tables.path).glob("**/_checkpoint"))) == 1
    ), "one query should feed both tables"


def test_rebuilt_panel_is_not_visible_until_published(spark, tables):
    tables.add("quarterly_panel", *series("Old", "2020 Q1", [1.0]))
    tables.add("coded_productivity", productivity("2020-Q1", 9.0))
    for _ in range(2):
        report = build.diff_rebuilt_panel(spark, tables.path, tables.path)
        assert sorted(collect_rows(report, "country", "status")) == [
            ("AA", "new"),
            ("Old", "dropped"),
        ]
        assert collect_rows(load(spark, tables.path, "quarterly_panel"), "country") == [
            ("Old",)
        ]
    build.publish_candidate(spark, tables.path)
    assert collect_rows(load(spark, tables.path, "quarterly_panel"), "country") == [
        ("AA",)
    ]


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_resumes_with_out_of_order_input(
    spark, messy_dir, tables, out_dir, name
):
    for table in ("quarterly_panel", "area_codes"):
        tables.add(table, *brute_force.read(messy_dir, table))
    rows = brute_force.read(messy_dir, STREAM_INPUT_TABLES[name])
    rows.sort(
        key=lambda row: row.get("last_update") or row["released_on"], reverse=True
    )
    for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        JOBS[name](spark, tables.add(STREAM_INPUT_TABLES[name], *batch).path, out_dir)
    assert_same_rows(
        JOBS[name](spark, tables.path, out_dir),
        brute_force.compute_expected_rows(name, messy_dir),
    )


@pytest.mark.parametrize(
    "name", sorted(STREAM_INPUT_TABLES.keys() - {"stream_drop_redeliveries"})
)
def test_stream_applies_interrupted_batch_exactly_once(spark, messy_dir, out_dir, name):
    for folder, half_written in (("000002", True), ("000003", False)):
        with stop_at(folder, half_written=half_written):
            JOBS[name](spark, messy_dir, out_dir)
    assert_same_rows(
        JOBS[name](spark, messy_dir, out_dir),
        brute_force.compute_expected_rows(name, messy_dir),
    )


def test_deduplicated_archive_recovers_from_failed_batch(spark, tables, out_dir):
    for month in (1, 2, 3):
        new_version = productivity("2020-Q2", 2.0, f"2024-0{month}-01")
        tables.add("coded_productivity", productivity("2020-Q1", 1.0), new_version)
    last_file = max(Path(tables.path, "coded_productivity.parquet").iterdir())
    content = last_file.read_bytes()
    last_file.write_bytes(content[:-10])
    with pytest.raises(StreamingQueryException):
        JOBS["stream_drop_redeliveries"](spark, tables.path, out_dir)
    last_file.write_bytes(content)
    archive = JOBS["stream_drop_redeliveries"](spark, tables.path, out_dir)
    assert sorted(collect_rows(archive, "obs_value")) == [(1,), (2,), (2,), (2,)]


def test_late_arriving_version_can_retract_alert(spark, tables, out_dir):
    def get_alert_months() -> list[int]:
        return [
            row[2].month
            for row in collect_rows(
                JOBS["stream_base_year_alerts"](spark, tables.path, out_dir)
            )
        ]

    tables.add(
        "coded_gva",
        gva("2020-Q1", 1.0, "2024-01-01"),
        gva("2020-Q1", 2.0, "2024-03-01"),
    )
    assert get_alert_months() == [3]
    tables.add("coded_gva", gva("2020-Q1", 2.0, "2024-02-01"))
    assert get_alert_months() == [2]


def test_streams_quarantine_bad_input_once(spark, tables, out_dir):
    tables.add("coded_gva", gva("2020-Q5", 1.0)).add(
        "release_files", make_file_row(1, "per_hour", "")
    )
    for _ in range(2):
        JOBS["stream_latest_observations"](spark, tables.path, out_dir)
        JOBS["stream_release_ingest"](spark, tables.path, out_dir)
    output = JobOutput(spark, out_dir)
    assert collect_rows(output.quarantined("streamed_coded_gva"), "reason") == [
        ("bad_period",)
    ]
    assert collect_rows(output.quarantined("streamed_releases"), "reason") == [
        ("empty",)
    ]


def test_single_file_source_is_streamed_once_in_batches_and_fails_if_modified(
    spark, sample_root, tmp_path, out_dir
):
    source_file = shutil.copyfile(
        sample_root / "sf0.001" / "coded_gva.parquet", tmp_path / "coded_gva.parquet"
    )
    first_run = collect_rows(
        JOBS["stream_feed_activity"](spark, str(tmp_path), out_dir)
    )
    assert_same_rows(
        JOBS["stream_feed_activity"](spark, str(tmp_path), out_dir), first_run
    )
    assert len(JobOutput(spark, out_dir).table("activity").current()) == 3
    assert list(
        Path(out_dir).glob("activity/_checkpoint/state/**/*.changelog")
    ), "state should be in RocksDB"
    source_file.touch()
    with pytest.raises(ValueError, match="has changed"):
        JOBS["stream_feed_activity"](spark, str(tmp_path), out_dir)
