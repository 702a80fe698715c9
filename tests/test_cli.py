"""End-to-end CLI tests, from ingesting downloaded files to querying results."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from indexpanel.catalog import JOBS
from indexpanel.cli import main
from indexpanel.sources.landing import land
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load
from tests.support.compare import collect_rows
from tests.support.tables import make_productivity_release, workbook, years

# Synthetic download in SDMX-CSV format.
DOWNLOAD_CSV = """DATAFLOW,unit,s_adj,na_item,geo,TIME_PERIOD,OBS_VALUE,LAST UPDATE
X,I20,SCA,RLPR_HW,AA,2020-Q1,80,30/01/25 23:00:00
X,I20,SCA,RLPR_HW,AA,2020-Q2,100,
"""


def put(
    inbox: Path, relative_path: str, content: str | bytes, modified: int = 86_400
) -> None:
    file_path = inbox / relative_path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(file_path, (modified, modified))


def test_land_ingests_only_new_or_modified_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    release_path = (
        "release_files/country=007/kind=per_hour/released_on=2025-02-01/per hour.csv"
    )
    put(inbox, release_path, "first é")
    put(
        inbox,
        "workbook_files/country=A/kind=gdp/released_on=2025-02-01/gdp.xlsx",
        workbook({"S": {}}),
    )
    put(inbox, "coded_productivity/released_on=2025-02-01/good.csv", DOWNLOAD_CSV)
    put(inbox, "coded_productivity/released_on=2025-02-01/bad.csv", "<html>")
    assert land(spark, str(inbox), data_dir) == {
        "release_files": 1,
        "workbook_files": 1,
        "coded_productivity": 2,
    }
    put(inbox, release_path, "second", modified=90_000)
    assert land(spark, str(inbox), data_dir) == {
        "release_files": 1,
        "workbook_files": 0,
        "coded_productivity": 0,
    }

    releases_df = load(spark, data_dir, "release_files")
    assert sorted(
        collect_rows(
            releases_df, "file_id", "country", "file_name", "landed_at", "content"
        )
    ) == [
        (1, "007", "per hour.csv", datetime(1970, 1, 2), "first é"),
        (2, "007", "per hour.csv", datetime(1970, 1, 2, 1), "second"),
    ]
    assert collect_rows(load(spark, data_dir, "workbook_files"), "content") == [
        (workbook({"S": {}}),)
    ]
    observations = collect_rows(
        load(spark, data_dir, "coded_productivity"),
        "last_update",
        "time_period",
        "obs_value",
    )
    assert sorted(observations) == [
        (datetime(2025, 1, 30, 23), "2020-Q1", 80),
        (datetime(2025, 2, 1), "2020-Q2", 100),
    ]
    quarantined_df = JobOutput(spark, data_dir).quarantined(
        "coded_productivity_downloads"
    )
    assert collect_rows(quarantined_df, "file_name") == [("bad.csv",)]


@pytest.mark.usefixtures("spark")
def test_land_build_and_select_end_to_end(tmp_path, tables, out_dir, capsys):
    inbox = tmp_path / "inbox"
    for kind in ("per_hour", "per_worker"):
        partition_dir = f"release_files/country=UK/kind={kind}/released_on=2025-02-01"
        put(
            inbox,
            f"{partition_dir}/a.csv",
            make_productivity_release("2020 Q1", [50, 55]),
        )
    put(inbox, "coded_productivity/released_on=2025-02-01/a.csv", DOWNLOAD_CSV)

    main(["land", str(inbox), "--data", tables.path])
    main(["run", "build_quarterly_panel", "--data", tables.path, "--out", tables.path])
    main(
        [
            "select",
            "--data",
            tables.path,
            "--out",
            out_dir,
            "--countries",
            "UK",
            "AA",
            "--view",
            "QoQ",
        ]
    )
    result = pq.read_table(
        capsys.readouterr().out.splitlines()[-1],
        columns=["country", "quarter", "growth_pct"],
    )
    assert result.to_pydict() == {
        "country": ["AA", "UK"],
        "quarter": ["2020 Q2"] * 2,
        "growth_pct": [25, 10],
    }


@pytest.mark.usefixtures("spark")
def test_run_applies_job_parameters_and_filter(tables, capsys):
    tables.add("annual_panel", *years("UK", 2000, [4.0, 5.0]))
    main(
        [
            "run",
            "rebase_annual",
            "--data",
            tables.path,
            "--set",
            "base_year=2000",
            "--where",
            "year > 2000",
        ]
    )
    preview = capsys.readouterr().out
    assert "125.0" in preview and "100.0" not in preview
    main(
        [
            "run",
            "query_annual",
            "--data",
            tables.path,
            "--set",
            'selection={"base_year": 2001}',
        ]
    )
    assert "80.0" in capsys.readouterr().out


def test_jobs_command_lists_and_describes_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for name in JOBS:
        main(["jobs", name])
    assert "--set base_year=2015" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing"], "no job 'nothing'"),
        (["run", "growth_qoq", "--set", "year=1"], "no parameter year"),
        (["run", "growth_qoq", "--set", "year"], "not NAME=VALUE"),
        (["run", "query_annual", "--set", "selection=UK"], "selection=UK"),
        (["select", "--view", "YoY"], "needs a yoy_quarter"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", "unused"])
    assert message in capsys.readouterr().err
