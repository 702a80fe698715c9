"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from indexpanel.plans import (
    accounts,
    build,
    charts,
    comparisons,
    dashboard,
    feed_checks,
    file_checks,
    forecasts,
    growth,
    harmonise,
    ingest,
    maintain,
    menus,
    panel_checks,
    peers,
    rebasing,
    releases,
    report,
    reshaping,
    revisions,
    table_checks,
    trends,
)
from indexpanel.streaming import feeds as feed_streams
from indexpanel.streaming import releases as release_streams

# Listed in pipeline order, upstream first.
MODULES = (
    ingest,
    table_checks,
    feed_checks,
    file_checks,
    harmonise,
    build,
    maintain,
    panel_checks,
    dashboard,
    charts,
    menus,
    rebasing,
    growth,
    reshaping,
    accounts,
    comparisons,
    report,
    releases,
    revisions,
    trends,
    peers,
    forecasts,
    feed_streams,
    release_streams,
)

# A job is any public function defined in these modules whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
