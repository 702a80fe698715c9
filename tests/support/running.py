"""Helpers for running small jobs concurrently and inspecting their query plans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from indexpanel.catalog import JOBS
from tests.support.compare import collect_rows

_MAX_CONCURRENT_JOBS = 4


class JobRunner(ThreadPoolExecutor):
    """Thread pool that prefetches job results for upcoming tests, since one small job leaves most cores idle."""

    def __init__(self, spark: SparkSession):
        super().__init__(max_workers=_MAX_CONCURRENT_JOBS)
        self._spark = spark
        self._started: dict[tuple[str, str], Future] = {}

    def run(
        self, name: str, data_dir: str, queue: Sequence[str]
    ) -> tuple[DataFrame, list[tuple]]:
        """Return a job's DataFrame and collected rows. ``queue`` lists the jobs in the order they will be requested."""
        for queued_name in queue[queue.index(name) :][:_MAX_CONCURRENT_JOBS]:
            if (queued_name, data_dir) not in self._started:
                self._started[queued_name, data_dir] = self.submit(
                    self._compute, queued_name, data_dir
                )
        return self._started.pop((name, data_dir)).result()

    def _compute(self, name: str, data_dir: str) -> tuple[DataFrame, list[tuple]]:
        result = JOBS[name](self._spark, data_dir)
        return result, collect_rows(result)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(result: DataFrame) -> str:
    """Return the final physical plan if the query has been executed, otherwise the initial plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def before_each_action(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before it is checkpointed, saved or collected to Arrow.

    A job may return only a read of its materialised output, which hides the upstream plan.
    """

    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            inspect(instance._df if isinstance(instance, DataFrameWriter) else instance)
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in (
            (ClassicDataFrame, "checkpoint"),
            (ClassicDataFrame, "toArrow"),
            (DataFrameWriter, "save"),
        ):
            patches.enter_context(
                patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    plans = []
    with before_each_action(lambda df: plans.append(get_physical_plan(df))):
        yield plans


def assert_scalable(result: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested-loop join, row-at-a-time Python UDF or single-partition sort."""
    single_partition_sort = r"Sort .*\n(.*QueryStage.*\n)?.*Exchange SinglePartition"
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{single_partition_sort}",
        get_physical_plan(result),
    )
