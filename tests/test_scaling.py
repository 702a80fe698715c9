"""Scalability checks on physical plans: skew handling, shuffles, broadcasts and partitioning."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    sin,
    spark_partition_id,
    when,
)

from indexpanel import runtime
from indexpanel.catalog import JOBS
from indexpanel.operators.codes import recode
from indexpanel.operators.joins import salted_join, upsert_by_key, with_group_summary
from indexpanel.operators.ranking import rank_within_group
from indexpanel.operators.rebase import rebase_rows
from indexpanel.operators.selections import Selection
from indexpanel.plans import build, dashboard
from indexpanel.sources.files import newest
from indexpanel.sources.tables import load
from indexpanel.streaming.buckets import BucketedTable
from indexpanel.streaming.repeats import deduplicate_stream
from tests.support.brute_force import EXACT_JOBS, compute_expected_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.running import (
    assert_scalable,
    before_each_action,
    configured,
    executed_plans,
    get_physical_plan,
)
from tests.support.tables import gva, productivity

# Simulate terabyte-scale behaviour on a few megabytes: disable broadcast joins and split skewed partitions.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one ``name``."""
    name = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    return spark.range(150_000, numPartitions=16).select(
        "id", name.alias("name"), sin("id").alias("value")
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_summary(df, ["name"], F.max("value")),
        lambda df: recode(
            df,
            "name",
            "label",
            df.select(col("name").alias("code"), lit("x").alias("label")),
        ),
    ],
    ids=["with_group_summary", "recode"],
)
def test_summary_join_splits_skewed_partition(spark, hot_rows, operator):
    with configured(spark, LARGE_SCALE_CONFIG):
        result = operator(hot_rows)
        assert result.toArrow().num_rows == 150_000
        assert "skew=true" in get_physical_plan(result)


def _largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_key_across_partitions(hot_rows):
    joined = salted_join(hot_rows, hot_rows.groupBy("name").count(), ["name"], ["id"])
    assert joined.count() == 150_000 and _largest_partition_share(joined) < 0.2


def test_rebase_salts_duplicate_rows_when_bases_exceed_broadcast_threshold(
    spark, hot_rows, monkeypatch
):
    df = hot_rows.select(
        "name",
        when(col("name") == "hot", 1.0).otherwise(col("value") + 2).alias("value"),
    )
    expected = collect_rows(rebase_rows(df, ["name"], lit(True)))
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("indexpanel.operators.joins.HOT_KEY_ROWS", 1000)
    with configured(
        spark, {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": "false"}
    ):
        rebased = rebase_rows(df, ["name"], lit(True))
        assert _largest_partition_share(rebased) < 0.1
        assert_same_rows(rebased, expected)


def test_ranks_are_exact_when_group_spans_many_partitions(spark, hot_rows):
    order_by = [desc(F.round("value", 1)), "id"]
    window = Window.partitionBy("name")
    expected = hot_rows.select(
        "id", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        ranked = collect_rows(
            rank_within_group(hot_rows, ["name"], order_by),
            "id",
            "position",
            "group_size",
        )
    assert sorted(ranked) == sorted(collect_rows(expected))


@pytest.mark.parametrize(
    "name",
    [
        "query_quarterly",
        "compare_selections",
        "attach_series",
        "gap_to_benchmark",
        "quarterly_league",
        "growth_league",
        "validate_feed_rows",
        "harmonise_coded_gva",
        "upsert_quarterly_panel",
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", -1)
    with configured(spark, LARGE_SCALE_CONFIG):
        result = JOBS[name](spark, messy_dir)
        assert_same_rows(result, compute_expected_rows(name, messy_dir))
        # Only hot key hashes may be broadcast, since there are few of them at any scale.
        assert all(
            "_hot_hash" in join
            for join in re.findall(r"Broadcast\w+Join.*", get_physical_plan(result))
        )


@pytest.mark.parametrize(
    "name", ["feed_version_history", "revision_profile", "stream_base_year_alerts"]
)
def test_results_are_unchanged_when_version_history_exceeds_task_limit(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr("indexpanel.operators.vintages._VERSIONS_PER_TASK", 0)
    with configured(spark, LARGE_SCALE_CONFIG):
        assert_same_rows(
            JOBS[name](spark, messy_dir), compute_expected_rows(name, messy_dir)
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("growth_qoq", 2),
        ("rolling_year_growth", 2),
        ("dip_recovery", 2),
        ("growth_outliers", 2),
        ("smooth_trend", 2),
        ("join_measures", 1),
        ("rebase_wide", 1),
        ("growth_wide", 1),
        ("release_headline", 1),
    ],
)
def test_per_series_transformations_share_shuffles(spark, small_dir, name, shuffles):
    assert (
        get_physical_plan(JOBS[name](spark, small_dir)).count("Exchange ") == shuffles
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(EXACT_JOBS)))
def test_approximate_jobs_have_scalable_plans(spark, small_dir, name):
    """Plans for the exact jobs are checked together with their results."""
    with before_each_action(assert_scalable):
        assert_scalable(JOBS[name](spark, small_dir))


def test_superseded_files_are_dropped_before_their_content_is_shuffled(
    spark, small_dir
):
    with configured(spark, LARGE_SCALE_CONFIG):
        post_shuffle, pre_shuffle = get_physical_plan(
            newest(load(spark, small_dir, "workbook_files"))
        ).split("Exchange ")
    assert "Join" not in post_shuffle and "partial_max_by(content" in pre_shuffle


def test_compare_selections_explodes_periods_after_last_shuffle(spark, small_dir):
    with configured(spark, LARGE_SCALE_CONFIG):
        post_shuffle, _, pre_shuffle = get_physical_plan(
            dashboard.compare_selections(spark, small_dir)
        ).partition("Exchange ")
    explode_pattern = r"Generate explode.*\[period#"
    assert re.search(explode_pattern, post_shuffle) and not re.search(
        explode_pattern, pre_shuffle
    )


@pytest.mark.parametrize("name", ["export_selections", "publish_dashboard_charts"])
def test_exports_explode_periods_after_last_shuffle_and_sort(spark, small_dir, name):
    with configured(spark, LARGE_SCALE_CONFIG), executed_plans() as plans:
        JOBS[name](spark, small_dir)
    explode_pattern = re.compile(r"Generate .*\bperiod#\d+\]\n")
    [(post_explode, _)] = map(
        explode_pattern.split, filter(explode_pattern.search, plans)
    )
    assert "Exchange" not in post_explode and "Sort" not in post_explode


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("stream_rebased_growth", "coded_productivity", productivity),
        ("stream_base_year_alerts", "coded_gva", gva),
    ],
)
def test_single_series_batch_reads_one_bucket(
    spark, tables, out_dir, monkeypatch, name, table, row
):
    JOBS[name](
        spark,
        tables.add(table, *[row("2020-Q1", 1.0, geo=f"G{i}") for i in range(99)]).path,
        out_dir,
    )
    input_files = []
    original_lookup = BucketedTable.with_stored_series

    def spy_lookup(bucketed_table, batch):
        input_files.extend((df := original_lookup(bucketed_table, batch)).inputFiles())
        return df

    monkeypatch.setattr(BucketedTable, "with_stored_series", spy_lookup)
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        result = JOBS[name](
            spark,
            tables.add(table, row("2020-Q1", 2.0, "2024-02-01", geo="G7")).path,
            out_dir,
        )
    assert (
        len(re.findall(r"bucket=\d-of-8", " ".join(input_files)))
        == 1
        == result.filter("geo = 'G7'").count()
    )


def test_stream_is_deduplicated_within_partitions_before_shuffle(hot_rows, monkeypatch):
    monkeypatch.setattr(type(hot_rows), "dropDuplicates", lambda df: df)
    assert (
        deduplicate_stream(hot_rows.select("name")).filter("name = 'hot'").count()
        == hot_rows.rdd.getNumPartitions()
    )


def test_single_selection_filters_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        dashboard.query_quarterly(spark, small_dir, selection=Selection(["UK", "US"]))
    )
    [pushed_filters] = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(country, [UK,US])",
            "EqualTo(industry,Total)",
            "EqualTo(variable,",
        )
    )


def test_reading_one_measure_prunes_partitions(spark, small_dir, out_dir):
    all_panels = build.store_and_load_panels(spark, small_dir, out_dir)
    measure_panel = build.read_panels(
        spark, out_dir, freq="Q", variable="Output Per Hour"
    )
    assert re.search(
        r"PartitionFilters: [^\]]*= Q\)[^\]]*= Output-Per-Hour_",
        get_physical_plan(measure_panel),
    )
    assert_same_rows(
        measure_panel, collect_rows(all_panels.filter("variable = 'Output Per Hour'"))
    )


def test_checkpoint_path_uses_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_checkpoint_path(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session)


def test_fuzzy_name_join_finds_all_matches_without_broadcast(spark, tables):
    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "a", "l"]) + name[pos + rng.randrange(2) :]
            )
        return name

    # Generate similar synthetic names, some with a long common prefix, then inject typos.
    rng = random.Random(1)
    prefixes = ["", "", "Federal Democratic Republic of "] * 20
    labels = [
        prefix + "".join(rng.choices("almor", k=rng.randrange(4, 12)))
        for prefix in prefixes
    ]
    tables.add(
        "area_codes",
        *[{"code": f"X{i}", "label": label} for i, label in enumerate(labels)],
    )
    tables.add(
        "typed_areas",
        *[
            {"record_id": i, "area": add_typos(label)}
            for i, label in enumerate(labels * 3)
        ],
    )
    with executed_plans() as plans:
        links = JOBS["link_typed_areas"](spark, tables.path)
    assert_same_rows(links, compute_expected_rows("link_typed_areas", tables.path))
    assert set(collect_rows(links, "edits")) == {(0,), (1,), (2,), (None,)}
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize("hot_key_rows", [20, 1_000_000])
@pytest.mark.parametrize(
    ("bytes_per_task", "needs_more_tasks"), [(200, True), (1 << 20, False)]
)
def test_rebase_avoids_sort_when_bases_exceed_broadcast_threshold(
    spark, messy_dir, monkeypatch, hot_key_rows, bytes_per_task, needs_more_tasks
):
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("indexpanel.operators.joins.HOT_KEY_ROWS", hot_key_rows)
    monkeypatch.setattr(
        "indexpanel.operators.joins.SUMMARY_BYTES_PER_TASK",
        bytes_per_task,
        raising=False,
    )
    with configured(spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "2"}):
        rebased = JOBS["rebase_quarterly"](spark, messy_dir)
        assert_same_rows(rebased, compute_expected_rows("rebase_quarterly", messy_dir))
        assert "Sort " not in get_physical_plan(rebased)
        assert (rebased.rdd.getNumPartitions() > 2) == needs_more_tasks


@pytest.fixture
def large_files(spark, monkeypatch):
    """Lower the size thresholds so a few kilobytes of input need more than the session's two shuffle partitions."""
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 1 << 10, raising=False)
    monkeypatch.setattr(runtime, "_MOST_PARTITIONS", 16, raising=False)
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", -1)
    with configured(spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "2"}):
        yield


def _count_series_partitions(plan: str) -> int:
    exchange_pattern = (
        r"Exchange hashpartitioning\(country#\d+, industry#\d+, variable#\d+, (\d+)\)"
    )
    return max(map(int, re.findall(exchange_pattern, plan)), default=0)


@pytest.mark.parametrize("hot_key_rows", [60, 1_000_000])
def test_large_panel_upsert_uses_more_partitions_without_sorting(
    spark, messy_dir, large_files, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("indexpanel.operators.joins.HOT_KEY_ROWS", hot_key_rows)
    with executed_plans() as plans:
        merged = JOBS["upsert_quarterly_panel"](spark, messy_dir)
    assert_same_rows(merged, compute_expected_rows("upsert_quarterly_panel", messy_dir))
    assert max(
        map(_count_series_partitions, plans)
    ) > 2 and "Sort " not in get_physical_plan(merged)


def test_large_table_upsert_preserves_unmatched_null_and_duplicate_keys(
    spark, tmp_path, large_files
):
    schema = "name string, quarter double, value double"
    path = str(tmp_path / "100% a+b")
    unchanged = [
        ("a", 1.0, 1.0),
        ("a", 1.0, 1.0),
        ("a", None, 2.0),
        (None, 2.0, 3.0),
        ("b", 2.0, 4.0),
    ]
    updates = [("a", 2.0, None), ("a", None, 7.0), (None, 2.0, 8.0), ("c", 1.0, 9.0)]
    spark.createDataFrame(
        [*unchanged, ("a", 2.0, 5.0), ("a", 2.0, 6.0)], schema
    ).repartition(7).write.parquet(path)
    merged = upsert_by_key(
        spark.read.parquet(path),
        spark.createDataFrame(updates, schema),
        ["name", "quarter"],
    )
    assert_same_rows(merged, unchanged + updates)


@pytest.mark.parametrize("name", ["rebase_to_period", "growth_qoq"])
def test_large_panel_windows_use_more_partitions(spark, messy_dir, large_files, name):
    result = JOBS[name](spark, messy_dir)
    assert_same_rows(result, compute_expected_rows(name, messy_dir))
    assert (
        _count_series_partitions(get_physical_plan(result)) > 2
        and get_physical_plan(result).count("Exchange ") == 2
    )


@pytest.mark.parametrize("hot_key_rows", [60, 1_000_000])
def test_large_panel_diff_uses_more_partitions(
    spark, messy_dir, large_files, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("indexpanel.operators.joins.HOT_KEY_ROWS", hot_key_rows)
    report = JOBS["diff_rebuilt_panel"](spark, messy_dir)
    assert_same_rows(report, compute_expected_rows("diff_rebuilt_panel", messy_dir))
    assert _count_series_partitions(get_physical_plan(report)) > 2
    assert ("_hot_hash" in get_physical_plan(report)) == (hot_key_rows == 60)


@pytest.mark.parametrize("name", ["harmonise_divisions", "harmonise_period_wide"])
def test_large_workbook_input_uses_more_partitions(spark, messy_dir, large_files, name):
    result = JOBS[name](spark, messy_dir)
    assert_same_rows(result, compute_expected_rows(name, messy_dir))
    [num_partitions] = re.findall(
        r"hashpartitioning\(file_id#\d+L, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(result),
    )
    assert int(num_partitions) > 2


@pytest.mark.parametrize("name", ["join_measures", "country_profile"])
def test_wide_format_results_do_not_depend_on_file_size(
    spark, messy_dir, large_files, name
):
    assert_same_rows(
        JOBS[name](spark, messy_dir), compute_expected_rows(name, messy_dir)
    )
