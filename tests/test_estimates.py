"""Test that approximations and model outputs stay within their error bounds and do not leak future data."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from indexpanel.model import GVA, OUTPUT_PER_HOUR
from indexpanel.operators.clustering import cluster
from indexpanel.operators.neighbours import find_nearest_neighbours
from indexpanel.plans import forecasts, growth, peers, revisions, trends
from tests.support import brute_force, planted
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import ABSENT, InputTables, label, series


@pytest.fixture(scope="module", params=["sample", "planted"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    return (
        sample_dir
        if request.param == "sample"
        else planted.populate_tables(
            InputTables(tmp_path_factory.mktemp("planted"))
        ).path
    )


def _load_growth_paths(data_dir: str) -> dict[str, np.ndarray]:
    levels = {
        country: np.array(
            [points.get(period) or 0 for period in range(2009 * 4 + 3, 2020 * 4)]
        )
        for country, points in brute_force.load_country_levels(data_dir).items()
    }
    return {
        name: np.clip((row[1:] / row[:-1] - 1) * 100, -5, 5)
        for name, row in levels.items()
        if (row > 0).all()
    }


def _make_paths_df(spark, paths: dict[str, np.ndarray]):
    return spark.createDataFrame(
        pa.table(
            {"name": list(paths), "path": [path.tolist() for path in paths.values()]}
        )
    )


def _recall(
    neighbour_rows: list[tuple], paths: dict[str, np.ndarray], k: int = 5
) -> float:
    """Validate the neighbour rows and return recall@k against an exact search."""
    matrix = np.array(list(paths.values()))
    k = min(k, len(paths) - 1)
    neighbours_by_name, hits = defaultdict(list), 0
    for name, position, peer, distance in sorted(neighbour_rows):
        assert peer != name and position == len(neighbours_by_name[name]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(paths[name] - paths[peer]), abs=1e-9
        )
        neighbours_by_name[name].append((distance, peer))
    for name, path in paths.items():
        assert (
            neighbours_by_name[name] == sorted(set(neighbours_by_name[name]))
            and len(neighbours_by_name[name]) == k
        )
        kth_distance = np.sort(np.linalg.norm(matrix - path, axis=1))[k]
        hits += sum(
            distance <= kth_distance + 1e-9 for distance, _ in neighbours_by_name[name]
        )
    return hits / len(neighbour_rows)


def test_similar_countries_meets_recall_threshold(spark, data_dir):
    assert (
        _recall(
            collect_rows(peers.similar_countries(spark, data_dir)),
            _load_growth_paths(data_dir),
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("spread_of_groups", "leaf_size", "required"),
    [(0, 150, 0.97), (2, 150, 0.97), (0, 3000, 1)],
    ids=["shapeless", "grouped", "exact"],
)
def test_neighbour_search_maintains_recall_with_duplicate_points(
    spark, spread_of_groups, leaf_size, required
):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(3000, 20))
        + spread_of_groups * rng.normal(size=(12, 20))[np.arange(3000) % 12]
    )
    matrix[:1000] = matrix[0]
    paths = {f"point {i}": path for i, path in enumerate(matrix)}
    neighbours_df = find_nearest_neighbours(
        _make_paths_df(spark, paths), "name", 5, leaf_size=leaf_size
    )
    assert _recall(collect_rows(neighbours_df), paths) >= required


def test_neighbour_search_comparisons_scale_subquadratically(spark, sample_root):
    sample_paths = np.array(
        list(_load_growth_paths(str(sample_root / "sf0.01")).values())
    )
    rng = np.random.default_rng(0)
    comparison_counts = []
    for count in (1500, 15_000):
        matrix = rng.multivariate_normal(
            sample_paths.mean(axis=0), np.cov(sample_paths.T), count
        )
        comparisons = spark.sparkContext.accumulator(0)
        points_df = _make_paths_df(spark, dict(zip(map(str, range(count)), matrix)))
        neighbours_df = find_nearest_neighbours(
            points_df, "name", 5, comparisons=comparisons
        )
        kth_distances = [
            np.partition(np.linalg.norm(matrix - path, axis=1), 5)[5]
            for path in matrix[:300]
        ]
        sampled_rows = [
            (int(name), distance)
            for name, distance in collect_rows(neighbours_df, "name", "distance")
            if int(name) < 300
        ]
        assert (
            len(sampled_rows) == 1500
            and np.mean(
                [distance <= kth_distances[i] + 1e-9 for i, distance in sampled_rows]
            )
            >= 0.97
        )
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < 18 * comparison_counts[0]


@pytest.mark.parametrize("count", [1, 2, 4, 7])
def test_neighbour_search_is_exact_on_small_inputs_with_duplicates(spark, count):
    paths = {f"point {i}": np.array([float(i % 2), 0.0]) for i in range(count)}
    result_rows = collect_rows(
        find_nearest_neighbours(_make_paths_df(spark, paths), "name", 5)
    )
    assert result_rows == [] if count == 1 else _recall(result_rows, paths) == 1


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    paths = _load_growth_paths(data_dir)
    result_rows = sorted(collect_rows(peers.cluster_growth_paths(spark, data_dir)))
    names, cluster_ids, distances = map(np.array, zip(*result_rows))
    assert names.tolist() == sorted(paths) and set(cluster_ids) == set(range(6))

    matrix = np.array([paths[name] for name in names])
    centroids = [
        matrix[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)
    ]
    centroid_distances = np.array(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        centroid_distances[cluster_ids, np.arange(len(names))], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=0) == cluster_ids).mean() >= 0.98
    assert (distances**2).sum() <= 0.75 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assert_same_rows(peers.cluster_growth_paths(spark, data_dir), result_rows)


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_each_distinct_point_gets_own_cluster_when_most_points_are_duplicates(
    spark, distinct
):
    x_coords = [0.0] * 200 + [0.01, 0.02, 0.03, 0.04, 1000.0][: distinct - 1]
    paths = {f"point {i}": np.array([x, 1.0]) for i, x in enumerate(x_coords)}
    result_rows = collect_rows(
        cluster(_make_paths_df(spark, paths), 6), "cluster", "distance"
    )
    assert len({cluster_id for cluster_id, _ in result_rows}) == distinct
    assert max(distance for _, distance in result_rows) < 1e-9


def test_growth_quantile_rank_error_is_within_one_percent(spark, data_dir):
    rates_by_group = defaultdict(list)
    for (_, _, variable), points in brute_force.load_panel_series(data_dir).items():
        for period, value in brute_force.growth(points).items():
            rates_by_group[variable, label(period)].append(value)
    result_rows = collect_rows(growth.approx_growth_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in result_rows) == sorted(
        (*key, len(values)) for key, values in rates_by_group.items()
    )
    for variable, quarter, count, *quantiles in result_rows:
        sorted_rates = sorted(rates_by_group[variable, quarter])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            rank_bounds = np.floor((probability - 0.01) * count), np.ceil(
                (probability + 0.01) * count
            )
            low, high = np.clip(rank_bounds, 1, count).astype(int)
            assert (
                sorted_rates[low - 1] - 1e-9 <= value <= sorted_rates[high - 1] + 1e-9
            )


def test_feed_coverage_distinct_counts_are_within_two_percent(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in brute_force.read(data_dir, "coded_gva"):
        for month in ("all", f"{row['fetched_at']:%Y-%m}"):
            rows_by_month[month].append(
                (
                    row["geo"],
                    row["unit"],
                    row["s_adj"],
                    row["nace_r2"],
                    row["time_period"],
                )
            )
    result_rows = collect_rows(revisions.approx_feed_coverage(spark, data_dir))
    assert sorted(row[:2] for row in result_rows) == sorted(
        (month, len(rows)) for month, rows in rows_by_month.items()
    )
    for month, _, *estimates in result_rows:
        exact_counts = [
            len({row[:key_length] for row in rows_by_month[month]})
            for key_length in (1, 4, 5)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.02, abs=1)


def _capped_mean_absolute_error(actual, predicted) -> float:
    return np.minimum(np.abs(np.array(actual) - predicted), 5).mean()


def _median_before_2023(rates) -> float:
    return np.median(
        [
            value
            for points in rates
            for period, value in points.items()
            if period < 2023 * 4
        ]
    )


def test_forecasts_beat_median_baseline_on_holdout_quarters(spark, data_dir):
    rates = {
        key: brute_force.growth(points)
        for key, points in brute_force.load_panel_series(data_dir).items()
    }
    result_rows = collect_rows(forecasts.forecast_growth(spark, data_dir))
    holdout_keys = [
        (key, period)
        for key, points in rates.items()
        for period in points
        if period >= 2023 * 4 and period - 1 in points
    ]
    assert_same_rows(
        [row[:5] for row in result_rows],
        [(*key, label(period), rates[key][period]) for key, period in holdout_keys],
    )
    *_, actual, predicted = zip(*result_rows)
    assert _capped_mean_absolute_error(
        actual, predicted
    ) <= 0.95 * _capped_mean_absolute_error(actual, _median_before_2023(rates.values()))


def test_nowcasts_beat_median_baseline_on_holdout_quarters(spark, data_dir):
    per_hour_rates, gva_rates = (
        {
            name: brute_force.growth(points)
            for name, points in brute_force.load_country_levels(
                data_dir, variable
            ).items()
        }
        for variable in (OUTPUT_PER_HOUR, GVA)
    )
    result_rows = collect_rows(forecasts.nowcast_output_per_hour(spark, data_dir))
    holdout_keys = [
        (name, period)
        for name in per_hour_rates
        for period in per_hour_rates[name]
        if period >= 2023 * 4 and period in gva_rates.get(name, ())
    ]
    assert_same_rows(
        [row[:4] for row in result_rows],
        [
            (name, label(period), gva_rates[name][period], per_hour_rates[name][period])
            for name, period in holdout_keys
        ],
    )
    *_, actual, predicted = zip(*result_rows)
    assert _capped_mean_absolute_error(
        actual, predicted
    ) <= 0.7 * _capped_mean_absolute_error(
        actual, _median_before_2023(per_hour_rates.values())
    )


def test_predicted_revisions_beat_first_estimate_baseline(spark, data_dir):
    versions_by_key = defaultdict(dict)
    for row in brute_force.read(data_dir, "coded_gva"):
        period = brute_force.period(row["time_period"]) or 0
        if (
            (row["unit"], row["s_adj"]) == ("CLV_I20", "SCA")
            and (row["obs_value"] or 0) > 0
            and period >= 2025 * 4
        ):
            versions = versions_by_key[row["geo"], row["nace_r2"], label(period)]
            versions[row["last_update"]] = max(
                row["obs_value"], versions.get(row["last_update"], 0)
            )
    result_rows = collect_rows(forecasts.predict_revisions(spark, data_dir))
    expected = [
        (*key, versions[min(versions)], versions[max(versions)])
        for key, versions in versions_by_key.items()
        if len(versions) > 1
    ]
    assert_same_rows([row[:5] for row in result_rows], expected)
    first, latest, predicted = np.array([row[3:] for row in result_rows]).T
    assert (
        np.abs(predicted / latest - 1).mean()
        <= 0.95 * np.abs(first / latest - 1).mean()
    )


@pytest.mark.parametrize(
    ("job", "known_in_the_quarter"),
    [(forecasts.forecast_growth, None), (forecasts.nowcast_output_per_hour, GVA)],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_root, tables, job, known_in_the_quarter
):
    original_dir = str(sample_root / "sf0.001")
    rows = brute_force.read(original_dir, "quarterly_panel")
    for row in rows:
        was_known = row["quarter"] < 2023 or (
            row["quarter"] == 2023 and row["variable"] == known_in_the_quarter
        )
        if row["value"] and not was_known:
            row["value"] *= 1.03

    def predict_first_quarter(data_dir: str):
        return job(spark, data_dir).filter("quarter = '2023 Q1'").drop("actual_pct")

    assert_same_rows(
        predict_first_quarter(tables.add("quarterly_panel", *rows).path),
        collect_rows(predict_first_quarter(original_dir)),
    )


def test_predicted_revisions_ignore_later_versions_of_holdout_quarters(
    spark, sample_root, tables
):
    original_dir = str(sample_root / "sf0.001")
    rows = brute_force.read(original_dir, "coded_gva")
    first_seen = {}
    for row in sorted(rows, key=lambda row: row["last_update"]):
        period = brute_force.period(row["time_period"]) or 0
        key = (row["unit"], row["s_adj"], row["geo"], row["nace_r2"], period)
        if (
            row["obs_value"]
            and period >= 2025 * 4
            and first_seen.setdefault(key, row["last_update"]) < row["last_update"]
        ):
            row["obs_value"] *= 1.03
    perturbed_df = forecasts.predict_revisions(
        spark, tables.add("coded_gva", *rows).path
    )
    assert_same_rows(
        perturbed_df.drop("latest_estimate"),
        collect_rows(
            forecasts.predict_revisions(spark, original_dir).drop("latest_estimate")
        ),
    )


def test_smooth_trend_preserves_linear_series_and_interpolates_gaps(
    spark, tables: InputTables
):
    tables.add(
        "quarterly_panel",
        *series("Aland", "2020 Q1", [None, 10.0, ABSENT, None, 16.0, 18.0, None]),
    )
    tables.add("quarterly_panel", *series("Too short", "2020 Q1", [1.0, None, 2.0]))
    expected = [
        ("2020 Q2", 10.0, 10.0),
        ("2020 Q3", None, 12.0),
        ("2020 Q4", None, 14.0),
    ]
    expected += [("2021 Q1", 16.0, 16.0), ("2021 Q2", 18.0, 18.0)]
    assert_same_rows(
        trends.smooth_trend(spark, tables.path).select("quarter", "value", "trend"),
        expected,
    )


def test_fixed_effects_are_fitted_per_connected_component(spark, tables: InputTables):
    early_rows = series("Aland", "2000 Q1", [100.0, 101.0, 103.0, 102.0]) + series(
        "Bland", "2000 Q3", [50.0, 52.0, 51.0]
    )
    late_rows = series("Cland", "2010 Q1", [10.0, 11.0, 11.5]) + series(
        "Dland", "2015 Q1", [10.0, 10.4]
    )
    tables.add("quarterly_panel", *early_rows, *late_rows)
    expected = brute_force.country_quarter_effects(tables.path)
    assert_same_rows(trends.country_quarter_effects(spark, tables.path), expected)
