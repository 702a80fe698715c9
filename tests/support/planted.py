"""Generate small synthetic tables with a known signal for the models to recover, plus edge-case rows as noise."""

from __future__ import annotations

import numpy as np

from indexpanel.model import GVA, OUTPUT_PER_HOUR, TOTAL
from tests.support.tables import ABSENT, InputTables, gva, label, series

_NUM_QUARTERS = 68


def populate_tables(tables: InputTables) -> InputTables:
    rng = np.random.default_rng(0)
    return tables.add("quarterly_panel", *_make_panel_rows(rng)).add(
        "coded_gva", *_make_feed_rows(rng)
    )


def _make_panel_rows(rng: np.random.Generator) -> list[dict]:
    """Generate six clusters of countries whose productivity growth is autocorrelated and drives their GVA."""
    cluster_growth = np.zeros((6, _NUM_QUARTERS))
    for t in range(1, _NUM_QUARTERS):
        cluster_growth[:, t] = 0.8 * cluster_growth[:, t - 1] + rng.normal(0, 0.6, 6)

    rows = series("All null", "2022 Q1", [None] * 12) + series(
        "Flat", "2009 Q1", [5.0] * _NUM_QUARTERS
    )
    for country_idx in range(36):
        growth = cluster_growth[country_idx % 6] + rng.normal(0, 0.2, _NUM_QUARTERS)
        for variable, rates in (
            (OUTPUT_PER_HOUR, growth),
            (GVA, growth + rng.normal(0, 0.2, _NUM_QUARTERS)),
        ):
            levels = (100 * np.cumprod(1 + rates / 100)).tolist()
            if country_idx >= 24:
                for i, anomaly in zip(
                    rng.choice(_NUM_QUARTERS, 5), [None, 0.0, ABSENT, -50.0, 1000.0]
                ):
                    levels[i] = anomaly
            rows += series(f"Land {country_idx}", "2009 Q1", levels, TOTAL, variable)
    return rows + rows[::17] + [{**row, "value": None} for row in rows[::23]]


def _make_feed_rows(rng: np.random.Generator) -> list[dict]:
    """Generate first estimates and later revisions with a per-area bias."""
    rows = [gva("2025-Q5", 1.0), gva("2025-Q1", 100.0, "2025-05-01", geo="Only once")]
    for area, bias in enumerate(rng.normal(0.5, 0.5, 12)):
        for period in range(2022 * 4, 2025 * 4 + 3):
            revised = 100 + bias + rng.normal(0, 0.1)
            for lag, value in [
                (1, 100.0),
                (1, 99.0),
                (2, revised),
                (2, revised),
                (3, None),
                (4, 0.0),
            ]:
                year, quarter_index = divmod(period + lag, 4)
                rows.append(
                    gva(
                        label(period),
                        value,
                        f"{year}-{quarter_index * 3 + 2:02d}-01",
                        geo=f"A{area}",
                    )
                )
    return rows
