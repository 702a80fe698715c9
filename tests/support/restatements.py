"""Look up the DuckDB reference SQL for each job that has one."""

from __future__ import annotations

import importlib
import importlib.util

from indexpanel.catalog import JOBS


def _find_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


SQL = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}
