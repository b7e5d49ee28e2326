"""Reference DuckDB queries that define each job's expected output under the default settings.

The ``sql`` directories next to the jobs contain one file per result. The queries use whole-series windows and no
chunking, which keeps them short and makes them an independent check on the jobs. A ``-- uses: a, b`` line declares
a file's dependencies, and ``$features`` is a placeholder for the list of feature names.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from wattloom.feeds import all_features
from wattloom.settings import DEFAULTS


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file
        for package in ("plans", "streaming")
        for file in (files("wattloom") / package / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql, queries = _load_sql_files()[name], {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql}


def definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    features = ", ".join(f"'{feature}'" for feature in all_features(DEFAULTS))
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("$features", features)
