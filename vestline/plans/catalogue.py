"""Discover named queries and load the reference SQL available for many of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from vestline.plans import (
    contracts,
    curves,
    feeds,
    liabilities,
    quotes,
    trial_runs,
    trial_streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("vestline.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)\n", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            quotes,
            curves,
            contracts,
            liabilities,
            trial_runs,
            trial_streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return DuckDB reference SQL by query name. Used in tests, it favours clarity over speed."""
    return {
        entry.name.removesuffix(".sql"): prepend_views(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(_SQL_DIR.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }


def prepend_views(statement: str) -> str:
    """Prepend the shared views listed in the statement's ``-- Uses:`` line as CTEs."""
    views = _resolve_view_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if views else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    views = {}
    for dependencies in _USES_PATTERN.findall(statement):
        for name, _, alias in (
            entry.partition(" AS ") for entry in dependencies.split(", ")
        ):
            view_sql = (_SQL_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {alias or name: view_sql}
    return views
