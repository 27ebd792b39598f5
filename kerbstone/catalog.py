"""Discovery of the built-in queries and their reference SQL.

A query is a public function taking `(spark, data_dir)` in the `queries` module of a package in `QUERY_PACKAGES`.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "kerbstone.plans.reports",
    "kerbstone.plans.loading",
    "kerbstone.plans.upkeep",
    "kerbstone.plans.quality",
    "kerbstone.plans.census",
    "kerbstone.plans.geometry",
    "kerbstone.plans.bikes",
    "kerbstone.plans.network",
    "kerbstone.plans.sketches",
    "kerbstone.plans.models",
    "kerbstone.streaming",
    "kerbstone.plans.basics",
)

# Matches the comment in which a SQL file declares its dependencies on shared subqueries in `kerbstone/sources`.
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in `QUERY_PACKAGES` order."""
    modules = [
        importlib.import_module(f"{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of `query`, or None if it has none. It reads views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / f"{query.__name__}.sql").is_file()
    ):
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_subqueries(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_subqueries(statement: str) -> dict[str, str]:
    """Recursively resolve the subqueries that `statement` depends on, in topological order."""
    subqueries = {}
    for name in re.findall(
        r"\w+", " ".join(_USES_DIRECTIVE_PATTERN.findall(statement))
    ):
        sql = (files("kerbstone.sources") / f"{name}.sql").read_text(encoding="utf-8")
        subqueries |= _resolve_subqueries(sql) | {name: sql}
    return subqueries
