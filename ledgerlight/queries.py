"""Look up the library's queries and their SQL definitions by name.

A query is a function that takes a session and a folder of tables. If it can be expressed in plain
SQL, that definition is stored next to its code as ``NAME.sql``. The SQL uses DuckDB's dialect and
is written for readability rather than scale; tests use it as the reference for the Spark code.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "sources",
    "quality",
    "incremental",
    "compliance",
    "branches",
    "monitoring",
    "streaming",
    "network",
    "sketches",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the queries exported by a package, keyed by name."""
    module = import_module(f"ledgerlight.{package}")
    return {name: getattr(module, name) for name in module.__all__}


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
