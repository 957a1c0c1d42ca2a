"""Registry of named queries and their reference SQL.

A query is a function `run_<name>(spark, data_dir, ...)` in one of the packages below. If it can be expressed in SQL,
`sql/<name>.sql` in the same package holds a straightforward, unoptimised reference implementation in DuckDB's
dialect. The tests validate the Spark output against it.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

_PACKAGES = tuple(
    f"leadloom.{name}"
    for name in (
        "functions",
        "sources",
        "plans",
        "jobs",
        "quality",
        "analytics",
        "streaming",
        "models",
    )
)
_JOB_PREFIX = "run_"
_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([\w.]+)\))?")


@cache
def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all query functions and return them keyed by name."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    name.startswith(_JOB_PREFIX)
                    and function.__module__ == module_info.name
                ):
                    queries[name.removeprefix(_JOB_PREFIX)] = function
    return queries


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def has_sql(name: str) -> bool:
    return name in _read_sql_files()


def load_sql(name: str, column: str | None = None) -> str:
    """Load a SQL file and expand its includes so it can run against the input tables."""
    return expand_sql(_read_sql_files()[name].replace("$0", column or ""))


def expand_sql(template: str) -> str:
    """Expand includes: `$other` inlines another file, and `$other(x)` also substitutes column x for its `$0`."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_sql(*match.groups())})", template
    )
