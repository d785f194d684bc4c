"""Registry of built-in queries and their reference SQL definitions.

Every public function in a package's ``queries`` module takes a SparkSession and a directory of
input tables. The adjacent ``sql`` directory defines the same results in DuckDB SQL, written for
clarity rather than scale; the tests compare the two implementations. In those files, ``${name}``
expands to another definition as a subquery.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "streaming",
    "layers",
    "reports",
    "beds",
    "text",
    "ml",
    "quality",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    modules = [import_module(f"wardlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_templates() -> dict[str, Template]:
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in PACKAGES
        for file in (files(f"wardlake.{package}") / "sql").iterdir()
    }


def sql_definition(name: str) -> str:
    """Render the named definition as self-contained SQL over the input tables."""
    template = _load_templates()[name]
    subqueries = {
        dependency: f"(\n{sql_definition(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each query that has a definition, keyed by query name."""
    return {
        name: sql_definition(name) for name in queries() if name in _load_templates()
    }
