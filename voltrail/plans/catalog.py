"""Look up queries and their SQL specifications by name."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from pkgutil import iter_modules
from string import Template

from pyspark.sql import DataFrame

from voltrail import plans

QUERY_PACKAGES = [
    module.name for module in iter_modules(plans.__path__) if module.ispkg
]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_specification_names() -> set[str]:
    """Return all SQL file names. A file named after a query is its specification; the rest are reusable fragments."""
    return set(_find_sql_files())


def load_specification_sql(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql`, recursively expanding each `${other}` from `other.sql`.

    The statement references input tables by name and assumes the default settings.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: load_specification_sql(ref) for ref in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Traversable]:
    files = (
        file
        for package in QUERY_PACKAGES
        for file in (resources.files(plans) / package).iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file
        for file in files
        if file.name.endswith(".sql")
    }
