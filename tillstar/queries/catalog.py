"""Registry of queries by name, with reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillstar.queries import (
    building,
    customers,
    dashboard,
    estimates,
    jobs,
    models,
    quality,
    sales,
    streams,
)

_SQL_FOLDER = resources.files(__package__) / "sql"

_QUERY_MODULES = (
    jobs,
    building,
    quality,
    sales,
    customers,
    dashboard,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def with_star_relations(query: str) -> str:
    """Prefix a DuckDB query with the relations that `_star.sql` derives from the raw tables."""
    star_sql = (_SQL_FOLDER / "_star.sql").read_text(encoding="utf-8")
    return f"{star_sql}SELECT * FROM (\n{query}\n)"


def expected_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB SQL over the raw tables.

    Each statement is a straightforward, single-node reference implementation. Sampling,
    estimation and model queries have no reference SQL.
    """
    sql_files = {name: _SQL_FOLDER / f"{name}.sql" for name in QUERIES}
    return {
        name: with_star_relations(path.read_text(encoding="utf-8"))
        for name, path in sql_files.items()
        if path.is_file()
    }
