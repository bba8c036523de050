"""DuckDB SQL reference implementations of some of the predefined queries. They assume tables with unique ids."""

from importlib import resources


def get_corpus_sql(query_name: str) -> str:
    """Return the SQL statement for the named query."""
    return (resources.files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
