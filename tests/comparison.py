"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from voltrail.plans.catalog import load_specification_sql
from voltrail.sources.tables import TABLE_SCHEMAS, get_table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if Path(get_table_path(data_dir, name)).exists():
                connection.read_parquet(get_table_path(data_dir, name)).create_view(
                    name
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_spec(data_dir: str, spec_name: str) -> pa.Table:
    """Run the named SQL specification against the tables in `data_dir`."""
    return run_sql(data_dir, load_specification_sql(spec_name))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with timestamps converted to UTC."""
    table = _as_arrow(result)
    return _sort_rows(
        _normalize_value(row)
        for row in table.select(columns or table.column_names).to_pylist()
    )


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"row {index}:\n  found  {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert [_describe_field(field) for field in actual_table.schema] == [
        _describe_field(field) for field in expected_table.schema
    ]
    assert_rows_equal(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _describe_field(field: pa.Field) -> tuple[str, Any]:
    if pa.types.is_list(field.type):
        return field.name, [_describe_field(child) for child in field.type.value_type]
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return 1, round(value, 7) if isinstance(value, float) else value


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
