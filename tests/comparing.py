"""Helpers for comparing job output with expected rows or DuckDB query results."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from chaintally.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by their non-float values as strings, nulls last."""

    def sort_key(row: Iterable) -> list[str]:
        return [
            f"{value is None}{value}" for value in row if not isinstance(value, float)
        ]

    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def read_stored_rows(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns (all by default) of a Parquet table independently of Spark."""
    return sorted_rows(pq.read_table(folder, columns=list(columns) or None))


def list_files_with_mtimes(folder: Path) -> set[tuple[Path, int]]:
    """Recursively list the files in a folder with their modification times."""
    return {
        (path, path.stat().st_mtime_ns) for path in folder.rglob("*") if path.is_file()
    }


def selected_cases(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the tests selected to run in the requesting module."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(plan: str, name: str) -> int:
    """Count the plan nodes whose name starts with ``name``."""
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("<")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\n{expected.schema}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
