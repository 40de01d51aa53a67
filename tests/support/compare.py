"""Helpers for running the reference SQL and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from termwise import plain_sql

TOLERANCE = 1e-9


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named ``.sql`` file in DuckDB and return the result."""
    return run_duckdb_query(data_dir, plain_sql.build_query(name))


def _leaves(value) -> list:
    if isinstance(value, dict):
        return [leaf for item in value.values() for leaf in _leaves(item)]
    if isinstance(value, list):
        return [len(value), *(leaf for item in value for leaf in _leaves(item))]
    return [value]


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            str(leaf)
            for leaf in row
            if isinstance(leaf, (str, int)) or type(leaf).__name__ == "date"
        ]
        return exact_values, [leaf for leaf in row if isinstance(leaf, float)]

    return sorted(map(_leaves, table.to_pylist()), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within :data:`TOLERANCE`."""
    actual, wanted = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, wanted)
    )
    assert (
        actual.column_names == wanted.column_names
    ), f"{actual.column_names} instead of {wanted.column_names}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(wanted)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
