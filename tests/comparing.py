"""Helpers for comparing Spark results with reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a statement in DuckDB, with each ``NAME.parquet`` in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats use a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if actual_col.equals(expected_col):
            continue
        for i, (left, right) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
        ):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, abs_tol=1e-9)
                if both_floats
                else left == right
            )
            assert (
                is_equal
            ), f"{name}: {actual.slice(i, 1).to_pylist()} should hold {right!r}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    # Sort by float columns last so that rounding differences do not change the row order.
    columns = sorted(
        table.column_names, key=lambda name: (table[name].type == pa.float64(), name)
    )
    return table.select(columns).sort_by([(name, "ascending") for name in columns])
