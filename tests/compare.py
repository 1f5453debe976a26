"""Helpers for comparing Spark results against reference SQL run on DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from branchwise.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` on DuckDB with each extract in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_glob)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` and return its rows in the same order as :func:`collect_sorted_rows`."""
    return _sorted_rows(run_sql(sql, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, nulls first."""
    return _sorted_rows(df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` is non-empty and matches the result of ``sql``."""
    actual = df.toArrow()
    assert_same_table(actual, run_sql(sql, data_dir))
    assert actual.num_rows, "the data does not exercise this query"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, in any row order. Only floats use a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def _round_if_float(value: object) -> object:
    return round(value, 6) if isinstance(value, float) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
