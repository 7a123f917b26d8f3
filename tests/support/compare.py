"""Helpers for comparing results, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from cytotally.schema import TABLE_SCHEMAS


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([x for x in row if not isinstance(x, float)]), [
            x for x in row if isinstance(x, float)
        ]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(x, rel=tolerance, abs=0) if isinstance(x, float) else x
            for x in expected_row
        )
        assert row == approx_row, f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` over the same tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        expected = connection.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} instead of {expected.columns}"
        assert_rows(df, expected.fetchall(), tolerance=1e-12)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
