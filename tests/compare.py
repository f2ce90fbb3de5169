"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.sources.schemas import TABLES


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def row_counts(table: pa.Table) -> Counter:
    """Count the occurrences of each normalized row."""
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_counts, expected_counts = map(row_counts, tables)
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the result of running ``sql`` in DuckDB on the tables in ``source_dir``."""
    with connect_duckdb(source_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())
