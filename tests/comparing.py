"""Helpers for comparing Spark results with DuckDB results and Python values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "change_messages",
    "trip_files",
    "source_trips",
    "target_trips",
    "source_users",
    "target_users",
    "checkpoint_files",
    "dataset_columns",
)


def run_duckdb_query(
    data_dir: str | Path, query: str, tables: Sequence[str] = TABLES
) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps normalized to UTC regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in to_records(data)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    digits: int | None = None,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles compare exactly unless ``digits`` is given."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    schemas = [
        [(column.name, str(column.type).split(",")[0]) for column in table.schema]
        for table in tables
    ]
    assert schemas[0] == schemas[1]

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return (
                "NaN"
                if math.isnan(value)
                else value if digits is None else round(value, digits)
            )
        return value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row.values())) for row in to_records(table))
        for table in tables
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} extra: {[*extra][:3]}; {missing.total()} missing: {[*missing][:3]}"
        )
