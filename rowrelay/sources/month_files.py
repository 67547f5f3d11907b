"""Read a publisher's folder of monthly trip files, with one Parquet file per taxi colour and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import Field
from rowrelay.functions import month_files
from rowrelay.functions.clock import parse_utc_timestamp
from rowrelay.functions.values import finite_or_null
from rowrelay.support.files import Files
from rowrelay.support.frames import create_empty_df, enable_shuffle_reuse, union_all
from rowrelay.taxi import FILE_COLUMNS, RIDE_COLUMNS

# Green taxi files use different names for the pickup and dropoff timestamps.
_GREEN_COLUMN_RENAMES = {
    "lpep_pickup_datetime": "tpep_pickup_datetime",
    "lpep_dropoff_datetime": "tpep_dropoff_datetime",
}
_ROW_NUMBERS_PER_FILE = 2**40


class MonthFile:
    """A monthly trip file, read with its own schema because column types, order and names drift between months.

    Source columns are mapped to the ride columns by name, and missing columns are filled with nulls.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self.rows = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
        self.found = {
            _GREEN_COLUMN_RENAMES.get(raw_name.lower(), raw_name.lower()): (
                raw_name,
                dtype,
            )
            for raw_name, dtype in self.rows.dtypes
        }
        if len(self.found) < len(self.rows.columns):
            raise ValueError(f"{name} has a column under two spellings")

    def read(self) -> DataFrame:
        """Return `FILE_COLUMNS` plus ``misfits``, a map from column name to any value that can't be cast safely."""
        colour, year_month = month_files.parse_file_name(self.name)
        file_index = int(year_month.replace("-", "")) * len(
            month_files.COLOURS
        ) + month_files.COLOURS.index(colour)
        row_no_sql = (
            "row_no"
            if "row_no" in self.found
            else f"{file_index * _ROW_NUMBERS_PER_FILE}L + _metadata.row_index"
        )
        cast_error_exprs = [
            f"IF({self._misfits(column)}, struct('{column}', CAST(`{self.found[column][0]}` AS STRING)), NULL)"
            for column in self._retyped()
        ]
        entries = f"CAST(array({', '.join(cast_error_exprs)}) AS array<struct<name string, value string>>)"
        typed_df = self.rows.selectExpr(
            f"CAST({row_no_sql} AS BIGINT) AS row_no",
            f"'{self.name}' AS file_name",
            *(f"{self._typed(column)} AS {column}" for column in RIDE_COLUMNS),
            f"map_from_entries(array_compact({entries})) AS misfits",
        )
        # Pushing a `misfits` filter below this projection makes planning exponential in the number of retyped columns.
        return enable_shuffle_reuse(typed_df)

    def differences(self) -> list[tuple[str, str, str | None]]:
        """Return the schema differences: each ``absent``, ``dropped`` or ``retyped`` column with its source type."""
        absent = [
            (column, "absent", None)
            for column in RIDE_COLUMNS
            if column not in self.found
        ]
        dropped = [
            (raw_name, "dropped", dtype)
            for name, (raw_name, dtype) in self.found.items()
            if name not in FILE_COLUMNS
        ]
        return (
            absent
            + dropped
            + [(column, "retyped", self.found[column][1]) for column in self._retyped()]
        )

    def _retyped(self) -> list[str]:
        return [
            name
            for name, (_, dtype) in self.found.items()
            if RIDE_COLUMNS.get(name, dtype) != dtype
        ]

    def _typed(self, column: str) -> str:
        raw_name, dtype = self.found.get(column, (None, None))
        value = (
            parse_utc_timestamp(f"`{raw_name}`")
            if dtype == "timestamp_ntz"
            else f"`{raw_name}`" if raw_name else "NULL"
        )
        return f"try_cast({value} AS {RIDE_COLUMNS[column]})"

    def _misfits(self, column: str) -> str:
        """Build a SQL predicate for failed casts and lossy numeric casts. NaN and infinities are treated as null."""
        (raw_name, dtype), cast_sql = self.found[column], self._typed(column)
        value = (
            finite_or_null(f"`{raw_name}`")
            if dtype in ("float", "double")
            else f"`{raw_name}`"
        )
        is_lossy = (
            f"NOT try_cast({cast_sql} AS {dtype}) <=> `{raw_name}`"
            if Field(column, dtype).is_numeric
            else "false"
        )
        return f"{value} IS NOT NULL AND ({cast_sql} IS NULL OR {is_lossy})"


def list_month_files(spark: SparkSession, folder: str) -> list[MonthFile]:
    """List the folder's files that match the naming convention (at most two per calendar month)."""
    names = Files(spark, folder).names(f"{folder.rstrip('/')}/*")
    return [
        MonthFile(spark, folder, name)
        for name in names
        if month_files.is_month_file_name(name)
    ]


def read_published_files(
    spark: SparkSession, folder: str, colour: str, months: Sequence[str]
) -> DataFrame:
    """Read the given months, skipping missing files, with ``file_name`` and an increasing ``row_no``.

    Evaluating a row fails if any of its values can't be cast safely to the declared type.
    """
    files = Files(spark, folder)
    names = [month_files.file_name(colour, year_month) for year_month in months]
    month_dfs = [
        MonthFile(spark, folder, name).read()
        for name in names
        if files.exists(f"{folder}/{name}")
    ]
    cast_check = "assert_true(size(misfits) = 0, concat(file_name, ' has values that misfit: ', to_json(misfits))) IS NULL"
    return union_all(
        [
            create_empty_df(spark, FILE_COLUMNS),
            *(df.filter(cast_check).drop("misfits") for df in month_dfs),
        ]
    )
