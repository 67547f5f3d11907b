"""Exact column statistics computed in a single table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from rowrelay.support.frames import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count, distinct count, minimum and maximum of each column.

    The minimum and maximum use a numeric measure: the value for numbers, epoch seconds for timestamps and the
    length in code points for strings. The table is unpivoted to one narrow row per cell, because multiple distinct
    counts in one aggregation would duplicate every full row once per column.
    """
    stack_args = ", ".join(
        f"{index}, {_profile_value_sql(f'`{name}`', data_type)}"
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_no, measure, whole, text)"
        )
        .groupBy("column_no", "measure", "whole", "text")
        .agg(count("*").alias("cells"))
    )
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = column_indexes.selectExpr("id AS column_no", "0L AS cells")
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_no")
        .agg(
            lit(df.columns)[col("column_no").cast("int")].alias("column_name"),
            expr("sum(cells) AS row_count"),
            expr("sum(IF(measure IS NULL, cells, 0)) AS null_count"),
            expr("count(measure) AS distinct_count"),
            expr("min(measure) AS min_value"),
            expr("max(measure) AS max_value"),
        )
        .drop("column_no")
    )


def _profile_value_sql(column: str, data_type: str) -> str:
    """Build SQL for a value's numeric measure, plus an exact integer or string to distinguish values of equal measure."""
    measure = column
    exact_integer = "NULL"
    exact_string = "NULL"
    if data_type == "timestamp":
        measure = f"unix_micros({column}) / 1e6"
        exact_integer = f"unix_micros({column})"
    elif data_type == "date":
        measure = f"unix_date({column}) * 86400L"
    elif data_type == "string":
        measure = f"length({column})"
        exact_string = column
    elif data_type == "bigint":
        exact_integer = column
    elif data_type.startswith("decimal"):
        exact_string = column
    return f"CAST({measure} AS DOUBLE), CAST({exact_integer} AS BIGINT), CAST({exact_string} AS STRING)"
