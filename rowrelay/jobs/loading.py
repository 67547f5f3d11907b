"""Bulk inserts into a stored keyed table, with auto-incremented keys and a populated ``created_at``."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from rowrelay.datasets import Dataset
from rowrelay.functions.values import nullify_non_finite
from rowrelay.operators.message_checks import is_too_long
from rowrelay.operators.ordered import number_order, with_rank
from rowrelay.storage.keyed import KeyedTable
from rowrelay.storage.store import Table, Transaction

log = logging.getLogger(__name__)

# Name and email templates for generated users; %d is the user number.
USER_NAME_TEMPLATE = "user%d"
USER_EMAIL_TEMPLATE = "email%d@example.com"


class LoadCounts(NamedTuple):
    loaded: int
    rejected: int


def rejects_table(dataset: Dataset) -> Table:
    """Return the table for rejected rows. Its schema is also the required schema of the dataset's input files."""
    columns = {
        field.column: field.type
        for field in dataset.value_fields
        if field.column != "created_at"
    }
    return Table("rejects", {"row_no": "bigint", "file_name": "string", **columns})


def load_files(
    table: KeyedTable,
    source_rows: DataFrame,
    file_names: Sequence[str],
    loaded_at: datetime,
    again: bool = False,
) -> LoadCounts:
    """Append rows from the given files, assigning sequential new keys in ``row_no`` order. See `load_once`."""
    with table.transaction() as txn:

        def insert(valid_rows: DataFrame) -> int:
            generated_columns = {
                table.key: col("_rank") + (table.greatest_key(txn) + 1),
                "created_at": lit(loaded_at),
            }
            return table.edit(
                txn,
                with_rank(valid_rows, number_order("row_no"), "_rank").withColumns(
                    generated_columns
                ),
            )

        return load_once(txn, table.dataset, source_rows, file_names, insert, again)


def load_once(
    txn: Transaction,
    dataset: Dataset,
    source_rows: DataFrame,
    file_names: Sequence[str],
    insert: Callable[[DataFrame], int],
    again: bool = False,
) -> LoadCounts:
    """Validate and clean rows from the given files, and pass the valid rows to ``insert``.

    NaN and infinite values become null, and rows with strings over the length limit go to the rejects table.
    Loaded files are recorded in the store and skipped on later runs unless ``again`` is set.
    """
    rejects = rejects_table(dataset)
    _validate_columns(source_rows, rejects.columns)
    loaded_files = txn.marks.get("loaded_files", [])
    file_names = [name for name in file_names if again or name not in loaded_files]
    if not file_names:
        return LoadCounts(0, 0)
    rows = source_rows.filter(col("file_name").isin(file_names)).select(
        *rejects.columns
    )
    too_long = is_too_long(dataset.fields)
    rejected_count = txn.add(rejects, rows.filter(too_long))
    counts = LoadCounts(
        insert(nullify_non_finite(rows.filter(~too_long))), rejected_count
    )
    if any(counts):
        txn.marks["loaded_files"] = sorted({*loaded_files, *file_names})
    log.info("%s: loaded %d rows and rejected %d", dataset.name, *counts)
    return counts


def generate_users(
    spark: SparkSession,
    count: int,
    batch_size: int,
    email_template: str = USER_EMAIL_TEMPLATE,
) -> DataFrame:
    """Generate ``user_no, name, email`` for users 1 to ``count``, one partition per batch, capped at the core count."""
    if count < 0 or batch_size < 1:
        raise ValueError(
            "the count can't be negative and the batch size must be positive"
        )
    num_partitions = min(
        max(1, math.ceil(count / batch_size)), spark.sparkContext.defaultParallelism
    )
    return spark.range(1, count + 1, numPartitions=num_partitions).select(
        col("id").alias("user_no"),
        format_string(USER_NAME_TEMPLATE, "id").alias("name"),
        format_string(email_template, "id").alias("email"),
    )


def insert_numbered_users(
    table: KeyedTable,
    count: int,
    loaded_at: datetime,
    batch_size: int = 1000,
    email_template: str = USER_EMAIL_TEMPLATE,
) -> int:
    """Append users 1 to ``count``, written in parallel batches within a single transaction."""
    users = generate_users(table.store.spark, count, batch_size, email_template)
    with table.transaction() as txn:
        generated_columns = {
            table.key: col("user_no") + table.greatest_key(txn),
            "created_at": lit(loaded_at),
        }
        return table.edit(txn, users.withColumns(generated_columns))


def _validate_columns(df: DataFrame, expected: dict[str, str]) -> None:
    actual = {name.lower(): data_type for name, data_type in df.dtypes}
    mismatches = [
        f"{name} ({actual.get(name, 'absent')} in the file, {expected.get(name, 'absent')} in the table)"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"the file's columns don't match the table's: {'; '.join(mismatches)}"
        )
