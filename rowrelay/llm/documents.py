"""Document conventions and helpers shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Words are delimited by
ASCII whitespace. *Earlier* means a lower id. Null ids sort last, tied with the maximum bigint, and ties are broken by
a hash of the id and text. Operators that add columns overwrite those with the same name and pass all others through.
Cross-document operators scan their input several times, so it should be a materialized table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_RANK = 2**63 - 1


def sanitised_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_key() -> Column:
    """Return a ``rank, digest`` key that sorts earlier documents first and is equal only for the same id and text."""
    doc_id = col("doc_id").cast("bigint")
    return F.struct(
        coalesce(doc_id, lit(_MAX_RANK)).alias("rank"),
        xxhash64(doc_id, "text").alias("digest"),
    )


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(df: DataFrame, *names: str) -> DataFrame:
    """Restore the columns nested by `pack_columns`, adding or replacing the named columns."""
    added_columns = {name.lower(): col(name) for name in names}
    restored_columns = [
        added_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*restored_columns, *added_columns.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = f"fields_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
