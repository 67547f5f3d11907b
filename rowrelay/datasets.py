"""Definitions of replicated tables (topic, primary key and schema), so that jobs need no table-specific code."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame

_SQL_TYPES = {
    "IntegerType": "int",
    "LongType": "bigint",
    "FloatType": "float",
    "DoubleType": "double",
    "StringType": "string",
    "BooleanType": "boolean",
    "DateType": "date",
    "TimestampType": "timestamp",
}
_DECIMAL_TYPE_PATTERN = re.compile(r"DecimalType\((\d+), ?(\d+)\)")
_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_TOPIC_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


def to_sql_type(type_name: str) -> str:
    """Translate a declared type name such as ``LongType`` or ``DecimalType(10,2)`` to Spark SQL."""
    if type_name in _SQL_TYPES:
        return _SQL_TYPES[type_name]
    if match := _DECIMAL_TYPE_PATTERN.fullmatch(type_name):
        return f"decimal({match[1]},{match[2]})"
    raise ValueError(
        f"unknown type name {type_name!r}; use {', '.join(_SQL_TYPES)} or DecimalType(p,s)"
    )


@dataclass(frozen=True)
class Field:
    """A field in a dataset's schema. ``name`` matches the JSON key; the table column is its lowercase form.

    A type mismatch makes the change event invalid, unless the field is ``lenient``, in which case the value
    is read as null. Use this when adding a field to a running replica that must not start rejecting changes.
    """

    name: str
    type: str
    max_length: int | None = None
    lenient: bool = False

    def __post_init__(self) -> None:
        if not _NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"field name {self.name!r} must be a letter followed by letters, digits or _"
            )

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")

    @property
    def is_floating(self) -> bool:
        return self.type in ("float", "double")

    @property
    def is_time(self) -> bool:
        return self.type in ("timestamp", "date")

    @property
    def is_numeric(self) -> bool:
        return self.is_integer or self.is_floating or self.type.startswith("decimal")


@dataclass(frozen=True)
class Dataset:
    """A source table with an integer primary key, and the topic that carries its changes."""

    name: str
    topic: str
    fields: tuple[Field, ...]
    key: str = "id"

    def __post_init__(self) -> None:
        if not _NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"dataset name {self.name!r} must be a letter followed by letters, digits or _"
            )
        if not _TOPIC_PATTERN.fullmatch(self.topic):
            raise ValueError(f"{self.topic!r} is not a legal topic name")
        if len(self.columns) < len(self.fields):
            raise ValueError(f"dataset {self.name} declares a field twice")
        if not any(
            field.column == self.key and field.is_integer for field in self.fields
        ):
            raise ValueError(
                f"dataset {self.name} needs an integer field {self.key!r} as its key"
            )

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to SQL types, in declaration order."""
        return {field.column: field.type for field in self.fields}

    @property
    def key_field(self) -> Field:
        return next(field for field in self.fields if field.column == self.key)

    @property
    def value_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.column != self.key)

    def with_field(self, field: Field) -> Dataset:
        return replace(self, fields=(*self.fields, field))


def build_datasets(dataset_columns_df: DataFrame) -> dict[str, Dataset]:
    """Build the datasets from a configuration table that has one row per declared field."""
    rows = sorted(
        dataset_columns_df.collect(), key=lambda row: (row.dataset, row.field_no)
    )
    return {
        name: Dataset(
            name,
            topic,
            tuple(
                Field(r.field_name, to_sql_type(r.type_name), r.max_length)
                for r in field_rows
            ),
        )
        for (name, topic), field_rows in groupby(
            rows, key=lambda row: (row.dataset, row.topic)
        )
    }


def to_schema_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
