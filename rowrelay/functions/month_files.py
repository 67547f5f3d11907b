"""Naming convention for the publisher's monthly trip files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index

# Taxi fleets with published data, and the file name template for one fleet and month.
COLOURS = ("yellow", "green")
FILE_NAME = "{colour}_tripdata_{ym}.parquet"

_MONTH = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
_FILE_NAME_PATTERN = rf"({'|'.join(COLOURS)})_tripdata_({_MONTH})\.parquet"


def _month_index(ym: str) -> int:
    if not re.fullmatch(_MONTH, ym):
        raise ValueError(f"{ym!r} is not a month written as yyyy-MM")
    return int(ym[:4]) * 12 + int(ym[5:]) - 1


def months_between(start: str, end: str) -> list[str]:
    """Return all months from ``start`` to ``end`` inclusive, as ``yyyy-MM``."""
    month_indices = range(_month_index(start), _month_index(end) + 1)
    if not month_indices:
        raise ValueError(f"the month range ends ({end}) before it starts ({start})")
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def parse_months(text: str) -> list[str]:
    """Expand a list of months and ranges, such as ``2023-10..2023-12,2024-02``, into sorted, distinct months."""
    ranges = [entry.strip().partition("..") for entry in text.split(",")]
    return sorted(
        {
            ym
            for start, separator, end in ranges
            for ym in months_between(start, end if separator else start)
        }
    )


def file_name(colour: str, ym: str) -> str:
    if colour not in COLOURS:
        raise ValueError(f"unknown colour {colour!r}; use {' or '.join(COLOURS)}")
    _month_index(ym)
    return FILE_NAME.format(colour=colour, ym=ym)


def parse_file_name(file_name: str) -> tuple[str, str]:
    """Parse a file name into ``(colour, ym)``; the inverse of `file_name`."""
    if not (match := re.fullmatch(_FILE_NAME_PATTERN, file_name)):
        raise ValueError(f"{file_name!r} is not the name of a month file")
    return match[1], match[2]


def is_month_file_name(file_name: str) -> bool:
    return re.fullmatch(_FILE_NAME_PATTERN, file_name) is not None


def is_month_file(col_name: str = "file_name") -> Column:
    return col(col_name).rlike(rf"^{_FILE_NAME_PATTERN}\z")


def extract_file_colour(col_name: str = "file_name") -> Column:
    """Extract the colour from a file name that satisfies `is_month_file`."""
    return substring_index(col_name, "_", 1)


def extract_file_month(col_name: str = "file_name") -> Column:
    """Extract the ``yyyy-MM`` month from a file name that satisfies `is_month_file`."""
    return substring_index(substring_index(col_name, "_", -1), ".", 1)
