"""Idempotent ingestion of a publisher's monthly files into a landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowrelay.functions import month_files
from rowrelay.storage.store import Segment, Snapshot, Store, Table
from rowrelay.taxi import FILE_COLUMNS

_MONTHS = Table("months", FILE_COLUMNS)


class LandingResult(NamedTuple):
    ym: str
    colour: str
    status: str
    rows_written: int
    landed_rows: int


class LandingFolder:
    """Monthly files partitioned by ``colour=`` and ``ym=``. A month counts as landed only once fully committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def land(
        self,
        source_rows: DataFrame,
        colour: str,
        months: Sequence[str],
        force: bool = False,
    ) -> list[LandingResult]:
        """Ingest the given months in a single write, skipping those already landed unless ``force`` is set.

        Each month's status is ``written``, ``skipped``, or ``unavailable`` if the publisher has no rows for it.
        """
        months_by_file = {month_files.file_name(colour, ym): ym for ym in months}
        statuses = self._land(
            source_rows.filter(col("file_name").isin(*months_by_file)), force
        )
        row_counts = {
            name: segment.rows
            for name, segment in self._landed(self.store.snapshot()).items()
        }
        outcomes = [
            (ym, statuses.get(name, "unavailable"), row_counts.get(name, 0))
            for name, ym in months_by_file.items()
        ]
        return [
            LandingResult(ym, colour, status, count * (status == "written"), count)
            for ym, status, count in outcomes
        ]

    def land_all(self, source_rows: DataFrame) -> None:
        """Ingest every file that has a valid name and has not been landed yet."""
        self._land(source_rows.filter(month_files.is_month_file()), force=False)

    def file_names(self) -> list[str]:
        return sorted(self._landed(self.store.snapshot()))

    def read(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given landed files, or all of them by default."""
        snapshot = self.store.snapshot()
        landed = self._landed(snapshot)
        if missing := [name for name in file_names or () if name not in landed]:
            raise ValueError(f"not landed: {', '.join(missing)}")
        return snapshot.scan(
            _MONTHS,
            [landed[name] for name in (landed if file_names is None else file_names)],
        )

    def _land(self, source_rows: DataFrame, force: bool) -> dict[str, str]:
        """Write the new files, or all files if ``force`` is set, and return each file's status.

        Callers pass only valid file names, so at most two counts per calendar month are collected to the driver.
        """
        with self.store.transaction() as txn:
            landed = self._landed(txn)
            source_counts = dict(source_rows.groupBy("file_name").count().collect())
            files_to_write = [
                name for name in source_counts if force or name not in landed
            ]
            if files_to_write:
                folder = txn.new_folder(_MONTHS).path
                rows = source_rows.filter(col("file_name").isin(files_to_write)).select(
                    *FILE_COLUMNS
                )
                rows = rows.withColumns(
                    {
                        "colour": month_files.extract_file_colour(),
                        "ym": month_files.extract_file_month(),
                    }
                )
                rows.write.partitionBy("colour", "ym").parquet(folder)
                txn.retire([landed[name] for name in files_to_write if name in landed])
                for name in files_to_write:
                    colour, ym = month_files.parse_file_name(name)
                    txn.attach(
                        _MONTHS,
                        f"{folder}/colour={colour}/ym={ym}",
                        rows=source_counts[name],
                    )
        return {
            name: "written" if name in files_to_write else "skipped"
            for name in source_counts
        }

    @staticmethod
    def _landed(snapshot: Snapshot) -> dict[str, Segment]:
        def get_file_name(segment: Segment) -> str:
            return month_files.file_name(
                **dict(part.split("=") for part in segment.path.split("/")[-2:])
            )

        return {
            get_file_name(segment): segment for segment in snapshot.segments_of(_MONTHS)
        }
