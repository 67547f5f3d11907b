"""Normalize a publisher's monthly files, whose schemas vary, into one table with the declared ride schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import to_schema_ddl
from rowrelay.functions import month_files
from rowrelay.functions.values import nullify_non_finite
from rowrelay.sources.month_files import list_month_files
from rowrelay.support.files import Files
from rowrelay.support.frames import create_local_df, create_empty_df, union_all
from rowrelay.taxi import FILE_COLUMNS, RIDE_COLUMNS

_TABLE_SCHEMAS = {
    "rides": {"row_no": "bigint", "colour": "string", "ym": "string", **RIDE_COLUMNS},
    "set_aside": {**FILE_COLUMNS, "misfits": "map<string,string>"},
    "differences": {
        "file_name": "string",
        "column_name": "string",
        "difference": "string",
        "file_type": "string",
    },
}


class UnifiedRides:
    """A directory of three tables: normalized rides, quarantined rows and schema differences.

    ``rides`` is partitioned by colour and month, with NaN and infinities set to null. ``set_aside`` holds rows with a
    value that doesn't fit its declared type. ``differences`` lists each file's missing, dropped and retyped columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(self, source_dir: str) -> UnifiedRides:
        """Atomically build the output directory from all monthly files in ``source_dir``, without a shuffle."""
        files = list_month_files(self.spark, source_dir)
        combined_df = union_all(
            [
                create_empty_df(self.spark, _TABLE_SCHEMAS["set_aside"]),
                *(file.read() for file in files),
            ]
        )
        rides = nullify_non_finite(combined_df.filter("size(misfits) = 0"))
        rides = rides.withColumns(
            {
                "colour": month_files.extract_file_colour(),
                "ym": month_files.extract_file_month(),
            }
        )
        schema_diffs = [
            (file.name, *diff) for file in files for diff in file.differences()
        ]
        with Files(self.spark, self.path).whole_folder(self.path) as staging_dir:
            rides.select(*_TABLE_SCHEMAS["rides"]).write.partitionBy(
                "colour", "ym"
            ).parquet(f"{staging_dir}/rides")
            combined_df.filter("size(misfits) > 0").write.parquet(
                f"{staging_dir}/set_aside"
            )
            create_local_df(
                self.spark, schema_diffs, _TABLE_SCHEMAS["differences"]
            ).write.parquet(f"{staging_dir}/differences")
        return self

    def read(self, table: str = "rides") -> DataFrame:
        return (
            self.spark.read.schema(to_schema_ddl(_TABLE_SCHEMAS[table]))
            .parquet(f"{self.path}/{table}")
            .select(*_TABLE_SCHEMAS[table])
        )
