"""Readers for the folder of Parquet input tables used by the built-in plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import Dataset, build_datasets, to_schema_ddl
from rowrelay.operators import envelope
from rowrelay.operators.checkpoints import committed_positions
from rowrelay.sources.checkpoint_logs import LOG_FILE_COLUMNS
from rowrelay.sources.messages import FolderSource, repartition_for_parsing
from rowrelay.taxi import DATASETS, FILE_COLUMNS

DECLARATION_COLUMNS = {
    "dataset": "string",
    "topic": "string",
    "field_no": "int",
    "field_name": "string",
    "type_name": "string",
    "max_length": "int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for ``<name>.parquet`` files or folders. Explicit schemas avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_schema_ddl(columns)).parquet(self.path(name))

    def source(self, dataset: Dataset) -> DataFrame:
        """Read the exported snapshot of the dataset's source table."""
        return self._read(f"source_{dataset.name}", dataset.columns)

    def target(self, dataset: Dataset) -> DataFrame:
        """Read the exported snapshot of the dataset's replica."""
        return self._read(f"target_{dataset.name}", dataset.columns)

    def trip_files(self) -> DataFrame:
        return self._read("trip_files", FILE_COLUMNS)

    def checkpoint_files(self) -> DataFrame:
        return self._read("checkpoint_files", LOG_FILE_COLUMNS)

    def positions(self) -> DataFrame:
        """Return the committed offset of each topic partition."""
        return committed_positions(self.checkpoint_files())

    def declared(self) -> dict[str, Dataset]:
        return build_datasets(self._read("dataset_columns", DECLARATION_COLUMNS))

    def message_source(self) -> FolderSource:
        return FolderSource(self.path("change_messages"))

    def messages(self) -> DataFrame:
        return self.message_source().read(self.spark)

    def decoded(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's messages with typed row images, including invalid messages."""
        return envelope.decode(repartition_for_parsing(self.messages()), dataset)

    def changes(self, dataset: Dataset, ops: str = envelope.OPS) -> DataFrame:
        """Return the dataset's valid changes with typed row images."""
        return envelope.decode_changes(
            repartition_for_parsing(self.messages()), dataset, ops
        )

    def headers(self) -> DataFrame:
        """Return users and trips messages without row images, including invalid messages."""
        return envelope.decode_headers(
            repartition_for_parsing(self.messages()), DATASETS
        )

    def change_headers(self, ops: str = envelope.OPS) -> DataFrame:
        """Return valid users and trips changes without row images."""
        return envelope.decode_change_headers(
            repartition_for_parsing(self.messages()), DATASETS, ops
        )
