"""Deployment configuration, loaded from a YAML or JSON file. See ``config/taxi.yml`` for all options."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import Dataset, Field, to_sql_type
from rowrelay.jobs.database_sync import DatabaseReplica
from rowrelay.jobs.replica import Replica
from rowrelay.jobs.source_tables import DatabaseSource, SourceTable, StoredSource
from rowrelay.sources.database import Database
from rowrelay.sources.messages import KafkaSource, FolderSource, MessageSource
from rowrelay.storage.keyed import KeyedTable
from rowrelay.storage.store import Store
from rowrelay.support.frames import union_all

_SOURCES = {"broker": KafkaSource, "folder": FolderSource}
_SIDES = ("source", "target")
_SPARK_DEFAULTS = {
    "spark.app.name": "rowrelay",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": False,
    # The JIT compiler skips methods above this size, which codegen can exceed for wide schemas.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}


@dataclass(frozen=True)
class Config:
    messages: MessageSource
    datasets: Mapping[str, Dataset]
    checkpoints: str
    replicas: str
    source_tables: str
    trigger_seconds: float = 3
    databases: Mapping[str, Database] = field(default_factory=dict)
    database_tables: Mapping[tuple[str, str], str] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)

    @property
    def topics(self) -> list[str]:
        return [dataset.topic for dataset in self.datasets.values()]

    def dataset(self, name: str) -> Dataset:
        if name not in self.datasets:
            raise ValueError(
                f"unknown dataset {name!r}; the configuration has {', '.join(self.datasets)}"
            )
        return self.datasets[name]

    def source(self, spark: SparkSession, name: str) -> SourceTable:
        """Return a dataset's source table. A database source stores only load metadata under ``source_tables``."""
        dataset = self.dataset(name)
        path = f"{self.source_tables}/{name}"
        if table := self.database_tables.get(("source", name)):
            return DatabaseSource(
                self.databases["source"], table, dataset, Store(spark, path)
            )
        return StoredSource(KeyedTable(spark, path, dataset), self.messages)

    def replica(self, spark: SparkSession, name: str) -> Replica | DatabaseReplica:
        """Return a dataset's replica. A database replica stores only its quarantine under ``replicas``."""
        dataset = self.dataset(name)
        path = f"{self.replicas}/{name}"
        if table := self.database_tables.get(("target", name)):
            return DatabaseReplica(
                spark, self.databases["target"], table, dataset, path
            )
        return Replica(spark, path, dataset)

    def stored_replica(self, spark: SparkSession, name: str) -> Replica:
        if ("target", name) in self.database_tables:
            raise ValueError(
                f"the replica of {name} is in a database, and this job needs a stored one"
            )
        return self.replica(spark, name)

    def committed_positions(self, spark: SparkSession) -> DataFrame:
        """Return the committed offsets of all dataset streams as ``topic, msg_partition, committed_offset``."""
        return union_all(
            self.messages.committed_positions(
                spark, [dataset.topic], f"{self.checkpoints}/{name}"
            )
            for name, dataset in self.datasets.items()
        )


def new_session(spark_conf: Mapping[str, Any]) -> SparkSession:
    """Get or create a session with the given Spark config. The master comes from that config or spark-submit."""
    return SparkSession.builder.config(
        map={**_SPARK_DEFAULTS, **spark_conf}
    ).getOrCreate()


def load_config(path: str | Path) -> Config:
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return parse_config(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "reading YAML needs PyYAML; install it or write the settings as .json"
        ) from error
    return parse_config(yaml.safe_load(text))


def parse_config(settings: Mapping[str, Any]) -> Config:
    """Validate the settings and build a `Config`. Unknown keys and types are rejected before any data is read."""
    settings = _expand_env_vars(settings)
    message_sources = settings.get("messages", {})
    if len(message_sources) != 1 or not set(message_sources) <= set(_SOURCES):
        raise ValueError("messages must have exactly one of: broker, folder")
    [(source_type, options)] = message_sources.items()
    databases = {
        side: _build_from_options(Database, options, side)
        for side, options in settings.get("databases", {}).items()
    }

    datasets, tables = {}, {}
    for name, dataset_options in settings.get("datasets", {}).items():
        for side in _SIDES:
            if table := dataset_options.pop(f"{side}_table", None):
                if side not in databases:
                    raise ValueError(
                        f"{name} has a {side}_table, but no {side} database is configured"
                    )
                tables[side, name] = table
        columns = [
            {**column, "type": to_sql_type(column.get("type", ""))}
            for column in dataset_options.pop("columns", [])
        ]
        dataset_fields = tuple(
            _build_from_options(Field, column, f"a column of {name}")
            for column in columns
        )
        datasets[name] = _build_from_options(
            Dataset, {**dataset_options, "name": name, "fields": dataset_fields}, name
        )
    if not datasets:
        raise ValueError("no datasets are configured")

    sections = {
        "messages": _build_from_options(_SOURCES[source_type], options, source_type),
        "datasets": datasets,
        "databases": databases,
    }
    return _build_from_options(
        Config, {**settings, **sections, "database_tables": tables}, "the configuration"
    )


def _build_from_options(cls: type, options: Mapping[str, Any], label: str) -> Any:
    if unknown_keys := set(options) - {setting.name for setting in fields(cls)}:
        raise ValueError(
            f"unknown settings in {label}: {', '.join(sorted(unknown_keys))}"
        )
    try:
        return cls(**options)
    except TypeError as error:
        raise ValueError(f"incomplete settings in {label}: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    """Return a copy with ``${NAME}`` expanded from the environment, so secrets can stay out of the config file."""

    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ValueError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(value, Mapping):
        return {name: _expand_env_vars(entry) for name, entry in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(entry) for entry in value]
    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )
