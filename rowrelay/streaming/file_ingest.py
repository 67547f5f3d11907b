"""Ingest monthly trip files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright, when

from rowrelay.datasets import to_schema_ddl
from rowrelay.functions.clock import utc_date
from rowrelay.operators.rides import ingest_outcome
from rowrelay.sources.parquet import stream_parquet
from rowrelay.streaming.runner import configure_writer, await_termination
from rowrelay.taxi import FILE_COLUMNS, PICKUP_COLUMN

# Each date is repartitioned in blocks of 2**bits row numbers, which spreads a skewed date across tasks.
_ROWS_PER_FILE_BITS = 21
_PARTITION_COLUMNS = {"outcome": "string", "pickup_date": "date"}
_IS_ACCEPTED = "outcome = 'accepted'"


class RideIngest:
    """Ingest rides into ``<root>/rows``, partitioning accepted rows by pickup date and rejected rows by outcome.

    A single stream reads each input file once and writes both tables through Spark's file sink, which commits them
    atomically. Every row is therefore written exactly once, and the two tables always reflect the same progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def run(
        self,
        input_path: str,
        max_files: int | None = None,
        trigger_seconds: float | None = None,
    ) -> None:
        """Ingest the files available in ``input_path``, or keep polling it if ``trigger_seconds`` is set."""
        df = stream_parquet(self.spark, input_path, FILE_COLUMNS, max_files).withColumn(
            "outcome", ingest_outcome()
        )
        df = df.withColumn(
            "pickup_date", when(expr(_IS_ACCEPTED), utc_date(PICKUP_COLUMN))
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(
            num_partitions,
            *_PARTITION_COLUMNS,
            shiftright("row_no", _ROWS_PER_FILE_BITS),
        )
        writer = configure_writer(
            df.writeStream.partitionBy(*_PARTITION_COLUMNS),
            f"{self.root}/checkpoints/rows",
            trigger_seconds,
        )
        await_termination({input_path: writer.start(f"{self.root}/rows", "parquet")})

    def accepted(self) -> DataFrame:
        return self._stored().filter(_IS_ACCEPTED).drop("outcome")

    def rejected(self) -> DataFrame:
        return self._stored().filter(f"NOT {_IS_ACCEPTED}").drop("pickup_date")

    def summary(self) -> DataFrame:
        """Return the row count and ``row_no`` range for each file and outcome."""
        return (
            self._stored()
            .groupBy("file_name", "outcome")
            .agg(
                count("*").alias("row_count"),
                F.min("row_no").alias("first_row_no"),
                F.max("row_no").alias("last_row_no"),
            )
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            to_schema_ddl(FILE_COLUMNS | _PARTITION_COLUMNS)
        ).parquet(f"{self.root}/rows")
