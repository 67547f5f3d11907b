"""Export change feeds as bulk load files in PostgreSQL's ``COPY`` text format.

An export contains the following subfolders, each partitioned by ``dataset=``::

    lines/        text files under action=upsert (full rows) and action=delete (keys)
    columns/      a header line listing the column names in the order of the row values
    changes/      Parquet: position, id, action and load line of each exported or target-rejected change
    quarantine/   Parquet: rejected and invalid messages, with their raw bytes and the reason
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    replace,
    when,
)

from rowrelay.datasets import Dataset, Field
from rowrelay.functions.clock import format_utc_timestamp
from rowrelay.operators.batches import deduplicate_batch, decode_batch
from rowrelay.operators.envelope import (
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    REJECTION_REASONS,
    invalid,
)
from rowrelay.operators.message_checks import refusal
from rowrelay.support.files import Files
from rowrelay.support.scratch import stage

# Null marker and escape sequences of the COPY text format. The backslash must be escaped first.
_NULL_MARKER = r"\N"
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def export_load_files(
    messages: DataFrame, datasets: Sequence[Dataset], folder: str
) -> DataFrame:
    """Export the latest change per key that the target would accept, and return the export's ``changes``.

    The folder is published atomically once the export is complete. If it already exists, nothing is written.
    """
    spark = messages.sparkSession
    fs = Files(spark, folder)
    if not fs.exists(folder):
        with fs.whole_folder(folder) as staging_path:
            for dataset in datasets:
                _export_dataset(messages, dataset, staging_path)
    return spark.read.parquet(f"{folder}/changes").select(
        "dataset", *POSITION_COLUMNS, "id", "action", "load_line"
    )


def _export_dataset(messages: DataFrame, dataset: Dataset, folder: str) -> None:
    def get_partition_path(subfolder: str) -> str:
        return f"{folder}/{subfolder}/dataset={dataset.name}"

    upsert_line = concat_ws(
        "\t",
        *(
            coalesce(_format_field(field), lit(_NULL_MARKER))
            for field in dataset.fields
        ),
    )
    load_line = when(
        isnull("reason"),
        when(col("op") == "d", col("id").cast("string")).otherwise(upsert_line),
    )
    action = expr("coalesce(reason, IF(op = 'd', 'delete', 'upsert')) AS action")
    batch = deduplicate_batch(decode_batch(messages, dataset, refusal(dataset)))
    batch = stage(
        batch.select(
            *MESSAGE_COLUMNS, "reason", "id", action, load_line.alias("load_line")
        ),
        "export",
    )

    changes = batch.frame.filter(~col("action").isin(*REJECTION_REASONS)).select(
        *POSITION_COLUMNS, "id", "action", "load_line"
    )
    changes.write.parquet(get_partition_path("changes"))
    changes.filter("load_line IS NOT NULL").select(
        "action", "load_line"
    ).write.partitionBy("action").text(get_partition_path("lines"))
    invalid(batch.frame).select("reason", *MESSAGE_COLUMNS).write.parquet(
        get_partition_path("quarantine")
    )
    messages.sparkSession.range(0, 1, 1, 1).select(
        lit("\t".join(dataset.columns))
    ).write.text(get_partition_path("columns"))
    batch.discard()


def _format_field(field: Field) -> Column:
    value = f"after.`{field.column}`"
    text = expr(
        format_utc_timestamp(value)
        if field.type == "timestamp"
        else f"CAST({value} AS STRING)"
    )
    for character, escape in _ESCAPES.items() if field.type == "string" else ():
        text = replace(text, lit(character), lit(escape))
    return text
