"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfghklmnprstvw"
    for vowel in ("a", "e", "i", "o", "en", "ür")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no break space\x85next\x1cfile\x00null",
    "Émoji 😀 𝒳 中文字符 ΣΑΣ İı é́\n\nsecond line\r\n",
    "x" * 70_000,
    "again and " * 20_000,
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, with three partitions unless it is empty."""
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.table(dict(zip(empty_df.columns, map(list, zip(*rows))))), schema
    ).repartition(3)


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of the word list with ``num_edits`` random substitutions, deletions or insertions."""
    result = [*original]
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        result[index : index + num_deleted] = words(rng, num_inserted)
    return result


def find_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node_id: node_id for node_id in node_ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def collect_sorted(data) -> list[tuple]:
    return sorted(
        map(tuple, data.collect() if isinstance(data, DataFrame) else data), key=repr
    )
