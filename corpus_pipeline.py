"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, documents, folder)``. Its output is materialized as Parquet and read by the next stage, so
losing an executor recomputes at most one stage. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from rowrelay.llm import mixing, plans, quality
from rowrelay.llm.documents import WORD_PATTERN
from rowrelay.llm.lines.dedup import dedup_lines
from rowrelay.llm.simhash import SimHashConfig, drop_near_duplicates
from rowrelay.support.scratch import stage


def keep_good_documents(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Null, empty and short texts are dropped."""
    metrics_df = quality.measure_quality(
        _alias_passthrough_columns(documents, "text", "lang"),
        plans.load_fertility_vocabularies(),
    )
    return _restore_passthrough_columns(
        quality.apply_quality_rules(metrics_df).filter("kept"), documents
    )


def remove_repeated_lines(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars``. Rows that lose all their words are dropped."""
    deduped_df = dedup_lines(
        _alias_passthrough_columns(documents, "doc_id", "text", "n_chars")
    )
    is_unchanged = size("removed_lines") == 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return _restore_passthrough_columns(
        deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)), documents
    )


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        documents, SimHashConfig(shingle_words=3, max_distance=2)
    )


def mix_to_target_weights(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Resample to the target source weights. Each row appears zero to three times, and copies share the same id."""
    aliased_df = _alias_passthrough_columns(documents, "doc_id", "text", "source")
    return _restore_passthrough_columns(
        mixing.mix_sources(
            aliased_df, mixing.round_robin_weights(plans.SOURCE_WEIGHTS)
        ),
        documents,
    )


def encode_as_tokens(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. A null text has no tokens."""
    return plans.compute_token_digests(documents)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents.parquet``, with the results between them in scratch space."""
    documents = plans.read_documents(spark, folder)
    previous_output = None
    for name, transform in STAGES:
        stage_output = stage(transform(spark, documents, folder), name)
        if previous_output:
            previous_output.discard()
        documents = stage_output.frame
        previous_output = stage_output
    return documents


def _alias_passthrough_columns(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` so that columns added by an operator cannot overwrite them."""
    names = [
        name if name in required_cols else f"carried_{index}"
        for index, name in enumerate(documents.columns)
    ]
    return documents.toDF(*names)


def _restore_passthrough_columns(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Undo `_alias_passthrough_columns`. Relies on operators preserving column order and appending new columns."""
    return df.select(df.columns[: len(documents.columns)]).toDF(*documents.columns)
