"""Ready-made plans over a folder with ``documents.parquet`` and ``embeddings.parquet``, and the settings they share.

Long outputs are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from rowrelay.llm import bpe, mixing, quality
from rowrelay.llm.embeddings import embedding_components
from rowrelay.llm.lines.dedup import dedup_lines
from rowrelay.llm.passages.dedup import remove_passages, find_passages
from rowrelay.llm.pii.bootstrap import bootstrap_examples
from rowrelay.llm.pii.detection import detect_pii
from rowrelay.llm.pii.patterns import RULES
from rowrelay.llm.pii.training import train_tagger
from rowrelay.llm.sharding import write_shards
from rowrelay.llm.simhash import find_simhash_components
from rowrelay.llm.vocabularies import vocabulary_file
from rowrelay.support.frames import ensure_parallelism
from rowrelay.support.scratch import allocate_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        spark.read.parquet(f"{folder}/documents.parquet"), xxhash64("doc_id")
    )


def load_encoding_vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary(vocabulary_file("byte_bpe_50k.json"))


def load_fertility_vocabularies() -> quality.Vocabularies:
    return quality.load_vocabularies(
        *map(vocabulary_file, ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document using regex patterns and a tagger trained on this corpus.

    The per-kind counts and ``base_sha256`` cover regex matches only; ``spans`` also includes the tagger's predictions.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, folder)
    regex_spans = F.filter("spans", lambda span: ~span.by_model)
    return detect_pii(documents, train_tagger(bootstrap_examples(documents))).select(
        "doc_id",
        *(count_spans(regex_spans, kind) for kind in RULES),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(regex_spans)).cast("bigint").alias("n_by_model"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9 and select one to keep per cluster."""
    return embedding_components(spark.read.parquet(f"{folder}/embeddings.parquet"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, connecting those within a Hamming distance of 2."""
    components = find_simhash_components(read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with up to three copies per document."""
    mixed_df = mixing.mix_sources(
        read_documents(spark, folder),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        keep_unused=True,
    )
    # Duplicate input rows are sampled equally often, and each has exactly one output row with a copy_no of 0 or null.
    counts_df = mixed_df.groupBy(
        "doc_id", xxhash64("text"), "size", "source", "source_size", "target", "rate"
    ).agg(
        expr("count(copy_no) AS emitted"),
        expr("count_if(coalesce(copy_no, 0) = 0) AS originals"),
    )
    copies = expr("explode(array_repeat(emitted div originals, int(originals)))")
    return counts_df.withColumn("copies", copies).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 words that appear in an earlier document, allowing up to 20% of words to differ.

    Returns each document's ``spans``, ``removed_chars`` and a digest of the remaining text.
    """
    documents = read_documents(spark, folder).select("doc_id", "text")
    cleaned_df = remove_passages(documents, find_passages(documents), with_spans=True)
    return cleaned_df.select(
        "doc_id", "spans", "removed_chars", sha2("text", 256).alias("cleaned_sha256")
    )


def compute_token_digests(documents: DataFrame) -> DataFrame:
    """Encode and decode the documents, returning token IDs, token counts and digests of the IDs and decoded text."""
    return bpe.round_trip(documents, load_encoding_vocabulary()).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return compute_token_digests(read_documents(spark, folder)).drop("token_ids")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have a Jaccard similarity of at least 0.8 to an earlier line."""
    return dedup_lines(read_documents(spark, folder).select("doc_id", "text"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in random order to shards in scratch space, and return each document's shard and slot."""
    sharded_df = write_shards(
        read_documents(spark, folder), allocate_scratch_path(spark, "shards"), SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with its metrics and any rejection reasons."""
    documents = read_documents(spark, folder).select("doc_id", "lang", "text")
    evaluated_df = quality.apply_quality_rules(
        quality.measure_quality(documents, load_fertility_vocabularies()).drop("text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fertility_cols = ("script", "chars_per_token", "fallback_share", "token_entropy")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reasons", *fertility_cols
    )


PLANS = (
    personal_data,
    embedding_near_duplicates,
    simhash_near_duplicates,
    source_mix,
    repeated_passages,
    bpe_round_trip,
    line_dedup,
    shuffled_shards,
    quality_verdicts,
)
