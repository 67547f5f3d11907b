"""Tests for the output columns and digests of the built-in plans, and for operator results after task failures."""

import zlib
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from rowrelay.llm import mixing, plans
from rowrelay.llm.__main__ import main
from rowrelay.llm.cross_checks import EMBEDDING_COMPONENTS_SQL
from rowrelay.llm.lines.dedup import dedup_lines
from rowrelay.llm.passages.dedup import find_passages
from rowrelay.llm.sharding import write_shards
from rowrelay.llm.simhash import drop_near_duplicates
from rowrelay.support.scratch import allocate_scratch_path
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.making import DOCUMENT_SCHEMA, collect_sorted, generate_text, table
from tests.test_task_failures import fail_first_task_attempts

# The email and IP addresses are synthetic test data.
TEXT = "Hello 10.0.0.1 é kim@example.com 10.0.0.2"
SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string"


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (1, TEXT, "en", "b"),
        (2, None, None, None),
        *[(3, "Hello world", "en", "a")] * 2,
    ]
    table(spark, rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_pii_spans_are_sorted_by_kind_then_offset(spark, folder):
    spans = "email:17:32,ip:6:14,ip:33:41"
    assert to_sorted_tuples(plans.personal_data(spark, folder)) == [
        (1, 1, 2, 0, 0, sha256_hex(spans), spans, 0),
        *((doc_id, 0, 0, 0, 0, sha256_hex(""), "", 0) for doc_id in (2, 3, 3)),
    ]


def test_fingerprints_are_16_hex_digits(spark, folder):
    fingerprint = spark.range(1).select(xxhash64(lit("hello world"))).first()[0] % 2**64
    assert to_sorted_tuples(plans.simhash_near_duplicates(spark, folder))[1:] == [
        (2, "0" * 16, 2),
        *[(3, f"{fingerprint:016x}", 3)] * 2,
    ]


def test_source_mix_reports_every_row_once(spark, folder):
    rows = to_sorted_tuples(
        plans.source_mix(spark, folder),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert [row[:4] for row in rows] == [
        (1, 5, 5, 6.0),
        (2, 0, 0, 0.0),
        (3, 2, 4, 3.0),
        (3, 2, 4, 3.0),
    ]
    assert (
        rows[0][4] in (5, 10) and rows[1][4] == 0 and rows[2][4] == rows[3][4] in (0, 2)
    )


def test_removes_repeated_passages_and_reports_every_document(spark, tmp_path):
    shared_text = generate_text(Random(1), 60)
    table(
        spark, [(1, shared_text), (2, f"é {shared_text} end"), (3, None)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = plans.repeated_passages(spark, str(tmp_path))
    result_df = result_df.select(
        "doc_id",
        "spans.start",
        "spans.end",
        "spans.source_doc_id",
        "removed_chars",
        "cleaned_sha256",
    )
    assert collect_sorted(result_df) == [
        (1, [], [], [], 0, sha256_hex(shared_text)),
        (2, [2], [2 + len(shared_text)], [1], len(shared_text), sha256_hex("é  end")),
        (3, [], [], [], 0, None),
    ]


def test_token_digests(spark, folder, tokenizer_folder):
    actual = to_sorted_tuples(plans.bpe_round_trip(spark, folder))
    assert actual[1:] == [
        (2, 0, sha256_hex(""), sha256_hex("")),
        *[(3, 2, sha256_hex("15496,995"), sha256_hex("Hello world"))] * 2,
    ]


def test_shards_report_size_and_checksum_of_written_records(spark, folder):
    texts = [(1, TEXT.encode()), (2, b""), (3, b"Hello world"), (3, b"Hello world")]
    actual = to_sorted_tuples(plans.shuffled_shards(spark, folder).drop("shard"))
    assert actual == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", 0, None)
        for doc_id, text in texts
    ]


def test_plan_runs_from_command_line(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("rowrelay.llm.__main__.new_session", lambda settings: spark)
    main(["line_dedup", folder, str(tmp_path / "result")])
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "result")), "doc_id", "n_lines"
    ) == [(1, 1), (2, 0), (3, 1), (3, 1)]


def test_embedding_clusters_match_duckdb_on_sample_data(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_folder}/embeddings.parquet'"
        )
        expected = connection.sql(EMBEDDING_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(plans.embedding_near_duplicates(spark, sample_folder), expected)


def test_quality_predictions_match_sample_labels(
    spark, sample_folder, tokenizer_folder
):
    predictions_df = plans.quality_verdicts(spark, sample_folder).filter(
        "NOT base_failed"
    )
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.995 and retention_by_label[0] < 0.1


@pytest.mark.parametrize(
    "operator",
    [
        dedup_lines,
        find_passages,
        drop_near_duplicates,
        lambda df: mixing.mix_sources(df, mixing.round_robin_weights([1, 3])),
        lambda df: write_shards(
            df, allocate_scratch_path(df.sparkSession, "shards"), 3
        ),
    ],
    ids=["lines", "passages", "simhash", "mixing", "sharding"],
)
def test_task_retries_do_not_change_results(spark, operator):
    documents = table(
        spark,
        [(n, generate_text(Random(n % 7), 60), "en", "ab"[n % 2]) for n in range(30)],
        SCHEMA,
    )
    assert collect_sorted(
        operator(fail_first_task_attempts(documents))
    ) == collect_sorted(operator(documents))
