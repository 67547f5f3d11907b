from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from rowrelay.support.scratch import stage
from tests.llm.making import EDGE_CASE_TEXTS, collect_sorted, generate_text, table

pytestmark = pytest.mark.usefixtures("tokenizer_folder")

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "n_lines",
    "others",
    "row",
    "token_ids",
    "Script",
    "carried_0",
    "`a.b c``d`",
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    random = Random(1)
    header = generate_text(random, 10)
    bodies = [generate_text(random, 100) for _ in range(30)]
    texts = [
        *(f"{header}\n{body}" for body in bodies),
        "too short",
        bodies[1],
        bodies[2].title(),
    ]
    rows = [
        (doc_id, text, "aa", "b" if doc_id < 4 else "a", len(text))
        for doc_id, text in enumerate(texts)
    ]
    documents = table(spark, rows, SCHEMA)
    results = []
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    for name, apply in corpus_pipeline.STAGES:
        documents = stage(apply(spark, documents, str(tmp_path)), name).frame
        results.append(documents.collect())
    quality_filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert collect_sorted(quality_filtered) == collect_sorted(
        row for row in rows if row[0] != 30
    )
    assert {row.doc_id: row.text for row in line_deduped} == dict(enumerate(bodies)) | {
        0: texts[0],
        32: texts[32],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert collect_sorted(doc_deduped) == collect_sorted(
        row for row in line_deduped if row.doc_id != 32
    )
    assert Counter(row.doc_id for row in mixed if row.source == "b") == dict.fromkeys(
        range(4), 3
    )
    assert collect_sorted(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == collect_sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == collect_sorted(
        encoded
    )


@pytest.mark.parametrize(
    "name, apply",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, name, apply
):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(2), 80)]
    rows = [
        (doc_id or None, text, None, None, None, *CONFLICTING_COLUMNS)
        for doc_id, text in enumerate(texts)
    ] * 2
    documents = table(
        spark,
        rows,
        ", ".join([SCHEMA, *(f"{column} string" for column in CONFLICTING_COLUMNS)]),
    )
    result_df = apply(spark, documents, "")
    assert len(texts) - 1 in {row.doc_id for row in result_df.collect()}
    if apply is not corpus_pipeline.encode_as_tokens:
        assert result_df.dtypes == documents.dtypes
        assert {*map(tuple, result_df.collect())} <= {*rows}
    assert apply(spark, table(spark, [], SCHEMA), "").collect() == []


def test_quality_stage_requires_only_text_and_lang_columns(spark):
    rows = [(generate_text(Random(3), 80), "aa"), ("too short", "aa")]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, table(spark, rows, "text string, lang string"), ""
    )
    assert collect_sorted(filtered_df) == rows[:1]
