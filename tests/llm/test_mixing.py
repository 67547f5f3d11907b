import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import length

from rowrelay.llm.mixing import weights_by_name, round_robin_weights, mix_sources
from tests.llm.making import collect_sorted, table

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, doc_counts_by_source: dict):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return table(
        spark,
        [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_join):
    # Weights are 1, 2, 3, 1. "b" is capped at 300 of 10,000 words; redistributing its excess pushes "a" over its cap too.
    documents = make_corpus(spark, {"Z": 600, "a": 100, "b": 10, None: 290})
    rows = mix_sources(
        documents, round_robin_weights([1, 2, 3]), keep_unused=True
    ).collect()
    assert {row.source: row.target for row in rows} == {
        "Z": 3350,
        "a": 3000,
        "b": 300,
        None: 3350,
    }
    copy_counts = Counter(row.doc_id for row in rows if row.copy_no is not None)
    assert len({row.doc_id for row in rows}) == 1000
    assert all(
        math.floor(row.rate) <= copy_counts[row.doc_id] <= math.ceil(row.rate)
        for row in rows
    )
    counts_by_source = Counter(row.source for row in rows if row.copy_no is not None)
    assert counts_by_source == pytest.approx(
        {"Z": 335, "a": 300, "b": 30, None: 335}, rel=0.1
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents = make_corpus(spark, {"a": 100, "b": 60, "unwanted": 5})
    weights = weights_by_name({"a": 1, "b": 4})
    baseline = collect_sorted(mix_sources(documents, weights))
    assert baseline == collect_sorted(mix_sources(documents.repartition(7), weights))
    assert baseline != collect_sorted(mix_sources(documents, weights, seed=1))
    assert {row[2] for row in baseline} == {"a", "b"}


def test_small_sources_with_skewed_document_sizes_are_close_to_target(spark):
    random = Random(1)
    rows = [
        (doc_id, "w " * int(random.lognormvariate(5, 1)), f"source {doc_id % 20}")
        for doc_id in range(1000)
    ]
    mixed_df = mix_sources(table(spark, rows, SCHEMA), round_robin_weights([1, 2, 3]))
    totals = mixed_df.groupBy("source", "target").sum("size").collect()
    assert all(
        abs(sampled_size / target - 1) < 0.04 for _, target, sampled_size in totals
    )


def test_extra_copy_probability_equals_fractional_rate_regardless_of_size(spark):
    documents = table(
        spark,
        [(doc_id, "w " * (1 + 9 * (doc_id % 2)), "a") for doc_id in range(20_000)],
        SCHEMA,
    )
    counts_by_size = dict(
        mix_sources(documents, round_robin_weights([1]), share=1.3)
        .groupBy("size")
        .count()
        .collect()
    )
    assert counts_by_size == pytest.approx({1: 13_000, 10: 13_000}, abs=150)


def test_handles_budget_above_all_caps_with_custom_size_column(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"a": 2, "b": 1}),
        round_robin_weights([1]),
        share=9,
        max_rate=2,
        size=length("text"),
    )
    assert collect_sorted(mixed_df.select("doc_id", "size", "copy_no")) == [
        (n, 50, copy) for n in range(3) for copy in (0, 1)
    ]


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, either_join
):
    rows = [(None, "w " * 50_000, None, "mine", "old")] * 2
    rows += [(1, None, "blank", "mine", "old"), (2, "", "blank", "", "")]
    mixed_df = mix_sources(
        table(spark, rows, f"{SCHEMA}, key string, rate string"),
        round_robin_weights([1, 2, 3]),
    )
    assert (
        collect_sorted(mixed_df.drop("text"))
        == [(None, None, "mine", 1.0, 50_000, 100_000, 100_000.0, 0)] * 2
    )
    assert (
        mix_sources(table(spark, [], SCHEMA), round_robin_weights([1])).collect() == []
    )
