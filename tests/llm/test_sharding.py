from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from rowrelay.llm.sharding import fisher_yates, write_shards
from tests.llm.making import EDGE_CASE_TEXTS, collect_sorted, table


def assert_shards_balanced_and_contiguous(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s in range(n_shards) for slot in range(counts[s])
    }


def test_fisher_yates_permutations_are_uniform():
    random = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, random)) for _ in range(24_000))
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_row_order_is_random_and_depends_only_on_data_and_seed(spark, tmp_path):
    documents = table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(1003)])
    rows = (
        write_shards(documents, str(tmp_path / "a"), 7, bucket_bytes=100)
        .orderBy("shard", "slot")
        .collect()
    )
    assert_shards_balanced_and_contiguous(rows, 7)
    assert collect_sorted(row[:2] for row in rows) == collect_sorted(documents)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(1003))[0, 1]) < 0.1
    assert collect_sorted(rows) == collect_sorted(
        write_shards(documents.repartition(5), str(tmp_path / "b"), 7, bucket_bytes=100)
    )
    assert collect_sorted(rows) != collect_sorted(
        write_shards(documents, str(tmp_path / "c"), 7, seed=1, bucket_bytes=100)
    )


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark, tmp_path):
    input_rows = [(1, "same")] * 9000 + [(doc_id, "other") for doc_id in range(3000)]
    rows = write_shards(table(spark, input_rows), str(tmp_path / "shards"), 4).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    assert Counter(row[:2] for row in rows) == Counter(input_rows)
    assert all(
        2150 < count < 2350
        for count in Counter(row.shard for row in rows if row.text == "same").values()
    )


def test_handles_nulls_conflicting_columns_and_more_shards_than_rows(spark, tmp_path):
    input_rows = [(None, text, "mine", "old") for text in EDGE_CASE_TEXTS]
    documents = table(
        spark, input_rows, "doc_id bigint, text string, bucket string, shard string"
    )
    rows = write_shards(documents, str(tmp_path / "shards"), 40).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert collect_sorted(row[:3] for row in rows) == collect_sorted(
        row[:3] for row in input_rows
    )


def test_nearly_identical_rows_are_not_treated_as_duplicates(spark, tmp_path):
    map_expr = "map(1, IF(id < 2, array(), array(int(NULL)))) AS m"
    df = spark.range(4).selectExpr("timestamp_micros(id % 2) AS at", map_expr)
    assert collect_sorted(
        write_shards(df, str(tmp_path / "shards"), 2).select("at", "m")
    ) == collect_sorted(df)


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    assert (
        write_shards(table(spark, []), str(tmp_path / "shards"), 3)
        .select("doc_id", "shard", "slot")
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(table(spark, [(1, "a")]), str(tmp_path / "shards"), 3)
