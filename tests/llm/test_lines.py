from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowrelay.llm.lines import dedup
from rowrelay.llm.lines.dedup import dedup_lines
from rowrelay.llm.lines.postings import Postings
from rowrelay.llm.lines.prefixes import ENTRY_DTYPE, generate_prefix_entries
from rowrelay.llm.lines.rarity import CELL_BITS
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    apply_random_edits,
    collect_sorted,
    table,
    words,
)


def reference_dedup(texts, threshold):
    seen = []
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := set(line.encode().split()):
                if any(
                    len(tokens & other) >= threshold * len(tokens | other)
                    for other in seen
                    if tokens & other
                ):
                    removed.append(line_no)
                seen.append(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed


@pytest.mark.parametrize(
    "threshold, bucket_entries",
    [("0.8", 250_000), ("0.8", 40), ("0.5", 250_000), ("1", 250_000)],
)
def test_dedup_lines_matches_brute_force(spark, threshold, bucket_entries):
    random = Random(1)
    common_words = words(random, 9)
    originals = [words(random, length) for length in (8, 10, 15, 20, 40, 600)]
    lines = [
        apply_random_edits(random, line, random.randrange(2 + len(line) // 4))
        for line in originals
        for _ in range(50)
    ]
    lines += [random.choices(common_words, k=random.randrange(10)) for _ in range(300)]
    random.shuffle(lines)
    texts = [
        *("\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, 600, 6)),
        *EDGE_CASE_TEXTS * 2,
    ]
    deduped_df = dedup_lines(
        table(spark, [*enumerate(texts)]), float(threshold), bucket_entries
    )
    assert collect_sorted(deduped_df) == collect_sorted(
        reference_dedup(texts, Fraction(threshold))
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    text = "a b c d\ne d c b a\n\nb c d e\n\nA b c d\na  b\tc d d"
    assert collect_sorted(dedup_lines(table(spark, [(1, text)]))) == [
        (1, "a b c d\n\n\nA b c d", 7, [1, 3, 6])
    ]


def test_near_duplicate_cluster_yields_few_candidates_per_line():
    shared_text = " ".join(words(Random(2), 30))
    documents = pa.record_batch(
        {"rank": range(3000), "text": [f"{shared_text} {i}" for i in range(3000)]}
    )
    entries = np.concatenate(
        [*generate_prefix_entries(documents, np.zeros(2**CELL_BITS, np.uint8), 0.8)]
    )
    entries = np.sort(entries, order=["token", "size", "rank"])
    result = Postings(entries, 0.8).search(np.arange(len(entries)), quota=2)
    assert len(result.probes) <= 2 * len(entries)
    assert set(entries["rank"][result.probes]) == set(range(1, 3000))


@pytest.fixture
def bucket_sizes(monkeypatch) -> list[int]:
    """Return a list that records the entry count of every bucket in each search pass."""
    sizes, original_search = [], dedup._search

    def counting_search(entries, *args):
        bucket_bytes = (
            entries.groupBy("bucket").agg(F.sum(F.length("entries"))).collect()
        )
        sizes.extend(n_bytes // ENTRY_DTYPE.itemsize for _, n_bytes in bucket_bytes)
        return original_search(entries, *args)

    monkeypatch.setattr(dedup, "_search", counting_search)
    return sizes


def test_templated_lines_scale_linearly_with_small_buckets(spark, bucket_sizes):
    templated_lines = [f"posted by user{i} last week" for i in range(6000)]
    texts = [*templated_lines[:5990], "posted by last week", *templated_lines[5990:]]
    deduped_df = dedup_lines(table(spark, [*enumerate(texts)]), bucket_entries=200)
    assert collect_sorted(deduped_df.filter("text = ''").select("doc_id")) == [
        *zip(range(5990, 6001))
    ]
    assert max(bucket_sizes) <= 4 * 200
    assert sum(bucket_sizes) <= 6 * len(texts)


def test_buckets_stay_small_when_all_tokens_are_common(
    spark, either_join, bucket_sizes
):
    random = Random(3)
    common_words = [f"w{i}" for i in range(18)]
    texts = [
        " ".join(random.sample(common_words, random.choice([8, 9, 10])))
        for _ in range(1200)
    ]
    deduped_df = dedup_lines(table(spark, [*enumerate(texts)]), bucket_entries=60)
    assert collect_sorted(deduped_df) == collect_sorted(
        reference_dedup(texts, Fraction("0.8"))
    )
    assert max(bucket_sizes) <= 8 * 60


def test_handles_duplicate_and_null_ids_conflicting_columns_and_empty_input(spark):
    input_rows = [
        (None, "head\nlast"),
        (2, "head\nbody"),
        (2, "head\nbody"),
        (1, "head"),
    ]
    documents = table(
        spark,
        [(*row, "mine", 0) for row in input_rows],
        f"{DOCUMENT_SCHEMA}, lines string, n_lines int",
    )
    assert collect_sorted(dedup_lines(documents)) == collect_sorted(
        [
            (1, "head", "mine", 1, []),
            *[(2, "body", "mine", 2, [0])] * 2,
            (None, "last", "mine", 2, [0]),
        ]
    )
    assert dedup_lines(table(spark, [])).collect() == []
    assert collect_sorted(dedup_lines(table(spark, [(1, " "), (2, " ")]))) == [
        (1, " ", 1, []),
        (2, " ", 1, []),
    ]


def test_null_id_does_not_collide_with_max_bigint_id(spark):
    deduped_df = dedup_lines(
        table(spark, [(2**63 - 1, "same line"), (None, "same line")])
    )
    assert collect_sorted(deduped_df.select("text")) == [("",), ("same line",)]
