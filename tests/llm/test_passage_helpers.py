"""Check the vectorized passage search helpers against reference implementations. All text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa

from rowrelay.llm.passages.alignment import align_through, equal_runs
from rowrelay.llm.passages.buckets import (
    OCCURRENCE_FIELDS,
    OPEN,
    pack_occurrences,
    read_shared_occurrences,
)
from rowrelay.llm.passages.prospects import filter_runs_in_passages
from tests.llm.making import apply_random_edits


def test_vectorized_run_filter_matches_per_run_alignment():
    random, outcomes = Random(1), []
    for _ in range(80):
        target = [
            word
            for word in random.choices("abcd", k=12)
            for _ in range(random.randint(4, 9))
        ]
        source, max_edits = apply_random_edits(
            random, target, random.randrange(25)
        ), random.randrange(16)
        if runs := equal_runs(target, source, range(5, 35), range(5, 35), 4)[::3]:
            is_aligned = [
                bool(align_through(target, source, run, 50, 0.8, max_edits))
                for run in runs
            ]
            expected = [
                run for run, has_passage in zip(runs, is_aligned) if has_passage
            ]
            assert (
                filter_runs_in_passages(target, source, runs, 50, 0.8, max_edits)
                == expected
            )
            outcomes += is_aligned
    assert 50 < sum(outcomes) < len(outcomes) - 50


def test_pairs_occurrences_with_earliest_and_buffers_hot_key_once_per_batch():
    random = Random(2)
    dtype = np.dtype([*OCCURRENCE_FIELDS.items()])
    hot_key, *keys = (random.getrandbits(64) - 2**63 for _ in range(400))
    documents = [
        (random.choice([-5, 0, 7, 2**63 - 1]), random.getrandbits(63)) for _ in range(6)
    ]
    row_keys = [hot_key if n % 3 else random.choice(keys) for n in range(3000)]
    rows = [
        (key, *random.choice(documents), random.randrange(99), random.choice([0, OPEN]))
        for key in row_keys
    ]
    packed = pa.Table.from_batches(
        batch
        for chunk in np.split(np.array(rows, dtype), 5)
        for batch in pack_occurrences(chunk, 4)
    )
    buffered_records = b"".join(
        row["records"] for row in packed.to_pylist() if not row["is_repeat"]
    )
    assert (np.frombuffer(buffered_records, dtype)["key"] == hot_key).sum() == 5

    expected = []
    for key in {*row_keys}:
        occurrences = [row for row in rows if row[0] == key]
        if len({row[2] for row in occurrences}) > 1 and any(
            row[4] for row in occurrences
        ):
            earliest = min(occurrences)[:4]
            expected += [(row, earliest) for row in occurrences]
    batches = packed.sort_by(
        [("bucket", "ascending"), ("is_repeat", "ascending")]
    ).to_batches(3)
    pairs = [
        pair
        for chunk, first in read_shared_occurrences(batches, dtype)
        for pair in zip(chunk.tolist(), first.tolist())
    ]
    assert sorted(
        ((*row[:4], row[4] & OPEN), first[:4]) for row, first in pairs
    ) == sorted(expected)
