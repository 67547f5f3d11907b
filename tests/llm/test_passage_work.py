"""Check that the search for edited passages prunes candidates that cannot match. All text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa

from rowrelay.llm.passages import dedup
from rowrelay.llm.passages.alignment import align_through, equal_runs
from rowrelay.llm.passages.gaps import find_gaps
from rowrelay.llm.passages.search import PassageSearch
from rowrelay.support.scratch import stage
from tests.llm.making import apply_random_edits, collect_sorted, table, words


def find_matching_passages(target, source, window, source_window):
    gap = dict.fromkeys(("doc_id", "digest", "source_doc_id", "source_start"), 0) | {
        "source_text": " ".join(source)
    }
    gap |= {
        "word": window.start,
        "end": window.stop,
        "source_word": source_window.start,
        "source_end": source_window.stop,
    }
    rows = dedup._find_passages_at_gap(
        gap,
        dedup.Excerpt(" ".join(target), 0),
        np.zeros(len(target), bool),
        PassageSearch(),
    )
    return [(row["first_word"], row["n_words"], row["identity"]) for row in rows]


def test_covered_duplicates_produce_no_gaps_in_their_original(spark):
    random = Random(10)
    original = words(random, 200)
    other = words(random, 60)
    copies = [[*original[:i], "edit!", *original[i + 1 :]] for i in range(10, 190)]
    versions = [original, other, [*other[:30], "edit!", *other[31:]], *copies]
    rows = [(n, n, " ".join(version)) for n, version in enumerate(versions)]
    covered_ranges = [(n, [[0, 200]]) for n in range(3, len(versions))]
    gaps = find_gaps(
        table(spark, rows, "rank bigint, digest bigint, text string"),
        table(spark, covered_ranges, "digest bigint, covered array<array<bigint>>"),
        PassageSearch(),
    )
    assert gaps.rows == 2
    actual = gaps.frame.select("rank", "word", "end", "is_open").collect()
    assert sorted(map(tuple, actual)) == [(1, 26, 35, False), (2, 26, 35, True)]


def test_skips_alignment_when_repeated_words_are_below_min_passage_length(monkeypatch):
    align_calls = []
    monkeypatch.setattr(dedup, "align_through", lambda *args: align_calls.append(args))
    target, source = (
        [*["of"] * 20, *[filler] * 40, *["the"] * 40, *[filler] * 40]
        for filler in ("la", "di")
    )
    assert find_matching_passages(target, source, range(60, 100), range(60, 100)) == []
    assert len(align_calls) == 0


def test_word_count_pruning_matches_exhaustive_alignment():
    random, trials_with_passages = Random(11), 0
    for trial in range(300):
        shared_words = [
            word
            for word in words(random, 70)
            for _ in range(random.randint(1, 1 + trial % 3 * 3))
        ]
        shared_words = shared_words[: random.randint(45, 70)]
        versions = shared_words, apply_random_edits(
            random, shared_words, random.randrange(16)
        )
        target, source = (
            [*words(random, 8), *version, *words(random, 8)]
            for version in random.sample(versions, 2)
        )
        windows = [range(start := random.randint(10, 30), start + 20) for _ in versions]
        runs = equal_runs(target, source, *windows, 4)
        seeds = [
            (run.start + offset, run.source_start + offset)
            for run in runs
            for offset in range(run.end - run.start - 3)
        ]
        expected_seeds = [
            (a, b)
            for a in windows[0][:-3]
            for b in windows[1][:-3]
            if target[a : a + 4] == source[b : b + 4]
        ]
        assert (
            sorted(
                (a, b)
                for a, b in seeds
                if a in windows[0][:-3] and b in windows[1][:-3]
            )
            == expected_seeds
        )

        expected = []
        is_covered = np.zeros(len(target), bool)
        for run in runs:
            if not is_covered[run.start : run.end].all() and (
                match := align_through(target, source, run, 50, 0.8, 20)
            ):
                is_covered[match.start : match.end] = True
                expected.append((match.start, match.end - match.start, match.identity))
        assert find_matching_passages(target, source, *windows) == expected
        trials_with_passages += bool(expected)
    assert 100 < trials_with_passages < 280


def test_periodic_source_excerpts_are_deduplicated_per_gap():
    text = " ".join([f"w{n:02}" for n in range(25)] * 200)
    source_spans = [
        {"source_word": i, "source_end": i + 20} for i in range(4800, 50, -50)
    ]
    gaps = [
        {"digest": 2, "word": start, "end": start + 20} | span
        for start in (0, 50)
        for span in source_spans
    ]
    batch = pa.RecordBatch.from_pylist(
        [{"rank": 1, "digest": 1, "doc_id": 1, "text": text, "gaps": gaps}]
    )
    rows = pa.Table.from_batches(
        dedup._extract_source_excerpts(PassageSearch(), [batch])
    ).to_pylist()
    assert len(rows) == 2
    assert [(row["word"], row["source_start"], row["source_word"]) for row in rows] == [
        (0, 0, 100),
        (50, 0, 100),
    ]


def test_repeated_word_runs_are_not_aligned_individually(monkeypatch):
    align_calls = []
    monkeypatch.setattr(dedup, "align_through", lambda *args: align_calls.append(args))
    target, source = (
        [word for word in ("of", "the") * 2 for _ in range(repeats)]
        for repeats in (18, 60)
    )
    assert find_matching_passages(target, source, range(10, 60), range(40, 90)) == []
    assert len(align_calls) == 0


def test_common_phrases_adjacent_in_only_one_document_produce_no_gaps(spark):
    phrases = [" ".join(f"phrase{n}-{i}" for i in range(4)) for n in range(8)]
    rows = [(n, n, text) for n, text in enumerate([*phrases, " and ".join(phrases)])]
    texts_df = table(spark, rows, "rank bigint, digest bigint, text string")
    assert (
        find_gaps(
            texts_df,
            table(spark, [], "digest bigint, covered array<array<bigint>>"),
            PassageSearch(),
        ).rows
        == 0
    )


def test_candidate_pruning_keeps_every_pair_with_a_passage():
    random = Random(12)
    rows = []
    matching_ids = set()
    unrelated_ids = set()
    gap = {"word": 8, "end": 40, "source_word": 8, "source_end": 40}
    for pair_id in range(400):
        original = words(random, random.randint(45, 60))
        other = (
            apply_random_edits(random, original, random.randrange(14))
            if pair_id % 4
            else [*original[:12], *words(random, 45)]
        )
        target, source = (
            [*words(random, random.randrange(9)), *version]
            for version in random.sample([original, other], 2)
        )
        rows += [
            {"pair": None, "text": " ".join(target), "source_text": None}
            | dict.fromkeys(gap)
        ]
        rows += [{"pair": pair_id, "text": None, "source_text": " ".join(source)} | gap]
        if not pair_id % 4:
            unrelated_ids.add(pair_id)
        elif find_matching_passages(target, source, range(8, 40), range(8, 40)):
            matching_ids.add(pair_id)
    assert len(matching_ids) > 100
    for batch_size in (1, 7, 800):
        batches = pa.Table.from_pylist(rows).to_batches(batch_size)
        retained_ids = {
            *pa.Table.from_batches(
                dedup._prune_candidate_pairs(PassageSearch(), batches)
            )["pair"].to_pylist()
        }
        assert matching_ids <= retained_ids and not retained_ids & unrelated_ids


def test_near_duplicates_pair_with_few_sources_without_losing_passages(
    spark, monkeypatch
):
    random = Random(13)
    pair_counts = []
    original_align = dedup._aligned_gaps
    original = words(random, 150)
    suffix = words(random, 20)
    versions = [original]
    for n in range(1, 200):
        edit_positions = {
            random.randrange(4, 9),
            random.randrange(9, 50),
            random.randrange(120, 145),
        }
        versions.append(
            [
                f"edit{n}" if i in edit_positions else word
                for i, word in enumerate(original)
            ]
        )
    # The last copy shares its suffix with the previous one, in a run that starts in text covered by the original.
    versions += [
        [*original[:130], edit, *original[131:], *suffix] for edit in ("one!", "two!")
    ]
    rows = [(n, n, n, " ".join(version)) for n, version in enumerate(versions)]
    texts_df = table(
        spark, rows, "rank bigint, digest bigint, doc_id bigint, text string"
    )
    known_passages = [
        {"doc_id": n, "digest": n, "first_word": 50, "n_words": 70}
        for n in range(1, len(versions))
    ]
    known_passages = spark.createDataFrame(
        pa.Table.from_pylist(known_passages, dedup._PASSAGE_SCHEMA)
    )

    def counting_align(candidates, *args):
        candidates = stage(candidates, "pairs")
        pair_counts.append(candidates.rows)
        return original_align(candidates.frame, *args)

    monkeypatch.setattr(dedup, "_aligned_gaps", counting_align)
    passages = dedup._add_edited_passages(
        known_passages, texts_df, PassageSearch()
    ).collect()
    # Two blocks per copy are paired with the original. Only the last copy's two are also paired with other copies.
    assert sum(pair_counts) <= 4 * len(versions)
    covered = {
        (row.doc_id, row.first_word + offset)
        for row in passages
        for offset in range(row.n_words)
    }
    assert covered == {
        (n, i) for n in range(1, 202) for i in range(170 if n == 201 else 150)
    }

    monkeypatch.setattr(dedup, "unsettled", lambda open_gaps, *_: open_gaps)
    monkeypatch.setattr(
        dedup,
        "pair_with_first_source",
        lambda *args: dedup.pair_with_earliest(*args).limit(0),
    )
    assert collect_sorted(passages) == collect_sorted(
        dedup._add_edited_passages(known_passages, texts_df, PassageSearch())
    )


def test_identical_gaps_share_rows_and_short_texts_are_only_sources(spark):
    random = Random(14)
    original = words(random, 49)
    phrases = [words(random, 4) for _ in range(15)]
    short_copy = [*original[:20], "edit!", *original[21:]]
    joined_phrases = [word for phrase in phrases for word in (*phrase, "and")]
    versions = [
        *[original] * 300,
        short_copy,
        [*short_copy, "more"],
        *phrases,
        joined_phrases,
    ]
    rows = [(n, n, " ".join(version)) for n, version in enumerate(versions)]
    texts_df = table(spark, rows, "rank bigint, digest bigint, text string")
    gaps = find_gaps(
        texts_df,
        table(spark, [], "digest bigint, covered array<array<bigint>>"),
        PassageSearch(),
    ).frame.collect()
    assert len(gaps) < 30
    assert [row.rank for row in gaps if row.is_open] == [301]
    assert sorted(
        occurrence.rank for row in gaps for occurrence in (row, *row.others)
    ) == [*range(300), 301]


def test_source_requires_80_percent_of_min_passage_length():
    gaps = [{"digest": 99, "word": 0, "end": 9, "source_word": 0, "source_end": 9}]
    rows = [
        dict(rank=n, digest=n, doc_id=n, text=" ".join(words(Random(15), n)), gaps=gaps)
        for n in (39, 40)
    ]
    excerpts = pa.Table.from_batches(
        dedup._extract_source_excerpts(
            PassageSearch(), [pa.RecordBatch.from_pylist(rows)]
        )
    )
    assert excerpts["source_doc_id"].to_pylist() == [40]
