from random import Random

import pytest

from rowrelay.llm.passages.alignment import edit_distance
from rowrelay.llm.passages.chaining import Run, find_best_chains
from rowrelay.llm.passages.dedup import remove_passages, find_passages
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    collect_sorted,
    generate_text,
    table,
    words,
)


def reference_edit_distance(left, right):
    row = [*range(len(right) + 1)]
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_edit_distance_matches_reference():
    random = Random(1)
    for _ in range(300):
        left, right = (random.choices("abc", k=random.randrange(80)) for _ in range(2))
        assert edit_distance(left, right) == reference_edit_distance(left, right)


def test_best_chain_score_matches_brute_force():
    random = Random(2)
    for _ in range(100):
        runs = sorted(
            Run(random.randrange(300), random.randrange(300), random.randrange(20))
            for _ in range(25)
        )
        best_scores = []
        for run in runs:
            gaps = [
                (
                    run.word - prev.word - prev.span,
                    run.source_word - prev.source_word - prev.span,
                )
                for prev in runs
            ]
            best_scores.append(
                run.span
                + 7
                + max(
                    [
                        0,
                        *(
                            s - 0.1 * sum(gap)
                            for s, gap in zip(best_scores, gaps)
                            if min(gap) > 0
                        ),
                    ]
                )
            )
        chains = [*find_best_chains(runs, 7, 0.1)]
        assert chains[0][0] == pytest.approx(max(best_scores))
        assert sorted(i for _, chain in chains for i in chain) == [*range(25)]


def test_finds_and_removes_exact_passages_of_at_least_50_words(spark):
    random = Random(3)
    passages = [
        generate_text(random, length)
        for length in [*range(40, 60), 400]
        for _ in range(3)
    ]
    contexts = [
        (f"{generate_text(random, 30)} {n}a ", f" {n}b {generate_text(random, 30)}")
        for n in range(3 * len(passages))
    ]
    texts = [
        prefix + passages[n // 3] + suffix
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    duplicate_ids = [
        n for n in range(len(texts)) if n % 3 and len(passages[n // 3].split()) >= 50
    ]

    documents = table(spark, [*enumerate(texts)])
    passages_df = find_passages(documents)
    rows = passages_df.collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in rows) == [
        (n, n - n % 3) for n in duplicate_ids
    ]
    for row in rows:
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            texts[row.doc_id][row.start : row.end]
            == source
            == passages[row.doc_id // 3]
        )
    deduped_df = remove_passages(documents, passages_df).select("doc_id", "text")
    assert collect_sorted(deduped_df) == collect_sorted(
        (n, "".join(contexts[n]) if n in duplicate_ids else text)
        for n, text in enumerate(texts)
    )


def test_finds_edited_passages_without_overstating_similarity(spark):
    random = Random(4)
    originals = [words(random, 150) for _ in range(40)]
    versions = [
        *originals,
        *(apply_random_edits(random, original, 8) for original in originals),
    ]
    texts = [
        " ".join([*words(random, 200), *version, *words(random, 200)])
        for version in versions
    ]
    rows = find_passages(table(spark, [*enumerate(texts)])).collect()
    assert {(row.doc_id, row.source_doc_id) for row in rows if row.n_words > 120} == {
        (n + 40, n) for n in range(40)
    }
    for row in rows:
        target = texts[row.doc_id][row.start : row.end].split()
        source = texts[row.source_doc_id][row.source_start : row.source_end].split()
        assert (
            0.8
            <= row.identity
            <= 1
            - reference_edit_distance(target, source) / max(len(target), len(source))
        )


def test_finds_reordered_repeated_and_widely_shared_passages(spark):
    random = Random(5)
    first, second, filler = (generate_text(random, 80) for _ in range(3))
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        f"{first} {filler} {first}",
        *(f"{n} {second}" for n in range(500)),
    ]
    rows = find_passages(table(spark, [*enumerate(texts)])).collect()
    actual = [
        (row.doc_id, row.source_doc_id, texts[row.doc_id][row.start : row.end])
        for row in rows
    ]
    assert collect_sorted(actual) == collect_sorted(
        [
            (1, 0, first),
            (1, 0, second),
            (2, 0, first),
            (2, 0, first),
            *((n, 0, second) for n in range(3, 503)),
        ]
    )


def test_covers_all_exact_duplicates_in_periodic_text_and_concatenated_fragments(spark):
    random = Random(7)
    original = words(random, 120)
    fragments = [original[i : i + 30] for i in range(0, 100, 10)]
    blocks = [
        *(words(random, random.randrange(5, 30)) for _ in range(4)),
        ["la"] * 40,
        ["a", "b", "c"] * 9,
    ]
    versions = [
        *fragments,
        original,
        original[5:],
        ["la"] * 55,
        *(sum(random.choices(blocks, k=9), []) for _ in range(150)),
    ]
    seen_ngrams, duplicate_positions = set(), set()
    for doc_id, version in enumerate(versions):
        ngrams = [tuple(version[i : i + 50]) for i in range(len(version) - 49)]
        duplicate_positions |= {
            (doc_id, i + offset)
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(50)
        }
        seen_ngrams |= {*ngrams}

    rows = find_passages(table(spark, [*enumerate(map(" ".join, versions))])).collect()
    assert (len(fragments) + 1, 0) in duplicate_positions
    assert duplicate_positions <= {
        (row.doc_id, row.first_word + offset)
        for row in rows
        for offset in range(row.n_words)
    }
    assert all(row.source_doc_id < row.doc_id and row.identity >= 0.8 for row in rows)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    shared_text = generate_text(Random(6), 60)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, EDGE_CASE_TEXTS[-1]),
        (51, shared_text),
        (51, shared_text),
        (None, f"😀 {shared_text}"),
    ]
    documents = table(
        spark,
        [(*row, "mine") for row in input_rows],
        "doc_id bigint, text string, cuts string",
    )
    deduped_df = remove_passages(documents, find_passages(documents))
    changed_texts = {50: " ", None: "😀 "}
    assert collect_sorted(deduped_df.drop("removed_chars")) == collect_sorted(
        (n, changed_texts.get(n, text), "mine") for n, text in input_rows
    )
    assert (
        remove_passages(table(spark, []), find_passages(table(spark, []))).collect()
        == []
    )
    assert find_passages(table(spark, [(1, "short"), (2, None)])).collect() == []


def replace_words_at(original, positions):
    return [f"{word}!" if i in positions else word for i, word in enumerate(original)]


def assert_reported_similarity(rows, texts):
    for row in rows:
        target = texts[row.doc_id][row.start : row.end].split()
        source = texts[row.source_doc_id][row.source_start : row.source_end].split()
        assert row.source_doc_id < row.doc_id and row.n_words >= 50
        assert (
            target
            == texts[row.doc_id].split()[row.first_word : row.first_word + row.n_words]
        )
        assert (
            0.8
            <= row.identity
            <= 1
            - reference_edit_distance(target, source) / max(len(target), len(source))
        )


def test_finds_short_passages_with_up_to_20_percent_of_words_edited(spark):
    random, pairs = Random(8), []
    for length, n_edits in [
        (50, 5),
        (50, 10),
        (60, 3),
        (60, 6),
        (60, 9),
        (60, 12),
        (100, 10),
        (100, 20),
    ]:
        for _ in range(10):
            first, second, third = (words(random, length) for _ in range(3))
            pairs.append(
                (
                    first,
                    replace_words_at(
                        first, random.sample(range(1, length - 1), n_edits)
                    ),
                )
            )
            pairs.append(
                (
                    second,
                    replace_words_at(
                        second, range(random.randint(1, 3), length, length // n_edits)
                    ),
                )
            )
            pairs.append(
                (
                    third,
                    [
                        third[0],
                        *apply_random_edits(random, third[1:-1], n_edits),
                        third[-1],
                    ],
                )
            )
    pairs = [
        (a, b)
        for a, b in pairs
        if len(b) >= 50 and 5 * reference_edit_distance(a, b) <= max(len(a), len(b))
    ]
    texts = [
        " ".join([*words(random, 40), *version, *words(random, 40)])
        for pair in pairs
        for version in pair
    ]
    rows = find_passages(table(spark, [*enumerate(texts)])).collect()
    actual = {(row.doc_id, row.source_doc_id) for row in rows}
    assert actual == {
        (n + 1, n) for n in range(0, len(texts), 2)
    }, f"{len(actual)} of {len(pairs)}"
    assert_reported_similarity(rows, texts)


def test_finds_edited_copy_when_earlier_documents_contain_all_its_phrases(spark):
    random, versions, copy_ids = Random(9), [], []
    for step in (40, 10, 6):
        original = words(random, 120)
        versions += [*(original[max(i, 0) : i + 39] for i in range(-30, 116)), original]
        copy_ids.append(len(versions))
        versions.append(replace_words_at(original, range(step - 1, 115, step)))
    # Here the only edit and its context on both sides fall within an earlier fragment.
    original = words(random, 60)
    versions += [
        original[:35],
        original[15:45],
        original[25:],
        original,
        replace_words_at(original, [30]),
    ]
    copy_ids.append(len(versions) - 1)
    texts = [*map(" ".join, versions)]
    rows = find_passages(table(spark, [*enumerate(texts)])).collect()
    covered = {
        (row.doc_id, row.source_doc_id, row.first_word + offset)
        for row in rows
        for offset in range(row.n_words)
    }
    expected = {(n, n - 1, i) for n in copy_ids for i in range(len(versions[n]))}
    assert covered == expected, f"{len(covered)} of {len(expected)}"
    assert_reported_similarity(rows, texts)
