import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from rowrelay.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_simhash_components,
)
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    collect_sorted,
    find_connected_components,
    generate_text,
    table,
    words,
)


def plain_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_components_match_brute_force(spark, either_join):
    rng = Random(1)
    originals = [words(rng, 600) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(apply_random_edits(rng, tokens, num_edits))
            for tokens in originals
            for num_edits in range(12)
        ),
    ]
    rng.shuffle(texts)
    fingerprints = [*map(plain_fingerprint, texts)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = find_connected_components([*range(len(texts))], edges)

    documents_df = table(spark, [*enumerate(texts)])
    actual = {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in find_simhash_components(documents_df).collect()
    }
    assert actual == {
        doc_id: (fingerprints[doc_id], component_ids[doc_id])
        for doc_id in component_ids
    }
    assert collect_sorted(drop_near_duplicates(documents_df)) == collect_sorted(
        (doc_id, texts[doc_id]) for doc_id in {*component_ids.values()}
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(max_bucket=3),
        SimHashConfig(max_distance=4, segments=3),
        SimHashConfig(max_distance=5),
    ],
)
def test_finds_all_pairs_within_max_hamming_distance(spark, settings):
    rng = Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    unsigned_fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for c in centres * 60
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in unsigned_fingerprints]
    pairs_df = find_near_duplicate_pairs(
        table(spark, [*enumerate(fingerprints)], "first_id bigint, fingerprint bigint"),
        settings,
    )
    assert {frozenset((row.a.key, row.b.key)) for row in pairs_df.collect()} == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= settings.max_distance
    }


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 30) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c.upper().replace("Ü", "ü")),
    ]
    documents_df = table(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id bigint, text string, document string",
    )
    components_df = find_simhash_components(documents_df).drop("fingerprint")
    assert collect_sorted(components_df) == collect_sorted(
        [(5, 5)] * 3 + [(None, 5)] + [(None, None)] * 2
    )
    deduplicated_df = drop_near_duplicates(documents_df).selectExpr(
        "doc_id", "lower(text)", "document"
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(
        [(5, text_a, "mine"), (5, text_b, "mine"), (None, text_c, "mine")]
    )
    assert (
        find_simhash_components(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )
