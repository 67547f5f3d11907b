from random import Random

import pytest
from tokenizers import Tokenizer

from rowrelay.llm import bpe
from rowrelay.llm.vocabularies import vocabulary_file
from tests.llm.making import EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return bpe.load_vocabulary(vocabulary_file("byte_bpe_50k.json", tokenizer_folder))


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return Tokenizer.from_file(
        str(vocabulary_file("byte_bpe_50k.json", tokenizer_folder))
    )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = Random(1)
    fragments = [
        *" \n\t'sdtA1.é中😀 ՘\x1c",
        "'ll",
        "'S",
        "  ",
        "<|endoftext|>",
        "<|endoftext",
        "\U00011de0",
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        generate_text(rng, 3000).replace(" ", ""),
        "".join(f"{chr(code_point)}'s " for code_point in code_points),
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = bpe.decode(
        bpe.encode(table(spark, [*enumerate(texts)]), vocabulary), vocabulary
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_scan_merge_matches_heap_merge(vocabulary):
    rng = Random(2)
    for _ in range(500):
        token_ids = [
            vocabulary.byte_ids[byte]
            for byte in rng.choices(b"aaethr=-", k=rng.randrange(60))
        ]
        assert bpe.merge_by_scanning([*token_ids], vocabulary) == bpe.merge_with_heap(
            [*token_ids], vocabulary
        )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = Random(3)
    sequences = [
        None,
        [],
        [None, 65, -1],
        *([rng.choice([rng.randrange(300), 50256, 60000])] * 2 for _ in range(99)),
    ]
    sequences += [rng.choices(range(94, 256), k=12) for _ in range(200)]
    for row in bpe.decode(
        table(spark, [*enumerate(sequences)], "id bigint, token_ids array<int>"),
        vocabulary,
    ).collect():
        non_negative_ids = [
            token_id
            for token_id in row.token_ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == library.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, vocabulary):
    df = table(
        spark,
        [(None, "a", "old", 5)] * 2,
        "doc_id bigint, text string, token_ids string, row int",
    )
    assert [*map(tuple, bpe.encode(df, vocabulary).collect())] == [
        (None, "a", [64], 5)
    ] * 2
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(vocabulary_file("word_bpe_49k.json", tokenizer_folder))
