"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
import time
from itertools import product
from random import Random

import numpy as np
import pytest

from rowrelay.llm.pii import network
from rowrelay.llm.pii.bootstrap import bootstrap_examples, generate_synthetic_examples
from rowrelay.llm.pii.detection import (
    CORE_CHARS,
    detect_pii,
    mask_pii,
    merge_overlapping_spans,
    predict_spans,
)
from rowrelay.llm.pii.patterns import RULES, Span, pattern_spans
from rowrelay.llm.pii.training import sample_labelled_examples, train_tagger
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_sorted,
    generate_text,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    random = Random(0)
    return train_tagger(
        bootstrap_examples(
            table(spark, [(doc_id, generate_text(random, 60)) for doc_id in range(400)])
        )
    )


def compute_path_scores(weights, symbols):
    emissions = network.compute_emission_scores(weights, symbols)[:, :, 0].astype(float)
    transitions = weights.transitions
    paths = product(range(emissions.shape[1]), repeat=len(symbols))
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


def test_linear_time_patterns_match_reference_patterns():
    random = Random(1)
    unvalidated_rules = {
        kind: rule._replace(check=bool) for kind, rule in RULES.items()
    }
    for _ in range(5000):
        text = "".join(
            random.choices(
                ["1", "25", "1.", ".", "@", "a", "b.c", "_", "+", "-", " ", "(", "é"],
                k=25,
            )
        )
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        assert pattern_spans(text, unvalidated_rules) == expected


def test_validation_drops_invalid_matches_without_retrying():
    text = "😀 0001.2.3.255 | 1.2.3.256 | 4111 1111-1111 1111 | 4111111111111112 | +1 234 5678 | +1 234 567"
    assert [(kind, text[start:end]) for kind, start, end in pattern_spans(text)] == [
        ("ip", "0001.2.3.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 234 5678"),
    ]
    start_time = time.process_time()
    assert pattern_spans("@ +" + "9" * 300_000 + " " + "9" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 2


def test_gradients_and_decoding_match_brute_force():
    random = np.random.default_rng(2)
    for _ in range(30):
        weights = network.init_weights(3, 2, 3, random)
        weights.transitions[:] = random.normal(size=(3, 3))
        symbols, tags = random.integers(3, size=(4, 1)), random.integers(3, size=(4, 1))
        path_scores = compute_path_scores(weights, symbols)
        decoded = network.decode_tags(
            network.compute_emission_scores(weights, symbols), weights.transitions
        )
        assert tuple(decoded[:, 0]) == max(path_scores, key=path_scores.get)
        for name, gradient in (
            network.compute_gradients(weights, symbols, tags)._asdict().items()
        ):
            step = (random.normal(size=gradient.shape) / 200).astype(np.float32)
            perturbed_weights = [
                weights._replace(**{name: getattr(weights, name) + delta})
                for delta in (step, -step)
            ]
            perturbed_scores = [
                compute_path_scores(w, symbols) for w in perturbed_weights
            ]
            loss_plus, loss_minus = (
                np.logaddexp.reduce([*scores.values()]) - scores[tuple(tags[:, 0])]
                for scores in perturbed_scores
            )
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (gradient * step).sum(), rel=0.02, abs=5e-6
            )


def test_held_out_accuracy(tagger):
    random = Random(3)
    examples = generate_synthetic_examples(
        [generate_text(random, 150) for _ in range(600)], 600, seed=9
    )
    predictions = predict_spans([example.text for example in examples], tagger)
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))
    assert predict_spans([generate_text(random, 100_000)], tagger) == [[]]


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = generate_text(Random(4), 200)
    phone = "(212) 555-0147"
    starts = range(CORE_CHARS - 70, CORE_CHARS + 70)
    predictions = predict_spans(
        [f"{filler[: start - 2]}a {phone} {filler}" for start in starts], tagger
    )
    assert predictions == [
        [Span("phone", start, start + len(phone))] for start in starts
    ]
    disjoint_spans = [Span("ip", 30, 40), Span("ip", 50, 52)]
    detections = [
        (Span("phone", 5, 20), 9),
        (Span("card", 10, 30), 20),
        *((span, 1) for span in disjoint_spans),
    ]
    assert merge_overlapping_spans(detections) == [Span("card", 5, 30), *disjoint_spans]


def test_combines_and_masks_tagger_and_pattern_spans(spark, tagger):
    text = "😀 kama 212-555-0147 dole 10.0.0.7 bitu sam [at] example [dot] org wena kim@example.com rado"
    detected_df = detect_pii(table(spark, [(1, text)]), tagger)
    kinds = [(span.kind, span.by_model) for span in detected_df.first().spans]
    assert kinds == [("email", True), ("email", False), ("ip", False), ("phone", True)]
    assert (
        mask_pii(detected_df).first().text
        == "😀 kama <PHONE> dole <IP> bitu <EMAIL> wena <EMAIL> rado"
    )


def test_handles_edge_case_texts_duplicate_rows_conflicting_columns_and_empty_input(
    spark, tagger
):
    documents = table(
        spark,
        [(None, text, "old") for text in EDGE_CASE_TEXTS * 2],
        f"{DOCUMENT_SCHEMA}, spans string",
    )
    masked_df = mask_pii(detect_pii(documents, tagger))
    assert collect_sorted(masked_df) == collect_sorted(
        (None, text, []) for text in EDGE_CASE_TEXTS * 2
    )
    untrained_tagger = train_tagger(bootstrap_examples(table(spark, [])))
    assert detect_pii(table(spark, []), untrained_tagger).collect() == []
    assert detect_pii(table(spark, [(1, "a@b.c")]), untrained_tagger).first().spans == [
        ("email", 0, 5, False)
    ]


def test_hand_labelled_texts_are_sampled_as_passages(spark):
    rows = [
        ("a" * 1030, [("name", 1020, 1028), None, (None, 1, 2)]),
        (None, None),
        ("b", None),
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert sorted(sample_labelled_examples(labelled_df)) == [
        ("a" * 6, [Span("name", 0, 4)]),
        ("a" * 1024, [Span("name", 1020, 1028)]),
        ("b", []),
    ]
    assert len(sample_labelled_examples(labelled_df, max_passages=2)) == 2
