"""Train the PII tagger on a bounded sample of texts with labelled spans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from rowrelay.llm.documents import sanitised_text
from rowrelay.llm.pii.network import (
    Weights,
    compute_gradients,
    init_weights,
    encode_text,
)
from rowrelay.llm.pii.patterns import Span

_PASSAGE_CHARS = 1024
_MAX_GRADIENT_NORM = 5.0
# Standard Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


class Tagger(NamedTuple):
    kinds: tuple[str, ...]
    weights: Weights


@dataclass(frozen=True)
class Training:
    """Hyperparameters. Each step trains on a batch of ``windows`` random slices, each ``window_chars`` long."""

    features: int = 8
    hidden: int = 16
    steps: int = 700
    windows: int = 48
    window_chars: int = 96
    learning_rate: float = 0.03
    seed: int = 0


def sample_labelled_examples(
    labelled_df: DataFrame, max_passages: int = 20_000
) -> list[Example]:
    """Split rows of ``text`` and ``spans`` into 1,024-character passages and sample up to ``max_passages`` by hash.

    Spans are ``kind, start, end`` structs. Null texts yield no passages, and null or incomplete spans are ignored.
    """
    offset_col = expr(f"explode(sequence(0, length(text) - 1, {_PASSAGE_CHARS})) AS at")
    df = (
        labelled_df.select(sanitised_text().alias("text"), "spans")
        .filter("text <> ''")
        .select("*", offset_col)
    )
    overlap_sql = f"span.kind IS NOT NULL AND span.end > at AND span.start < at + {_PASSAGE_CHARS}"
    df = df.selectExpr(
        "at",
        f"substr(text, at + 1, {_PASSAGE_CHARS}) AS text",
        f"filter(spans, span -> {overlap_sql})",
    )
    return [
        Example(
            text,
            [
                Span(span.kind, max(span.start - offset, 0), span.end - offset)
                for span in spans or ()
            ],
        )
        for offset, text, spans in df.orderBy(xxhash64("text"))
        .limit(max_passages)
        .collect()
    ]


def train_tagger(examples: Sequence[Example], config: Training = Training()) -> Tagger:
    """Maximise the CRF likelihood with Adam. Kinds come from the examples; without spans, the tagger has no kinds."""
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    rng = np.random.default_rng(config.seed)
    weights = init_weights(2 * len(kinds) + 1, config.features, config.hidden, rng)
    if not kinds:
        return Tagger(kinds, weights)
    char_ids = encode_text("".join(f"{example.text}\n" for example in examples))
    tags = np.concatenate([_encode_tags(example, kinds) for example in examples])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        positions = (
            rng.integers(len(tags), size=config.windows)
            + np.arange(config.window_chars)[:, None]
        )
        grads = compute_gradients(
            weights,
            char_ids.take(positions, mode="wrap"),
            tags.take(positions, mode="wrap"),
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        learning_rate = config.learning_rate * min(1, 2 - 2 * step / (config.steps + 1))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad /= max(config.windows, grad_norm / _MAX_GRADIENT_NORM)
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - _MEAN_DECAY**step)
                / (np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )
    return Tagger(kinds, weights)


def _encode_tags(example: Example, kinds: tuple[str, ...]) -> np.ndarray:
    """Return one BIO tag per character, plus an outside tag for the trailing newline separator."""
    tags = np.zeros(len(example.text), np.uint8)
    for kind, start, end in example.spans:
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start:end][:1] -= 1
    return np.append(tags, np.uint8(0))
