"""Count-based prefilters that bound where two excerpts can share a passage, at far lower cost than alignment.

A passage starts and ends on matching words, and at least ``min_identity`` of its words match. In each text it must
therefore lie in a span with at least that density of shared words. The filters produce no false negatives.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EPSILON = 1e-6
_NUM_HASH_CODES = 2**13
_PAIR_BATCH_SIZE = 2**7
_DENSITY_STEPS = 2**10


class ExcerptBatch(NamedTuple):
    """One side of each excerpt pair, as offsets into word ``hashes``, with the range that a passage must overlap."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    near_starts: np.ndarray
    near_stops: np.ndarray


def candidate_pair_mask(
    target: ExcerptBatch, source: ExcerptBatch, min_words: int, min_identity: float
) -> np.ndarray:
    """Flag pairs whose shared unigrams and trigrams allow a passage. Hash collisions only add false positives."""
    is_candidate = np.zeros(len(target.starts), bool)
    width = max(target.sizes.max(initial=0), source.sizes.max(initial=0), min_words)
    codes = [
        np.append(side.hashes.astype(np.uint16), np.zeros(width, np.uint16))
        for side in (target, source)
    ]
    for batch_start in range(0, len(is_candidate), _PAIR_BATCH_SIZE):
        pairs = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(is_candidate))
        )
        words = [
            sliding_window_view(arr, width)[side.starts[pairs]]
            for arr, side in zip(codes, (target, source))
        ]
        for q, side_idx in ((1, 1), (1, 0), (3, 1)):
            if q <= min_words and len(pairs):
                is_shared = _shared_qgram_mask(words[side_idx], words[1 - side_idx], q)
                mask = _has_dense_span(
                    is_shared,
                    (target, source)[side_idx],
                    pairs,
                    q,
                    min_words,
                    1 - q * (1 - min_identity),
                )
                pairs, words = pairs[mask], [arr[mask] for arr in words]
        is_candidate[pairs] = True
    return is_candidate


def _shared_qgram_mask(
    words: np.ndarray, other_words: np.ndarray, q: int
) -> np.ndarray:
    """Flag the q-grams in each row of ``words`` whose hash also occurs in the same row of ``other_words``."""

    def hash_to_slots(codes: np.ndarray) -> np.ndarray:
        grams = codes
        for offset in range(1, q):
            grams = grams[:, :-1] * np.uint16(31) + codes[:, offset:]
        return (grams & _NUM_HASH_CODES - 1) + np.arange(len(codes))[
            :, None
        ] * _NUM_HASH_CODES

    table = np.zeros(len(words) * _NUM_HASH_CODES, bool)
    table[hash_to_slots(other_words)] = True
    return table.take(hash_to_slots(words))


def _has_dense_span(
    is_shared: np.ndarray,
    side: ExcerptBatch,
    pairs: np.ndarray,
    q: int,
    min_words: int,
    density: float,
) -> np.ndarray:
    """Flag pairs with a span that overlaps the required range and shares enough q-grams to contain a passage.

    An edit changes at most ``q`` q-grams, so a passage of ``n`` words shares at least ``density * n - q + 1``.
    """
    sizes, near_starts, near_stops = (
        arr[pairs, None] for arr in (side.sizes, side.near_starts, side.near_stops)
    )
    positions = np.arange(is_shared.shape[1] + 1, dtype=np.int32)
    min_grams = min_words - q + 1
    counts = np.zeros((len(is_shared), len(positions)), np.int32)
    steps = math.floor(density * _DENSITY_STEPS)
    np.cumsum(
        is_shared & (positions[:-1] <= sizes - q),
        axis=1,
        dtype=np.int32,
        out=counts[:, 1:],
    )
    surplus = counts * _DENSITY_STEPS - steps * positions
    start_surplus = np.where(
        positions[:-min_grams] < near_stops,
        surplus[:, :-min_grams],
        np.iinfo(np.int32).max,
    )
    is_dense = surplus[:, min_grams:] + (_DENSITY_STEPS - steps) * (
        q - 1
    ) >= np.minimum.accumulate(start_surplus, axis=1)
    return (is_dense & (positions[min_grams:] + q - 1 > near_starts)).any(axis=1)


def possible_spans(
    words: list[bytes],
    source: list[bytes],
    near: range,
    source_near: range,
    min_words: int,
    min_identity: float,
) -> tuple[slice, slice] | None:
    """Return the span of each text that contains every passage overlapping both ranges, or None if none can exist."""
    min_shared = min_identity * min_words - _EPSILON
    span, source_span = slice(0, len(words)), None
    # Run twice: narrowing one span can remove the words that kept part of the other above the density threshold.
    for _ in range(2):
        if not (
            source_span := _find_dense_span(
                source,
                {*words[span]},
                source_near,
                min_shared,
                min_shared,
                min_identity,
            )
        ):
            return None
        if not (
            span := _find_dense_span(
                words, {*source[source_span]}, near, min_words, min_shared, min_identity
            )
        ):
            return None
    return span, source_span


def _find_dense_span(
    words: list[bytes],
    vocabulary: set[bytes],
    near: range,
    min_words: float,
    min_shared: float,
    density: float,
) -> slice | None:
    """Return the slice enclosing all spans that overlap ``near`` and meet the length and density thresholds, if any.

    Density is the fraction of a span's words that are in ``vocabulary``. Spans must start and end on such words.
    """
    positions = np.frombuffer(
        bytes(map(vocabulary.__contains__, words)), bool
    ).nonzero()[0]
    if len(positions) < max(min_shared, 1):
        return None
    starts = np.arange(len(positions))
    deficit = density * positions - starts
    suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
    stops = suffix_min.searchsorted(deficit + (1 - density + _EPSILON), "right")
    ends = positions[stops - 1] + 1
    is_valid = (
        (stops - starts >= min_shared)
        & (ends - positions >= min_words)
        & (positions < near.stop)
        & (ends > near.start)
    )
    return (
        slice(int(positions[is_valid][0]), int(ends[is_valid].max()))
        if is_valid.any()
        else None
    )
