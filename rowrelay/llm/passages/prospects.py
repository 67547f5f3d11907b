"""Determine which exact-match runs between two excerpts are part of a passage.

Texts that repeat a few words share hundreds of runs. This module explores the same alignments as `align_through`, but
is vectorised over all runs and both directions, and only reports whether a passage exists for each run.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rowrelay.llm.passages.alignment import Alignment

_ROUNDING_TOLERANCE = 1e-6


def filter_runs_in_passages(
    words: Sequence[bytes],
    source_words: Sequence[bytes],
    runs: Sequence[Alignment],
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> list[Alignment]:
    """Return the runs for which `align_through` finds a passage."""
    vocabulary = {word: word_id for word_id, word in enumerate({*words, *source_words})}
    word_ids, source_ids = (
        np.array([*map(vocabulary.get, tokens)], np.int32)
        for tokens in (words, source_words)
    )
    starts, source_starts = np.array(
        [(run.start, run.source_start) for run in runs], np.int32
    ).T
    origin, length, diagonal, edits = _find_furthest_alignments(
        word_ids, source_ids, starts, source_starts, max_edits
    )
    # A passage's edit budget is based on its word count in whichever text it is longer.
    has_passage = np.zeros(len(runs), bool)
    for word_count in (length, length + diagonal):
        slack = np.full((2 * len(runs), min_words + 1), -np.inf)
        slack[len(runs) :, 0] = 0
        flat_indices = origin * (min_words + 1) + np.minimum(length, min_words)
        np.maximum.at(
            slack.reshape(-1), flat_indices, (1 - min_identity) * word_count - edits
        )
        best_forward_slack = np.maximum.accumulate(slack[: len(runs), ::-1], axis=1)
        has_passage |= (
            slack[len(runs) :] + best_forward_slack >= -_ROUNDING_TOLERANCE
        ).any(axis=1)
    return [*compress(runs, has_passage)]


def _find_furthest_alignments(
    word_ids: np.ndarray,
    source_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_edits: int,
) -> list[np.ndarray]:
    """Return the origin, length, diagonal and edit count of the furthest-reaching alignments that end in a match.

    Origins are indexed twice: first for forward extension, then for backward extension, which is computed as forward
    extension on the reversed texts.
    """
    diagonals = np.arange(-max_edits - 1, max_edits + 2, dtype=np.int32)
    width = len(word_ids) + 1
    shifts = source_starts - starts
    forward = _compute_match_lengths(
        word_ids, source_ids, shifts.min() + diagonals[0], shifts.max() + diagonals[-1]
    )
    reverse_shifts = len(source_ids) - len(word_ids) - shifts
    backward = _compute_match_lengths(
        word_ids[::-1],
        source_ids[::-1],
        reverse_shifts.min() + diagonals[0],
        reverse_shifts.max() + diagonals[-1],
    )
    match_lengths = np.append(forward, backward)
    rows = np.append(
        shifts - shifts.min(), len(forward) + reverse_shifts - reverse_shifts.min()
    )
    starts = np.append(starts, len(word_ids) - starts)
    source_starts = np.append(source_starts, len(source_ids) - source_starts)
    flat_indices = (rows + diagonals[:, None] - diagonals[0]) * width + starts
    limits = np.minimum(
        len(word_ids) - starts, len(source_ids) - source_starts - diagonals[:, None]
    )

    furthest = np.full_like(flat_indices, -1)
    wavefront = np.full_like(flat_indices, -2)
    results = []
    wavefront[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        low = max_edits + 1 - edits
        high = max_edits + 2 + edits
        offsets = np.maximum(
            np.maximum(wavefront[low:high], wavefront[low + 1 : high + 1]) + 1,
            wavefront[low - 1 : high - 1],
        )
        is_active = (furthest[low:high] < offsets) & (offsets <= limits[low:high])
        extensions = (
            match_lengths.take(flat_indices[low:high] + offsets, mode="clip")
            * is_active
        )
        wavefront[low:high] = ends = np.where(is_active, offsets + extensions, -2)
        np.maximum(furthest[low:high], ends, out=furthest[low:high])
        positions = extensions.ravel().nonzero()[0]
        results.append((positions, ends.take(positions)))
    positions, length = map(np.concatenate, zip(*results))
    edits = np.repeat(np.arange(len(results)), [len(indices) for indices, _ in results])
    return [positions % len(starts), length, positions // len(starts) - edits, edits]


def _compute_match_lengths(
    word_ids: np.ndarray, source_ids: np.ndarray, min_shift: int, max_shift: int
) -> np.ndarray:
    """Return the exact-match length at each word, for every source shift from ``min_shift`` to ``max_shift``."""
    padding = len(word_ids) + max(abs(min_shift), abs(max_shift)) + 1
    positions = np.arange(len(word_ids) + 1, dtype=np.int32)
    padded = np.full(len(source_ids) + 2 * padding, -1, np.int32)
    padded[padding:-padding] = source_ids
    shifted = sliding_window_view(padded, len(positions))[
        padding + min_shift : padding + max_shift + 1
    ]
    mismatch_positions = np.where(
        shifted == np.append(word_ids, np.int32(-2)), positions[-1], positions
    )
    return (
        np.minimum.accumulate(mismatch_positions[:, ::-1], axis=1)[:, ::-1] - positions
    )
