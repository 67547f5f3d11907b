"""Word-level alignment along a seed chain, using edit distance between runs and greedy extension at both ends."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import ne
from typing import NamedTuple

import numpy as np

from rowrelay.llm.passages.chaining import Run


class Alignment(NamedTuple):
    """A word span of a text, the source span it aligns with and the edit count between them. Ends are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def lies_in(self, span: slice, source_span: slice) -> bool:
        in_source = (
            source_span.start <= self.source_start
            and self.source_end <= source_span.stop
        )
        return in_source and span.start <= self.start and self.end <= span.stop


def align_chain(
    words: list[bytes],
    source: list[bytes],
    chain: Sequence[Run],
    min_identity: float,
    x_drop: int,
) -> Iterator[Alignment]:
    """Yield the chain's alignments in order. Each ends once it is ``x_drop`` edits over the ``min_identity`` budget."""
    tolerance = 1 - min_identity
    segments = _merge_runs(words, source, chain, tolerance, x_drop)
    lower = 0
    for segment, upper in zip(
        segments, [*(following.start for following in segments[1:]), len(words)]
    ):
        back = extend(
            words[lower : segment.start][::-1],
            source[: segment.source_start][::-1],
            tolerance,
            x_drop,
        )
        fwd = extend(
            words[segment.end : upper], source[segment.source_end :], tolerance, x_drop
        )
        lower = segment.end + fwd[0]
        edits = segment.edits + back[2] + fwd[2]
        yield Alignment(
            segment.start - back[0],
            lower,
            segment.source_start - back[1],
            segment.source_end + fwd[1],
            edits,
        )


def max_possible_edits(
    words: list[bytes], source: list[bytes], min_words: int, min_identity: float
) -> int:
    """Return an upper bound on the edits in a passage shared by both texts, or -1 if no such passage can exist.

    Uses the q-gram lemma: an edit changes at most ``q`` of a passage's q-grams and the rest are shared (Ukkonen, 1992).
    """
    tolerance = 1 - min_identity
    max_length = max(len(words), len(source))
    for q in (2, 3, 1):
        if q * tolerance < 1:
            counts, source_counts = (
                Counter(zip(*(text[offset:] for offset in range(q))))
                for text in (words, source)
            )
            num_shared = sum(
                min(counts[gram], source_counts[gram])
                for gram in counts.keys() & source_counts.keys()
            )
            max_length = min(
                max_length, round((num_shared + q - 1) / (1 - q * tolerance), 9)
            )
        if max_length < min_words:
            return -1
    return int(round(tolerance * max_length, 9))


def equal_runs(
    words: list[bytes], source: list[bytes], near: range, source_near: range, k: int
) -> list[Alignment]:
    """Return the maximal exact matches that have at least ``k`` words inside both ranges, longest first."""
    kmer_index, runs = {}, []
    for pos in range(source_near.start, source_near.stop - k + 1):
        prev_word = source[pos - 1] if pos > source_near.start else None
        kmer_index.setdefault(tuple(source[pos : pos + k]), {}).setdefault(
            prev_word, []
        ).append(pos)
    for pos in range(near.start, near.stop - k + 1):
        # Skip hits preceded by the same word in both texts: they continue a run that is already recorded.
        hit_groups = kmer_index.get(tuple(words[pos : pos + k]), {}).items()
        new_groups = (
            hits
            for prev_word, hits in hit_groups
            if pos == near.start or prev_word != words[pos - 1]
        )
        for source_pos in sorted(hit for hits in new_groups for hit in hits):
            start, end, shift = pos, pos + k, source_pos - pos
            lower = max(-shift, 0)
            upper = min(len(words), len(source) - shift)
            while start > lower and words[start - 1] == source[start + shift - 1]:
                start -= 1
            while end < upper and words[end] == source[end + shift]:
                end += 1
            runs.append(Alignment(start, end, start + shift, end + shift, 0))
    return sorted(runs, key=lambda run: run.start - run.end)


def align_through(
    words: list[bytes],
    source: list[bytes],
    run: Alignment,
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> Alignment | None:
    """Return the best-scoring alignment through ``run`` that meets the length and identity thresholds, if any.

    The alignment starts and ends on matching words. Unlike `extend`, this never terminates early, and it includes
    low-scoring ends when the passage would be too short without them.
    """
    anchor = run.start
    source_anchor = run.source_start
    back = np.array(
        [
            (0, 0, 0),
            *_extend_alignment(
                words[:anchor][::-1], source[:source_anchor][::-1], max_edits
            ),
        ]
    )
    fwd = np.array(
        [*_extend_alignment(words[anchor:], source[source_anchor:], max_edits)]
    )
    length, source_length, edits = back.T[:, :, None] + fwd.T[:, None, :]
    is_valid = (length >= min_words) & (
        1 - edits / np.maximum(length, source_length).clip(1) >= min_identity
    )
    if not is_valid.any():
        return None
    scores = np.where(
        is_valid,
        ((1 - min_identity) * (length + source_length) / 2 - edits).round(9),
        -np.inf,
    )
    best = np.unravel_index(
        np.where(scores == scores.max(), length, 0).argmax(), is_valid.shape
    )
    best_back = back[best[0]].tolist()
    best_fwd = fwd[best[1]].tolist()
    source_bounds = source_anchor - best_back[1], source_anchor + best_fwd[1]
    return Alignment(
        anchor - best_back[0],
        anchor + best_fwd[0],
        *source_bounds,
        best_back[2] + best_fwd[2],
    )


def _extend_alignment(
    left: Sequence, right: Sequence, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left_length, right_length, edits)`` for each furthest-reaching prefix alignment that ends in a match."""
    frontier, furthest = {0: 0}, {}
    for edits in range(max_edits + 1):
        next_frontier = {}
        for diagonal, start in frontier.items():
            pos = start
            limit = min(len(left), len(right) - diagonal)
            if not furthest.get(diagonal, -1) < pos <= limit:
                continue
            while pos < limit and left[pos] == right[pos + diagonal]:
                pos += 1
            if pos > start:
                yield pos, pos + diagonal, edits
            furthest[diagonal] = pos
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if next_pos > next_frontier.get(next_diagonal, -1):
                    next_frontier[next_diagonal] = next_pos
        frontier = next_frontier


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm, one DP column at a time (Myers, 1999)."""
    if not left or not right:
        return len(left) + len(right)
    match_masks = {}
    for pos, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(left)) - 1
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp, vn = full_mask, 0
    for word in right:
        xv = match_masks.get(word, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(right) + vp.bit_count() - vn.bit_count()


def extend(
    left: Sequence, right: Sequence, tolerance: float, x_drop: int
) -> tuple[int, int, int]:
    """Return ``(left_length, right_length, edits)`` for the best prefix alignment found by greedy X-drop extension.

    Tracks the furthest point on each diagonal for each edit count (Zhang, Schwartz, Wagner and Miller, 2000).
    A point scores ``tolerance`` per word, minus one per edit.
    """
    best = (0, 0, 0)
    best_score = 0.0
    edits = 0
    frontier = {0: 0}
    while frontier:
        next_frontier = {}
        for diagonal, pos in frontier.items():
            limit = min(len(left), len(right) - diagonal)
            while pos < limit and left[pos] == right[pos + diagonal]:
                pos += 1
            score = tolerance * (pos + diagonal / 2) - edits
            if pos > limit or score < best_score - x_drop:
                continue
            if score > best_score:
                best = (pos, pos + diagonal, edits)
                best_score = score
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if next_pos > next_frontier.get(next_diagonal, -1):
                    next_frontier[next_diagonal] = next_pos
        frontier, edits = next_frontier, edits + 1
    return best


def _merge_runs(
    words: list[bytes],
    source: list[bytes],
    chain: Sequence[Run],
    tolerance: float,
    x_drop: int,
) -> list[Alignment]:
    """Convert runs to alignments, merging neighbours when the gap and the merged result are within the edit budget."""
    segments = []
    for start, source_start, span in chain:
        end = start + span + 1
        source_end = source_start + span + 1
        edits = sum(map(ne, words[start:end], source[source_start:source_end]))
        segment = Alignment(start, end, source_start, source_end, edits)
        if segments:
            last = segments[-1]
            gap_edits = edit_distance(
                words[last.end : start], source[last.source_end : source_start]
            )
            merged = last._replace(
                end=end, source_end=source_end, edits=last.edits + gap_edits + edits
            )
            if (
                gap_edits <= tolerance * (start - last.end) + x_drop
                and merged.identity >= 1 - tolerance
            ):
                segments[-1] = merged
                continue
        segments.append(segment)
    return segments
