"""Collinear chaining: find the best-scoring sequences of seed matches that occur in the same order in two texts."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Run(NamedTuple):
    """Neighbouring seed matches on one diagonal. The last match starts ``span`` words after the first."""

    word: int
    source_word: int
    span: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over ``(value, item)`` pairs. Values can only increase."""

    def __init__(self, size: int):
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, idx: int, pair: tuple[float, int]) -> None:
        idx += 1
        while idx < len(self._best):
            self._best[idx] = max(self._best[idx], pair)
            idx += idx & -idx

    def before(self, idx: int) -> tuple[float, int]:
        best = self._best[0]
        while idx:
            best = max(best, self._best[idx])
            idx -= idx & -idx
        return best


def find_best_chains(
    runs: Sequence[Run], k: int, gap_cost: float
) -> Iterator[tuple[float, list[int]]]:
    """Yield disjoint chains as ``(score, run_indices)``, starting with the highest-scoring chain.

    A chain's score is the number of words its runs cover, minus ``gap_cost`` per word between them in either text.
    The gap penalty separates into one term per run, so a sweep over this text, with a tree indexed by source
    position, finds each run's best predecessor in logarithmic time.
    """
    scores = [0.0] * len(runs)
    predecessors = [-1] * len(runs)
    source_ends = sorted(run.source_word + run.span for run in runs)
    tree = PrefixMaxTree(len(runs))
    events = sorted(
        (run.word + run.span * is_end, is_end, i)
        for i, run in enumerate(runs)
        for is_end in (False, True)
    )
    for word, is_end, i in events:
        run = runs[i]
        if is_end:
            source_end = run.source_word + run.span
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[i] + gap_cost * (word + source_end), i),
            )
        else:
            value, predecessor = tree.before(bisect_left(source_ends, run.source_word))
            gain = value - gap_cost * (word + run.source_word)
            scores[i], predecessors[i] = (
                (run.span + k + gain, predecessor) if gain > 0 else (run.span + k, -1)
            )

    visited = {-1}
    for tail in sorted(range(len(runs)), key=lambda i: -scores[i]):
        chain, i = [], tail
        while i not in visited:
            visited.add(i)
            chain.append(i)
            i = predecessors[i]
        if chain:
            yield scores[tail] - (scores[i] if i >= 0 else 0), chain[::-1]
