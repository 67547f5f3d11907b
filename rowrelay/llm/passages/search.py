"""Define the criteria for repeated passages and select which of a document's seed matches to align."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, zip_longest
from typing import NamedTuple

import numpy as np

from rowrelay.llm.passages.chaining import Run, find_best_chains


class Match(NamedTuple):
    """A seed's position in a document and in its source: first word index, and start and end in code points."""

    word: int
    start: int
    end: int
    source_rank: int
    source_digest: int
    source_word: int
    source_start: int
    source_end: int


MATCH_DTYPE = np.dtype([(name, np.int64) for name in Match._fields])

RunEndpoints = tuple[Match, Match]
"""The first and the last match of a run."""


@dataclass(frozen=True)
class PassageSearch:
    """Search settings for passages of at least ``min_words`` words with at most ``1 - min_identity`` edits per word.

    Short seeds have ``k`` words, and one is selected from every ``window`` consecutive seeds. An alignment stops once
    it has ``patience`` more edits than its identity allows, and searches ``margin_chars`` beyond each end of its chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    k: int = 7
    window: int = 12
    gap_cost: float = 0.1
    patience: int = 5
    margin_chars: int = 800

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1 or self.k + self.window - 1 > self.min_words:
            raise ValueError("a window of seeds must fit into the shortest passage")

    def max_edits(self, num_words: int) -> int:
        return int(round((1 - self.min_identity) * num_words, 9))

    @property
    def margin_words(self) -> int:
        """Number of context words to align on each side of a gap."""
        return 2 * self.min_words

    @cached_property
    def sure_k(self) -> int:
        """Number of consecutive words guaranteed to be unchanged in any passage, however its edits are distributed."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return max(min(length // (self.max_edits(length) + 1) for length in lengths), 1)

    def from_short_seeds(
        self, matches: np.ndarray, document_digest: int
    ) -> dict[str, list]:
        """Return the ``chains`` to align and the word ranges (``stretches``) other documents may share verbatim."""
        matches = matches[np.argsort(matches["word"])]
        first_words, last_words = _get_run_endpoints(
            matches["word"], np.diff(matches["word"]) > self.window
        )
        starts = np.maximum(first_words - self.window + 1, 0)
        ends = last_words + self.window - 1 + self.k
        is_long = ends - starts >= self.min_words

        # Periodic text produces consecutive duplicates of a seed, which can't be part of a chain.
        is_duplicate = np.r_[False, np.diff(matches["word"]) <= self.window]
        for field in ("source_digest", "source_word"):
            is_duplicate[1:] &= np.diff(matches[field]) == 0
        cross_doc_matches = matches[
            ~is_duplicate & (matches["source_digest"] != document_digest)
        ]

        chains = []
        is_covered = np.zeros(last_words[-1] + 1, bool)
        for score, runs in sorted(
            self._chains(cross_doc_matches), key=lambda chain: -chain[0]
        ):
            low, high = runs[0][0].word, runs[-1][1].word
            # Short chains outside long ranges are mostly common phrases, so leave them to the gap search.
            is_candidate = (
                2 * (high - low + self.k) >= self.min_words
                or is_long[np.searchsorted(last_words, low)]
            )
            if is_candidate and not is_covered[low : high + 1].all():
                chains.append(self._excerpts(runs))
                for first, last in runs if score >= self.min_words else ():
                    is_covered[
                        max(first.word - self.window, low) : min(
                            last.word + self.window, high
                        )
                        + 1
                    ] = True
        return {
            "chains": chains,
            "stretches": np.column_stack([starts, ends])[is_long].tolist(),
        }

    def from_long_seeds(
        self, matches: np.ndarray, document_digest: int
    ) -> dict[str, list]:
        """Return the fewest ``chains`` that cover all runs of ``min_words``-long seeds. Each such run is a passage."""
        runs = sorted(
            _split_into_runs(matches[matches["source_digest"] != document_digest], 1)
        )
        chains = []
        covered_end = 0
        for run, next_run in zip_longest(runs, runs[1:]):
            if next_run is None or next_run[0].word > covered_end:
                chains.append(self._excerpts([run]))
                covered_end = run[1].word + self.min_words
        return {"chains": chains, "stretches": []}

    def _chains(
        self, matches: np.ndarray
    ) -> Iterator[tuple[float, list[RunEndpoints]]]:
        for _, source_runs in groupby(
            _split_into_runs(matches, self.window), key=lambda run: run[0].source_digest
        ):
            runs = [*source_runs]
            spans = [
                Run(first.word, first.source_word, last.word - first.word)
                for first, last in runs
            ]
            for score, chain in find_best_chains(spans, self.k, self.gap_cost):
                yield score, [runs[index] for index in chain]

    def _excerpts(self, runs: Sequence[RunEndpoints]) -> dict:
        """Return the excerpt bounds needed to align a chain, plus each run's start in both texts and its word span."""
        first, last = runs[0][0], runs[-1][1]
        return {
            "word": first.word,
            "start": max(first.start - self.margin_chars, 0),
            "end": last.end + self.margin_chars,
            "source_rank": first.source_rank,
            "source_digest": first.source_digest,
            "source_start": max(first.source_start - self.margin_chars, 0),
            "source_end": last.source_end + self.margin_chars,
            "runs": [
                [begin.start, begin.source_start, end.word - begin.word]
                for begin, end in runs
            ],
        }


def _split_into_runs(matches: np.ndarray, max_step: int) -> list[RunEndpoints]:
    """Group matches into runs by source and diagonal, splitting where they are more than ``max_step`` words apart."""
    if not len(matches):
        return []
    matches = matches[
        np.lexsort(
            (
                matches["word"],
                matches["word"] - matches["source_word"],
                matches["source_digest"],
            )
        )
    ]
    step, source_step, digest_diff = (
        np.diff(matches[field]) for field in ("word", "source_word", "source_digest")
    )
    first_matches, last_matches = _get_run_endpoints(
        matches, (digest_diff != 0) | (step != source_step) | (step > max_step)
    )
    return [
        (Match(*first), Match(*last))
        for first, last in zip(first_matches.tolist(), last_matches.tolist())
    ]


def _get_run_endpoints(
    items: np.ndarray, breaks_after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return items[np.append(True, breaks_after)], items[np.append(breaks_after, True)]
