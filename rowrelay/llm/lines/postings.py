"""Candidate generation within one bucket using length, positional and sketch filters, with no false negatives.

A single earlier match is enough to remove a line, so an entry stops searching once it has its quota of candidates.
It is then marked *open*, and is searched again in a later pass if none of them matches. A cluster of near-duplicates
therefore yields a few candidates per line instead of all pairs.

An entry is *late* if so few tokens follow it that it can only match shorter lines, and *early* otherwise. Two late
entries never match, so late entries only probe early ones. This avoids comparing lines that share a template but
differ in their variable content.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowrelay.llm.batches import sizes_to_offsets, positions_in_runs, slice_by_size
from rowrelay.llm.lines.prefixes import EPSILON

_INITIAL_STRIDE = 64
_PAIR_BATCH_SIZE = 2**17


class SearchResult(NamedTuple):
    """Candidate pairs as entry indices, with masks for the open entries and the entries they could still match."""

    probes: np.ndarray
    partners: np.ndarray
    is_open: np.ndarray
    in_reach: np.ndarray


class Postings:
    """Inverted index over distinct entries, which must be sorted by token, size and rank."""

    def __init__(self, entries: np.ndarray, threshold: float):
        self.size = entries["size"].astype(np.int64)
        self.rank = entries["rank"].copy()
        self.rest = self.size - entries["place"]
        self.sketch = entries["sketch"].T.copy()
        self.overlap_share = threshold / (1 + threshold)
        # A partner must be long enough, but not require more overlap than the tokens from this position on can supply.
        min_size = np.ceil(threshold * self.size - EPSILON).astype(np.int64)
        max_size = np.minimum(
            self.rest / self.overlap_share - self.size + EPSILON, 2**31 - 1
        ).astype(np.int64)
        self.is_late = max_size < self.size
        # Each entry scans ``listed[low:high]``. ``listed`` indexes all entries, followed by the early entries again.
        early_idx = np.flatnonzero(~self.is_late)
        token_keys = entries["token"].astype(np.int64) << 31
        self.listed, sort_keys = (
            np.concatenate([np.arange(len(entries)), early_idx]),
            token_keys + self.size,
        )

        def find_offsets(size: np.ndarray, side: str) -> np.ndarray:
            all_offsets, early_offsets = (
                np.searchsorted(keys, token_keys + size, side)
                for keys in (sort_keys, sort_keys[early_idx])
            )
            return np.where(self.is_late, len(entries) + early_offsets, all_offsets)

        self.low = find_offsets(min_size, "left")
        self.high = np.maximum(self.low, find_offsets(max_size, "right"))

    def search(self, probes: np.ndarray, quota: int) -> SearchResult:
        """Return up to ``quota`` candidates per probe, in ascending order of sketch Hamming distance."""
        cursors = self.low.copy()
        candidate_counts = np.zeros(len(self.low), np.int64)
        pairs = [np.zeros((3, 0), np.int64)]
        pending = probes
        stride = _INITIAL_STRIDE
        while len(
            pending := pending[
                (cursors[pending] < self.high[pending])
                & (candidate_counts[pending] <= quota)
            ]
        ):
            scan_sizes = np.minimum(self.high[pending] - cursors[pending], stride)
            for chunk in slice_by_size(scan_sizes, _PAIR_BATCH_SIZE):
                offsets = sizes_to_offsets(scan_sizes[chunk])
                positions = np.arange(offsets[-1]) + np.repeat(
                    cursors[pending[chunk]] - offsets[:-1], scan_sizes[chunk]
                )
                candidates = self._filter(
                    np.repeat(pending[chunk], scan_sizes[chunk]), self.listed[positions]
                )
                np.add.at(candidate_counts, candidates[0], 1)
                pairs.append(_select_closest_pairs(candidates, quota))
            cursors[pending] += scan_sizes
            stride *= 4
        is_open = candidate_counts > quota
        probe, partner, _ = _select_closest_pairs(np.concatenate(pairs, axis=1), quota)
        return SearchResult(probe, partner, is_open, self._in_reach(is_open))

    def _in_reach(self, probe_mask: np.ndarray) -> np.ndarray:
        start_counts, end_counts = (
            np.bincount(bounds[probe_mask], minlength=len(self.listed) + 1)
            for bounds in (self.low, self.high)
        )
        return (
            np.bincount(
                self.listed[np.cumsum(start_counts - end_counts)[:-1] > 0],
                minlength=len(self.size),
            )
            > 0
        )

    def _filter(self, probe: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """Return stacked ``probe, partner, distance`` arrays for possible matches whose partner may be earlier."""
        earlier_idx = np.flatnonzero(
            (self.rank[partner] <= self.rank[probe]) & (probe != partner)
        )
        probe, partner = probe[earlier_idx], partner[earlier_idx]
        total_size = self.size[probe] + self.size[partner]
        min_overlap = np.ceil(total_size * self.overlap_share - EPSILON)
        distance = sum(
            np.bitwise_count(word[probe] ^ word[partner]) for word in self.sketch
        )
        is_candidate = (
            np.minimum(self.rest[probe], self.rest[partner]) >= min_overlap
        ) & (distance <= total_size - 2 * min_overlap)
        return np.stack(
            [probe[is_candidate], partner[is_candidate], distance[is_candidate]]
        )


def _select_closest_pairs(pairs: np.ndarray, quota: int) -> np.ndarray:
    pairs = pairs[:, np.lexsort((pairs[2], pairs[0]))]
    return pairs[:, positions_in_runs(pairs[0]) < quota]
