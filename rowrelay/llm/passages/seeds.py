"""Generate seeds (hashed word k-mers) by selecting either minimizers or all k-mers within given ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrelay.llm.batches import sizes_to_offsets, sizes_to_run_ids
from rowrelay.llm.passages.buckets import OCCURRENCE_FIELDS, OPEN, build_records
from rowrelay.llm.words import mix64, split_words

SEED_DTYPE = np.dtype([*OCCURRENCE_FIELDS.items(), ("char", "i4"), ("chars", "i4")])

_POSITION_MASK = np.uint64(2**32 - 1)
# The golden ratio as a 64-bit fraction: odd, and with well-distributed bits.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Kmers:
    """K-mers of a batch of ``rank, digest, text`` rows, indexed by the batch-wide position of their first word."""

    def __init__(self, documents: pa.RecordBatch, k: int):
        self.documents = documents
        self.k = k
        self.words = split_words(documents["text"])
        self.text_of, self.first_words = sizes_to_run_ids(
            self.words.per_text
        ), sizes_to_offsets(self.words.per_text)
        hashes = np.zeros(max(len(self.text_of) - k + 1, 0), np.uint64)
        for offset in range(k):
            hashes *= _HASH_BASE
            hashes += self.words.hashes[offset : offset + len(hashes)]
        self.hashes = mix64(hashes)

    def minimizers(self, window: int) -> np.ndarray:
        """Flag k-mers that have the minimum hash in some sliding window (Schleimer, Wilkerson and Aiken, 2003).

        Texts that share ``k + window - 1`` consecutive words share a minimizer, although only about two in every
        ``window + 1`` k-mers are selected.
        """
        minima = self.hashes & ~_POSITION_MASK | np.arange(
            len(self.hashes), dtype=np.uint64
        )
        width = 1
        while width < window:
            step = min(width, window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        in_same_text = (
            self.text_of[: len(minima)]
            == self.text_of[len(self.text_of) - len(minima) :]
        )
        is_selected = np.zeros(len(self.hashes), bool)
        is_selected[minima[in_same_text] & _POSITION_MASK] = True
        return is_selected

    def within(self, ranges: pa.ListArray) -> np.ndarray:
        """Flag k-mers fully contained in one of their row's word ranges, each given as a ``[start, end]`` list."""
        rows = pc.list_parent_indices(ranges).to_numpy()
        start, end = (
            ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
            + self.first_words[rows]
        )
        end = np.minimum(end, self.first_words[rows + 1]) - self.k + 1
        start_counts, end_counts = (
            np.bincount(bound[start < end], minlength=len(self.hashes) + 1)
            for bound in (start, end)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def seeds(self, is_selected: np.ndarray, is_open: np.ndarray) -> np.ndarray:
        """Build `SEED_DTYPE` records with word and code point offsets. Sources are looked up only for open seeds."""
        positions = np.flatnonzero(is_selected)
        rows, words = self.text_of[positions], self.words
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        byte_offsets = (
            words.text_starts[rows],
            words.starts[positions],
            words.ends[positions + self.k - 1],
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )
        position_fields = {
            "word": positions - self.first_words[rows],
            "char": start - text_start,
            "chars": end - start,
        }
        document_fields = {
            name: self.documents[name].to_numpy()[rows] for name in ("rank", "digest")
        }
        return build_records(
            SEED_DTYPE,
            key=self.hashes[positions],
            state=OPEN * is_open[positions],
            **document_fields,
            **position_fields,
        )
