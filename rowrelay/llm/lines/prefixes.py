"""Prefix filtering: lines that meet the similarity threshold must share one of their rarest few tokens.

Each prefix token of a line produces an entry with all the line metadata that the other filters need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowrelay.llm.batches import (
    SLICE_ROWS,
    sizes_to_offsets,
    sizes_to_run_ids,
    positions_in_runs,
    slice_texts,
)
from rowrelay.llm.lines.rarity import LEVEL_BITS, hashes_to_cells
from rowrelay.llm.words import split_words

# Tolerance that prevents floating-point error from tightening an integer-valued bound.
EPSILON = 1e-9
SKETCH_WORDS = 3

ENTRY_DTYPE = np.dtype(
    {
        "names": ["token", "size", "place", "rank", "line", "sketch"],
        "formats": ["<u4", "<i4", "<i4", "<i8", "<i8", ("<u8", SKETCH_WORDS)],
    }
)
"""A prefix entry: token hash, position among the line's ``size`` distinct tokens, document rank and line hash.

Each token of the line flips one bit of ``sketch``, so the Hamming distance between two sketches is a lower bound on
the number of tokens in which the lines differ.
"""

_SPARK_HASH_SEED = 42
_HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length() - LEVEL_BITS


def generate_prefix_entries(
    documents: pa.RecordBatch, levels: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the prefix entries for every line in a batch of ``rank, text`` rows."""
    line_lists = pc.split_pattern(documents["text"].cast(pa.binary()), b"\n")
    lines = line_lists.flatten()
    ranks = documents["rank"].take(pc.list_parent_indices(line_lists)).to_numpy()
    for chunk in slice_texts(lines):
        yield _build_entries(lines[chunk], ranks[chunk], levels, threshold)


def deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate entries by token and line, keeping the minimum rank and token position.

    Returns the distinct entries and the inverse indices that map each input entry to its distinct entry.
    """
    order = np.argsort(entries["line"] ^ entries["token"])
    sorted_entries = entries.take(order)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_entries["line"][1:] != sorted_entries["line"][:-1]) | (
        sorted_entries["token"][1:] != sorted_entries["token"][:-1]
    )
    group_starts = np.flatnonzero(is_first)
    distinct_entries = sorted_entries.take(group_starts)
    inverse_idx = np.empty_like(order)
    for field in ("rank", "place"):
        distinct_entries[field] = np.minimum.reduceat(
            sorted_entries[field], group_starts
        )
    inverse_idx[order] = np.cumsum(is_first) - 1
    return distinct_entries, inverse_idx


def to_bytes(entries: np.ndarray) -> bytes:
    """Serialise entries as byte planes (all first bytes, then all second, etc.) so zeros compress in the shuffle."""
    return (
        entries.view(np.uint8).reshape(len(entries), ENTRY_DTYPE.itemsize).T.tobytes()
    )


def from_bytes(blobs: list[bytes]) -> np.ndarray:
    planes = np.concatenate(
        [
            np.frombuffer(blob, np.uint8).reshape(ENTRY_DTYPE.itemsize, -1)
            for blob in blobs
        ],
        axis=1,
    )
    return np.ascontiguousarray(planes.T).view(ENTRY_DTYPE).ravel()


def _build_entries(
    lines: pa.Array, ranks: np.ndarray, levels: np.ndarray, threshold: float
) -> np.ndarray:
    words = split_words(lines)
    # A single sort orders each line's tokens by ascending frequency and makes duplicates adjacent.
    keys = (
        sizes_to_run_ids(words.per_text).astype(np.uint64) << LEVEL_BITS
        | levels[hashes_to_cells(words.hashes)]
    )
    keys = np.sort(keys << _HASH_BITS | words.hashes >> (64 - _HASH_BITS))
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    token_line_idx = (keys >> (_HASH_BITS + LEVEL_BITS)).astype(np.intp)
    sizes = np.bincount(token_line_idx, minlength=len(lines))

    sketches = np.zeros((len(lines), SKETCH_WORDS), np.uint64)
    sketch_word_idx = ((keys >> 6 & 0xFFFF) * SKETCH_WORDS >> 16).astype(np.intp)
    np.bitwise_xor.at(
        sketches.ravel(),
        token_line_idx * SKETCH_WORDS + sketch_word_idx,
        np.uint64(1) << (keys & 63),
    )

    line_idx = sizes_to_run_ids(
        np.minimum(sizes, sizes - np.ceil(threshold * sizes - EPSILON).astype(int) + 1)
    )
    line_hashes = [
        xxhash.xxh64_intdigest(text, _SPARK_HASH_SEED) for text in lines.to_pylist()
    ]
    entries = np.empty(len(line_idx), ENTRY_DTYPE)
    entries["place"] = positions_in_runs(line_idx)
    entries["token"] = keys[sizes_to_offsets(sizes)[line_idx] + entries["place"]] >> (
        _HASH_BITS - 32
    )
    entries["size"], entries["rank"], entries["sketch"] = (
        sizes[line_idx],
        ranks[line_idx],
        sketches.take(line_idx, axis=0),
    )
    entries["line"] = np.array(line_hashes, np.uint64).view(np.int64)[line_idx]
    return entries
