"""Detect forks: seeds at which a run of words shared by two documents can start or end.

A gap is only paired with a gap of an earlier document that has different contents. A fork therefore needs a source
(``WANTS``) if it is near an open seed, i.e. one outside the known passages, and an earlier document has the same seed
with a different adjacent word. It provides a source (``GIVES``) if a later document with a different adjacent word
needs one. All other occurrences are dropped, which prunes the many gaps between an original and its already known
edited copies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowrelay.llm.batches import Batches, map_batches, sizes_to_offsets, slice_texts
from rowrelay.llm.passages.buckets import (
    PACKED_SCHEMA,
    map_buckets,
    pack_records,
    build_records,
    count_text_bytes,
    read_buckets,
)
from rowrelay.llm.passages.search import PassageSearch
from rowrelay.llm.passages.seeds import Kmers
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import StagedDataFrame, stage

WANTS, GIVES = 1, 2
# Bit shift for role flags that indicate this exact seed is open in the document that needs a source.
_OPEN_SEED_ROLE = 2

# Seeds are several times larger than their text, so they are shuffled one shard at a time.
NUM_SHARDS = 3
_BUCKET_TEXT_BYTES = 4 * 2**20

_OPEN, _NEAR_OPEN, _EDGE = 1, 2, 4
_POSITION_FIELDS = {
    "seed": "i8",
    "rank": "i8",
    "digest": "i8",
    "word": "i4",
    "before": "i4",
    "after": "i4",
}
_SEED_DTYPE = np.dtype([*_POSITION_FIELDS.items(), ("state", "i1")])
_ROLES = ("starts", "ends", "edge")
FORK_DTYPE = np.dtype(
    [*_POSITION_FIELDS.items(), *((name, "i1") for name in _ROLES), ("is_open", "?")]
)


def find_forks(
    texts: DataFrame, coverage: DataFrame, search: PassageSearch
) -> list[StagedDataFrame]:
    """Return staged shards of forks with their roles at run ``starts``, run ``ends`` and a known passage's ``edge``.

    Forks are `FORK_DTYPE` records packed by document. Each shard reports its count in the ``forks`` metric.
    """
    buckets = count_text_bytes(texts) // (NUM_SHARDS * _BUCKET_TEXT_BYTES) + 1
    fork_count = expr(f"coalesce(sum(length(records)), 0) div {FORK_DTYPE.itemsize}")
    prefiltered = prefilter_by_keys(texts, coverage, "digest", words=FIXED_WORDS)
    with_coverage = stage(
        prefiltered.candidates.join(
            coverage.select("digest", "covered"), "digest", "left"
        ),
        "covered-texts",
    )
    documents = union_all([with_coverage.frame, prefiltered.rest])
    shards = []
    for shard in range(NUM_SHARDS):
        seeds = map_batches(
            documents, partial(_pack_seeds, search, shard, buckets), PACKED_SCHEMA
        )
        shards.append(
            stage(
                map_buckets(
                    seeds, partial(_detect_forks, NUM_SHARDS * buckets), PACKED_SCHEMA
                ),
                "forks",
                forks=fork_count,
            )
        )
    with_coverage.discard()
    return shards


def assign_shards(seeds: np.ndarray) -> np.ndarray:
    return seeds.astype(np.uint32) % NUM_SHARDS


def gap_roles(end_roles: np.ndarray, start_roles: np.ndarray) -> np.ndarray:
    """Return the roles common to both forks of a gap, where at least one fork has the role for an open seed."""
    return end_roles & start_roles & (end_roles | start_roles) >> _OPEN_SEED_ROLE


def _pack_seeds(
    search: PassageSearch, share: int, buckets: int, batches: Batches
) -> Batches:
    """Pack one shard's k-mers with their adjacent words, using the digest as a sentinel at text boundaries."""
    k = search.sure_k
    for documents in (
        batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
    ):
        kmers = Kmers(documents, k)
        positions = np.flatnonzero(assign_shards(kmers.hashes) == share)
        positions = positions[
            kmers.text_of[positions] == kmers.text_of[positions + k - 1]
        ]
        rows = kmers.text_of[positions]
        hashes = kmers.words.hashes.view(np.int64)
        digest = documents["digest"].to_numpy()[rows]
        word = positions - kmers.first_words[rows]
        before = np.where(word > 0, hashes[positions - 1], digest)
        after = np.where(
            word + k < kmers.words.per_text[rows],
            hashes.take(positions + k, mode="clip"),
            digest,
        )
        rank = documents["rank"].to_numpy()[rows]
        state = _compute_coverage_states(kmers, search)[positions]
        seeds = np.rec.fromarrays(
            [kmers.hashes[positions], rank, digest, word, before, after, state],
            _SEED_DTYPE,
        )
        yield pack_records(seeds, "seed", buckets)


def _compute_coverage_states(kmers: Kmers, search: PassageSearch) -> np.ndarray:
    """Classify the k-mer at each word relative to the ``covered`` ranges. An edge extends one word outside a range."""
    k, covered = kmers.k, kmers.documents["covered"]
    states = np.full(len(kmers.text_of), _OPEN | _NEAR_OPEN, np.int8)
    for row, ranges in zip(
        pc.indices_nonzero(covered.is_valid()).to_pylist(),
        covered.drop_null().to_pylist(),
    ):
        doc_states = states[kmers.first_words[row] : kmers.first_words[row + 1]]
        is_uncovered = np.ones(len(doc_states), bool)
        in_passage = np.zeros(len(doc_states) + 2, bool)
        for start, end in ranges:
            is_uncovered[start:end], in_passage[start + 1 : end - k + 2] = False, True
        # K-mers spanning adjacent passages belong to neither. They matter only if an alignment can reach an uncovered word.
        is_open = ~in_passage[1:-1] & _dilate_mask(
            is_uncovered, 2 * (k + search.min_words) + search.margin_words
        )
        is_open[max(len(doc_states) - k + 1, 0) :] = False
        is_edge = is_open & (in_passage[:-2] | in_passage[2:])
        doc_states[:] = (
            _OPEN * is_open
            | _NEAR_OPEN * _dilate_mask(is_open, k + search.min_words)
            | _EDGE * is_edge
        )
    # A text shorter than the minimum passage length can only be a source.
    return states * np.repeat(
        kmers.words.per_text >= search.min_words, kmers.words.per_text
    )


def _dilate_mask(mask: np.ndarray, radius: int) -> np.ndarray:
    if not mask.any():
        return mask
    positions = np.arange(len(mask))
    prefix_sums = sizes_to_offsets(mask)
    return prefix_sums.take(positions + radius + 1, mode="clip") > prefix_sums.take(
        positions - radius, mode="clip"
    )


class _SeedOccurrences:
    """Sorted seed occurrences with sequential group IDs per seed and per (seed, document) pair."""

    def __init__(self, is_new_seed: np.ndarray, is_new_document: np.ndarray):
        self.seed = sizes_to_offsets(is_new_seed)
        self.document = sizes_to_offsets(is_new_seed | is_new_document)
        self.firsts = np.flatnonzero(np.append(True, is_new_seed))

    def first(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each occurrence, the index of the first selected occurrence of the same seed.

        If none is selected, fall back to the last index overall, which precedes no occurrence.
        """
        return np.minimum.reduceat(
            np.where(mask, np.arange(len(mask)), len(mask) - 1), self.firsts
        )[self.seed]

    def follow(self, mask: np.ndarray) -> np.ndarray:
        """Flag occurrences that follow a selected occurrence of the same seed in another document."""
        return self.document[self.first(mask)] < self.document

    def follow_other(self, mask: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Like `follow`, but require the selected occurrence to have a different adjacent word."""
        is_different = words != words[self.first(mask)]
        return np.where(
            is_different, self.follow(mask), self.follow(mask & is_different)
        )


def _detect_forks(buckets: int, batches: Batches) -> Batches:
    for seeds in filter(
        len, map(_filter_fork_candidates, read_buckets(batches, _SEED_DTYPE))
    ):
        roles = _assign_roles(seeds)
        fork_indices = np.flatnonzero(roles.any(axis=0))
        forks = {name: seeds[name][fork_indices] for name in _POSITION_FIELDS} | dict(
            zip(_ROLES, roles[:, fork_indices])
        )
        yield pack_records(
            build_records(
                FORK_DTYPE, is_open=seeds["state"][fork_indices] & _OPEN > 0, **forks
            ),
            "digest",
            buckets,
        )


def _filter_fork_candidates(seeds: np.ndarray) -> np.ndarray:
    """Keep duplicate seeds that are near an open seed and either have differing adjacent words or are an edge.

    The result is sorted by seed, earliest document first.
    """
    hashes = seeds["seed"].copy()
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    if not len(duplicates):
        return seeds[:0]
    left, right = (
        seeds.take(order[indices]) for indices in (duplicates, duplicates + 1)
    )
    group_ids = sizes_to_offsets(np.diff(duplicates) > 1)
    states = left["state"] | right["state"]
    varies = (
        (left["before"] != right["before"])
        | (left["after"] != right["after"])
        | (states & _EDGE > 0)
    )
    duplicates = duplicates[
        _any_in_group(group_ids, varies)
        & _any_in_group(group_ids, states & _NEAR_OPEN > 0)
    ]
    is_candidate = np.zeros(len(seeds), bool)
    is_candidate[duplicates] = is_candidate[duplicates + 1] = True
    seeds = seeds.take(order[is_candidate])
    return seeds.take(np.lexsort([seeds[name] for name in ("digest", "rank", "seed")]))


def _assign_roles(seeds: np.ndarray) -> np.ndarray:
    """Compute the start, end and edge roles of each seed occurrence.

    Identical forks within a document get the same roles so that its gaps merge completely.
    """
    boundaries = [np.diff(seeds[name]) != 0 for name in ("seed", "digest")]
    forward = _SeedOccurrences(*boundaries)
    backward = _SeedOccurrences(*(mask[::-1] for mask in boundaries))
    is_near_open, is_open = (
        _any_in_group(forward.document, seeds["state"] & state > 0)
        for state in (_NEAR_OPEN, _OPEN)
    )
    roles = np.zeros((3, len(seeds)), np.int8)
    select_all = np.ones(len(seeds), bool)
    for side_roles, words in zip(roles, (seeds["before"], seeds["after"])):
        differs = forward.follow_other(select_all, words)
        for shift, needs_source in (
            (0, differs & is_near_open),
            (_OPEN_SEED_ROLE, differs & is_open),
        ):
            side_roles |= (
                WANTS * needs_source
                | GIVES * backward.follow_other(needs_source[::-1], words[::-1])[::-1]
            ) << shift
    needs_source = forward.follow(select_all) & (seeds["state"] & _EDGE > 0)
    roles[2] = WANTS * needs_source | GIVES * backward.follow(needs_source[::-1])[::-1]
    return roles


def _any_in_group(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return, for each item, whether any item in its group is flagged. Group IDs must be sorted."""
    return (np.bincount(group_ids[flags], minlength=group_ids[-1] + 1) > 0)[group_ids]
