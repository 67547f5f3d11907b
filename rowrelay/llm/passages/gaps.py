"""Detect edits: regions where a document and an earlier one match for a few words, differ, then match again.

Every k-mer is a seed here, and every earlier document containing it is a candidate source. Joining on single seeds
would pair all documents that share a common phrase. The join key is therefore a *gap*: a seed after which documents
diverge, plus a nearby seed at which they converge. Only occurrences with different gap contents (*variants*) are paired.

A run that extends beyond a known passage may have no gap outside it. It is found through the seed that crosses the
passage's *edge*.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from rowrelay.llm.batches import (
    SLICE_ROWS,
    Batches,
    map_batches,
    sizes_to_offsets,
    sizes_to_run_ids,
    slice_by_size,
)
from rowrelay.llm.passages.buckets import (
    OCCURRENCE_FIELDS,
    OPEN,
    PACKED_SCHEMA,
    serialise_runs,
    group_by_key,
    map_buckets,
    pack_occurrences,
    build_records,
    read_shared_occurrences,
    read_buckets,
)
from rowrelay.llm.passages.forks import (
    FORK_DTYPE,
    NUM_SHARDS,
    WANTS,
    find_forks,
    gap_roles,
    assign_shards,
)
from rowrelay.llm.passages.search import PassageSearch
from rowrelay.llm.words import mix64
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import StagedDataFrame, stage

_BATCH_GAPS = 2**17
_BUCKET_FORKS = 2**18

_GAP_DTYPE = np.dtype(
    [
        *OCCURRENCE_FIELDS.items(),
        ("end", "i4"),
        ("after", "i4"),
        ("before", "i4"),
        ("is_edge", "?"),
    ]
)
_POSITION_SCHEMA = "rank bigint, digest bigint, word int, end int"
_GAP_SCHEMA = f"gap bigint, after int, before int, {_POSITION_SCHEMA}, is_open boolean, others array<struct<{_POSITION_SCHEMA}>>"
_DOCUMENT_FORKS_SCHEMA = "digest bigint, word int, end int, records binary"
_GAP_VARIANT_KEY = ["gap", "after", "before"]
_SIDE_PREFIXES = ("", "source_")
_EXTENT_AGGREGATIONS = {"word": "min", "end": "max"}
_IS_EARLIER = "source_rank < rank OR source_rank = rank AND source_digest < digest"
_IS_DIFFERENT_VARIANT = (
    "after IS NULL OR after != source_after AND before != source_before"
)


class Gaps:
    """Staged gap shards exposed as a single DataFrame.

    Occurrences that are neither open nor the earliest of their variant may be nested in the ``others`` column of one
    of that variant's rows. ``wanted`` holds, per ``digest``, the range from ``word`` to ``end`` that contains every
    uncovered word belonging to a seed shared with an earlier document.
    """

    def __init__(self, shards: list[StagedDataFrame], forks: StagedDataFrame):
        self._staged = [*shards, forks]
        self.wanted = forks.frame.drop("records").filter("word < end")
        self.frame = union_all(shard.frame for shard in shards)
        self.rows = sum(shard.rows for shard in shards)

    def discard(self) -> None:
        for staged in self._staged:
            staged.discard()


def find_gaps(texts: DataFrame, coverage: DataFrame, search: PassageSearch) -> Gaps:
    """Find open gaps and edges, along with their candidate matches in earlier documents.

    A gap or edge is open if it has a seed outside the known passages and its seeds occur in earlier documents.
    ``coverage`` lists the ``covered`` ranges per ``digest``. For edges, ``after`` and ``before`` are null.
    """
    fork_shards = find_forks(texts, coverage, search)
    buckets = sum(shard.measures["forks"] for shard in fork_shards) // _BUCKET_FORKS + 1
    gap_shards = []
    forks = union_all(shard.frame for shard in fork_shards)
    forks = stage(
        map_buckets(
            forks, partial(_group_forks_by_document, search), _DOCUMENT_FORKS_SCHEMA
        ),
        "document-forks",
    )
    for staged in fork_shards:
        staged.discard()
    # Many gaps are two common phrases that are adjacent in only one document. Those are never materialised as rows.
    for shard in range(NUM_SHARDS):
        packed = map_batches(
            forks.frame.select("records"),
            partial(_build_packed_gaps, search, shard, buckets),
            PACKED_SCHEMA,
        )
        gap_shards.append(
            stage(map_buckets(packed, _find_shared_gaps, _GAP_SCHEMA), "gaps")
        )
    return Gaps(gap_shards, forks)


def is_uncovered(start: Column, end: Column) -> Column:
    """Return whether no single range in ``covered`` fully contains the given word range."""
    return ~coalesce(
        exists("covered", lambda span: (span[0] <= start) & (end <= span[1])),
        lit(False),
    )


def unsettled(
    open_gaps: DataFrame,
    target_ranges: DataFrame,
    passages: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Keep gaps whose word block is within alignment distance of a word in ``target_ranges`` that no passage covers.

    Blocks are kept or dropped as a whole because the gaps in a block are aligned together.
    """
    covered = passages.selectExpr(
        "digest", "first_word AS start", "first_word + n_words AS stop"
    )
    covered = covered.unionByName(
        target_ranges.selectExpr("digest", "end AS start", "end AS stop")
    ).join(target_ranges, "digest")
    preceding_rows = (
        Window.partitionBy("digest")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    low = greatest("word", F.max("stop").over(preceding_rows))
    high = least("start", "end")
    uncovered = covered.select("digest", array(low, high).alias("free")).filter(
        "free[0] < free[1]"
    )
    uncovered = uncovered.groupBy("digest").agg(collect_list("free").alias("free"))

    block_start = col("word") - col("word") % search.min_words
    start = block_start - search.margin_words
    stop = block_start + 2 * (search.min_words + search.sure_k) + search.margin_words
    overlaps_uncovered = exists(
        "free", lambda span: (span[0] < stop) & (start < span[1])
    )
    return open_gaps.join(uncovered, "digest").filter(overlaps_uncovered).drop("free")


def get_earliest_occurrences(gaps: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each gap variant."""
    earliest = gaps.groupBy(_GAP_VARIANT_KEY).agg(
        expr("min((rank, digest, word, end)) AS first")
    )
    return earliest.select(*_GAP_VARIANT_KEY, "first.*")


def pair_gaps(
    open_gaps: DataFrame, sources: DataFrame, earliest: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the ranges (``word`` to ``end``) of each ``digest`` that share gaps with an earlier document.

    The earlier document's columns are prefixed with ``source_``. Variants are selected through their ``earliest``
    occurrences to avoid joining the many occurrences of one variant with each other.
    """
    differing = (
        _join_sources(open_gaps, earliest, ["gap"])
        .filter(_IS_DIFFERENT_VARIANT)
        .filter(_IS_EARLIER)
    )
    variant_hash = xxhash64("gap", "source_after", "source_before").alias("filling")
    open_gaps = stage(
        differing.select("rank", "digest", "word", "end", variant_hash),
        "wanted-fillings",
    ).frame
    sources = prefilter_by_keys(
        sources.withColumn("filling", xxhash64(*_GAP_VARIANT_KEY)),
        open_gaps,
        "filling",
        words=FIXED_WORDS,
    )
    sources = sources.candidates.selectExpr(
        "filling", "inline(array_append(others, struct(rank, digest, word, end)))"
    )
    return _aggregate_by_block(
        _join_sources(open_gaps, sources, ["filling"]).filter(_IS_EARLIER), search
    )


def pair_with_earliest(
    open_gaps: DataFrame, earliest: DataFrame, search: PassageSearch
) -> DataFrame:
    """Like `pair_gaps`, but pair only with the ``earliest`` occurrence of each variant."""
    return _aggregate_by_block(
        _join_sources(open_gaps, earliest, ["gap"])
        .filter(_IS_DIFFERENT_VARIANT)
        .filter(_IS_EARLIER),
        search,
    )


def pair_with_first_source(
    open_gaps: DataFrame, earliest: DataFrame, search: PassageSearch
) -> DataFrame:
    """Like `pair_with_earliest`, but pair each document only with the first document that contains any of its gaps.

    This limits each document to one source, regardless of how many variants its gaps have.
    """
    first_source = earliest.groupBy("gap").agg(expr("min((rank, digest)) AS first"))
    first_source = open_gaps.join(first_source, "gap").withColumn(
        "first", F.min("first").over(Window.partitionBy("digest"))
    )
    sources = earliest.withColumn("holder", col("digest"))
    pairs = _join_sources(
        first_source.withColumn("holder", col("first.digest")),
        sources,
        ["gap", "holder"],
    )
    return _aggregate_by_block(
        pairs.filter(_IS_DIFFERENT_VARIANT).filter(_IS_EARLIER), search
    )


def _aggregate_by_block(pairs: DataFrame, search: PassageSearch) -> DataFrame:
    blocks = [
        expr(f"{prefix}word div {search.min_words} AS {prefix}block")
        for prefix in _SIDE_PREFIXES
    ]
    extents = [
        expr(f"{agg}({prefix}{name}) AS {prefix}{name}")
        for prefix in _SIDE_PREFIXES
        for name, agg in _EXTENT_AGGREGATIONS.items()
    ]
    return (
        pairs.groupBy("digest", "source_digest", *blocks)
        .agg(*extents)
        .drop("block", "source_block")
    )


def _join_sources(df: DataFrame, sources: DataFrame, join_keys: list[str]) -> DataFrame:
    return df.join(
        sources.toDF(
            *(
                name if name in join_keys else f"source_{name}"
                for name in sources.columns
            )
        ),
        join_keys,
    )


def _group_forks_by_document(search: PassageSearch, batches: Batches) -> Batches:
    """Yield each document's sorted forks and the word range spanned by its open forks that need a source.

    The uncovered words of a shared run lie between two such forks: the endpoints of the run, or edges within it.
    """
    for forks in read_buckets(batches, FORK_DTYPE):
        digests, doc_indices = np.unique(forks["digest"], return_inverse=True)
        positions, unique_indices = np.unique(
            doc_indices << 32 | forks["word"], return_index=True
        )
        forks = forks.take(unique_indices)
        sizes = np.bincount(positions >> 32)
        needs_source = forks["is_open"] & (
            (forks["starts"] | forks["ends"] | forks["edge"]) & WANTS > 0
        )
        offsets = sizes_to_offsets(sizes)[:-1]
        word = np.minimum.reduceat(
            np.where(needs_source, forks["word"], np.iinfo(np.int32).max), offsets
        )
        end = np.maximum.reduceat(
            np.where(needs_source, forks["word"] + search.sure_k, 0), offsets
        )
        yield pa.record_batch(
            {
                "digest": digests,
                "word": word,
                "end": end,
                "records": serialise_runs(forks, sizes),
            }
        )


def _build_packed_gaps(
    search: PassageSearch, share: int, buckets: int, batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        for gaps in _generate_gaps(
            np.frombuffer(b"".join(batch["records"].to_pylist()), FORK_DTYPE),
            search,
            share,
        ):
            yield from pack_occurrences(gaps, buckets)


def _find_shared_gaps(batches: Batches) -> Batches:
    for gaps, _ in read_shared_occurrences(batches, _GAP_DTYPE):
        if not len(gaps):
            continue
        # Temporarily XOR the content hash into the key to group by gap variant.
        gaps["key"] ^= _hash_gap_contents(gaps)
        gaps, earliest, group_ids = group_by_key(gaps)
        gaps["key"] ^= _hash_gap_contents(gaps)
        yield _build_gap_batch(gaps, earliest, group_ids)


def _hash_gap_contents(gaps: np.ndarray) -> np.ndarray:
    words = gaps["after"].astype(np.uint64) << np.uint64(32) | gaps["before"].astype(
        np.uint32
    )
    return mix64(words).view(np.int64)


def _build_gap_batch(
    gaps: np.ndarray, earliest: np.ndarray, group_ids: np.ndarray
) -> pa.RecordBatch:
    """Build rows for each variant's open and earliest occurrences, nesting the others in the preceding row."""
    is_row = (gaps["state"] & OPEN > 0) | (np.diff(group_ids, prepend=-1) > 0)
    is_row[earliest] = is_row[::SLICE_ROWS] = True
    rows, others, position_fields = (
        gaps[is_row],
        gaps[~is_row],
        ("rank", "digest", *_EXTENT_AGGREGATIONS),
    )
    offsets = np.append(
        np.flatnonzero(is_row) - np.arange(len(rows)), len(others)
    ).astype(np.int32)
    columns = {
        name: pa.array(rows[name].copy(), mask=rows["is_edge"].copy())
        for name in ("after", "before")
    }
    columns |= {name: rows[name].copy() for name in position_fields} | {
        "is_open": rows["state"] & OPEN > 0
    }
    others = pa.StructArray.from_arrays(
        [others[name].copy() for name in position_fields], position_fields
    )
    return pa.record_batch(
        {
            "gap": rows["key"].copy(),
            **columns,
            "others": pa.ListArray.from_arrays(offsets, others),
        }
    )


def _generate_gaps(
    forks: np.ndarray, search: PassageSearch, share: int
) -> Iterator[np.ndarray]:
    """Yield one shard's edges, followed by its gaps.

    Each run end is paired with every run start in the next ``min_words`` words that has a role in common with it.
    """
    k, min_words = search.sure_k, search.min_words
    columns = (forks[name].copy() for name in FORK_DTYPE.names)
    (
        seed,
        rank,
        digest,
        word,
        before,
        after,
        start_roles,
        end_roles,
        edge_roles,
        is_open,
    ) = columns
    sort_keys = sizes_to_offsets(digest[1:] != digest[:-1]) << 32 | word
    in_shard = assign_shards(seed) == share
    starts, ends, edges = map(
        np.flatnonzero, (start_roles, end_roles * in_shard, edge_roles * in_shard)
    )
    position = {
        "rank": rank[edges],
        "digest": digest[edges],
        "word": word[edges],
        "end": word[edges] + k,
    }
    yield build_records(
        _GAP_DTYPE,
        key=seed[edges],
        state=OPEN * (edge_roles[edges] & WANTS > 0),
        is_edge=True,
        **position,
    )

    low, high = (
        sort_keys[starts].searchsorted(sort_keys[ends] + step, "right")
        for step in (0, k + min_words)
    )
    blocks = sort_keys[ends] - word[ends] % min_words
    block_offsets = np.append(np.unique(blocks, return_index=True)[1], len(ends))
    for block_slice in slice_by_size(
        np.diff(sizes_to_offsets(high - low)[block_offsets]), _BATCH_GAPS
    ):
        chunk = slice(block_offsets[block_slice.start], block_offsets[block_slice.stop])
        counts = high[chunk] - low[chunk]
        end_ids = sizes_to_run_ids(counts)
        end = ends[chunk][end_ids]
        start = starts[
            low[chunk][end_ids]
            + np.arange(len(end_ids))
            - sizes_to_offsets(counts)[end_ids]
        ]
        roles = gap_roles(end_roles[end], start_roles[start])
        end_ids, end, start, roles = (
            values[roles > 0] for values in (end_ids, end, start, roles)
        )
        variant = {
            "key": 3 * seed[end] + seed[start],
            "after": after[end],
            "before": before[start],
        }
        position = {
            "rank": rank[end],
            "digest": digest[end],
            "word": word[end],
            "end": word[start] + k,
        }
        gaps = (
            variant
            | position
            | {"state": OPEN * ((roles & WANTS > 0) & (is_open[end] | is_open[start]))}
        )
        # Periodic text repeats the same gap many times, so merge duplicates within each word block.
        grouped = pa.table(gaps | {"block": blocks[chunk][end_ids]}).group_by(
            [*variant, "block"], use_threads=False
        )
        aggregations = {
            "rank": "min",
            "digest": "min",
            **_EXTENT_AGGREGATIONS,
            "state": "max",
        }
        merged = grouped.aggregate([*aggregations.items()])
        merged = merged.rename_columns(
            {f"{name}_{agg}": name for name, agg in aggregations.items()}
        )
        yield build_records(
            _GAP_DTYPE, **{name: merged[name].to_numpy() for name in gaps}
        )
