"""Passage-level deduplication: find repeated passages in a corpus and remove them.

The first pass matches each seed only with its earliest occurrence, streaming the later ones (see `buckets`). A passage
that appears in a million documents therefore produces a million matches per seed rather than all pairs.

Short seeds tolerate edits, but the earliest document with a seed may contain too little of the passage. A second pass
therefore seeds the shared spans with every k-mer of the minimum passage length, which finds all exact duplicates.
A third pass finds edited passages among the words that are still uncovered (see `gaps`).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowrelay.llm.batches import (
    SLICE_ROWS,
    Batches,
    map_batches,
    sizes_to_offsets,
    slice_texts,
)
from rowrelay.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    sanitised_text,
)
from rowrelay.llm.passages.alignment import (
    Alignment,
    align_chain,
    align_through,
    equal_runs,
    max_possible_edits,
)
from rowrelay.llm.passages.bounds import (
    ExcerptBatch,
    candidate_pair_mask,
    possible_spans,
)
from rowrelay.llm.passages.buckets import (
    OPEN,
    PACKED_SCHEMA,
    map_buckets,
    pack_records,
    pack_occurrences,
    build_records,
    read_shared_occurrences,
    count_text_bytes,
    read_buckets,
)
from rowrelay.llm.passages.chaining import Run
from rowrelay.llm.passages.gaps import (
    get_earliest_occurrences,
    find_gaps,
    is_uncovered,
    pair_gaps,
    pair_with_earliest,
    pair_with_first_source,
    unsettled,
)
from rowrelay.llm.passages.prospects import filter_runs_in_passages
from rowrelay.llm.passages.search import MATCH_DTYPE, PassageSearch
from rowrelay.llm.passages.seeds import SEED_DTYPE, Kmers
from rowrelay.llm.splicing import apply_text_edits
from rowrelay.llm.words import split_words, find_word_bounds
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.support.scratch import stage

_BUCKET_TEXT_BYTES = 4 * 2**20
_RESULT_CACHE_SIZE = 2**9
# Up to this many runs, aligning each one directly is faster than prefiltering them in bulk.
_RUN_COUNT_THRESHOLD = 2

_DOCUMENT_KEY = ["rank", "digest"]
_SEED_POSITION_FIELDS = {
    "rank": "i8",
    "digest": "i8",
    "word": "i4",
    "start": "i4",
    "end": "i4",
}
_MATCH_DTYPE = np.dtype(
    [
        (prefix + name, dtype)
        for prefix in ("", "source_")
        for name, dtype in _SEED_POSITION_FIELDS.items()
    ]
)
_NESTED_LIST_TYPE = pa.list_(pa.list_(pa.int64()))
_EXCERPT_COLUMNS = (
    "word",
    "start",
    "end",
    "source_rank",
    "source_digest",
    "source_start",
    "source_end",
)
_CHAIN_TYPE = pa.struct(
    {**dict.fromkeys(_EXCERPT_COLUMNS, pa.int64()), "runs": _NESTED_LIST_TYPE}
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_DOCUMENT_KEY, pa.int64()),
        "chains": pa.list_(_CHAIN_TYPE),
        "stretches": _NESTED_LIST_TYPE,
    }
)
_POSITION_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "first_word",
    "n_words",
    "source_doc_id",
    "source_start",
    "source_end",
)
_PASSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_POSITION_COLUMNS, pa.int64()),
        "identity": pa.float64(),
        "digest": pa.int64(),
    }
)
_GAP_COLUMNS = ("word", "end", "source_word", "source_end")
_SOURCE_POSITION_COLUMNS = (
    "digest",
    "source_rank",
    "source_digest",
    "source_doc_id",
    "source_start",
    *_GAP_COLUMNS,
)
_SOURCE_SCHEMA = pa.schema(
    {**dict.fromkeys(_SOURCE_POSITION_COLUMNS, pa.int64()), "source_text": pa.string()}
)


def find_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row for each passage that duplicates a passage in an earlier (source) document.

    The columns are ``doc_id, start, end, first_word, n_words, source_doc_id, source_start, source_end, identity`` and
    ``digest``, which distinguishes texts that share an id. Offsets are in code points and ends are exclusive. Every
    run of ``min_words`` words that also appears in an earlier document is covered. An edited copy is aligned with its
    source if it retains two runs of `PassageSearch.sure_k` words at most ``min_words`` apart; a single shorter run
    surrounded by scattered matching words does not count as a passage. Passages may overlap but are never nested.

    Null, empty and short texts have no passages, and duplicates within a document are not reported. Rows with the
    same id and text are treated as one document. Other columns are ignored.
    """
    texts = documents.select(
        document_key().alias("key"),
        col("doc_id").cast("bigint"),
        sanitised_text().alias("text"),
    )
    texts = texts.select("key.*", "doc_id", "text")
    return _drop_nested_passages(
        _add_edited_passages(_match_earliest_occurrences(texts, search), texts, search)
    )


def remove_passages(
    documents: DataFrame, passages: DataFrame, with_spans: bool = False
) -> DataFrame:
    """Remove the passages returned by `find_passages` from ``text`` and add ``removed_chars``, keeping all rows.

    The earliest copy of a passage is retained. Rows without passages, including null texts, are unchanged.
    ``with_spans`` also adds a ``spans`` column listing the row's passages in order.
    """
    deletions = passages.groupBy(struct("doc_id", "digest").alias("document"))
    span = struct(
        "start", "end", *passages.drop("doc_id", "digest", "start", "end").columns
    )
    deletions = deletions.agg(
        collect_list(struct("start", "end", lit("").alias("insert"))).alias("cuts"),
        sort_array(collect_list(span)).alias("spans"),
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        document_key()["digest"].alias("digest"),
    )
    df = pack_columns(documents, document=join_key).join(
        deletions.hint("shuffle_hash"), "document", "left"
    )
    df = df.withColumn(
        "text", apply_text_edits(documents.sparkSession, col("row.text"), col("cuts"))
    )
    df = df.withColumn(
        "removed_chars", expr("coalesce(length(row.text) - length(text), 0)")
    )
    df = df.withColumn("spans", coalesce("spans", array()))
    return unpack_columns(
        df, "text", "removed_chars", *(["spans"] if with_spans else [])
    )


def _match_earliest_occurrences(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Find all exact duplicate passages and most lightly edited ones."""
    buckets = count_text_bytes(texts) // _BUCKET_TEXT_BYTES + 1
    seeds = map_batches(
        texts, partial(_extract_short_seeds, search, buckets), PACKED_SCHEMA
    )
    candidates = _find_candidates(seeds, buckets, search.from_short_seeds)
    candidate_digests = candidates.selectExpr(
        "explode(array_append(chains.source_digest, digest)) AS digest"
    )
    staged_texts = stage(
        prefilter_by_keys(
            texts, candidate_digests, "digest", words=FIXED_WORDS
        ).candidates,
        "sharing-texts",
    )
    passages = stage(
        _align_candidates(candidates, staged_texts.frame, search), "passages"
    ).frame

    shared_spans = (
        candidates.where("size(stretches) > 0")
        .drop("chains")
        .join(_aggregate_covered_spans(passages), "digest", "left")
    )
    texts_with_spans = staged_texts.frame.join(shared_spans, _DOCUMENT_KEY)
    seeds = map_batches(
        texts_with_spans, partial(_extract_long_seeds, search, buckets), PACKED_SCHEMA
    )
    long_seed_candidates = _find_candidates(seeds, buckets, search.from_long_seeds)
    passages = stage(
        passages.unionByName(
            _align_candidates(long_seed_candidates, staged_texts.frame, search)
        ),
        "passages",
    ).frame
    staged_texts.discard()
    return passages


def _add_edited_passages(
    passages: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Add the edited passages that have seeds outside the existing ``passages``."""
    gaps = find_gaps(texts, _aggregate_covered_spans(passages), search)
    open_gaps = gaps.frame.where("is_open").drop("others")
    earliest = stage(get_earliest_occurrences(gaps.frame), "fillings")
    # In a near-duplicate cluster the first source resolves most gaps, which avoids pairing them with other variants.
    initial = _aligned_gaps(
        pair_with_first_source(open_gaps, earliest.frame, search),
        _aggregate_covered_spans(passages),
        texts,
        search,
    )
    passages = passages.unionByName(initial)

    pairs = pair_with_earliest(
        unsettled(open_gaps, gaps.wanted, passages, search), earliest.frame, search
    )
    added = _aligned_gaps(pairs, _aggregate_covered_spans(passages), texts, search)
    passages = passages.unionByName(added)
    added = initial.unionByName(added)

    # The earliest occurrences may cover only part of a passage. Pair just the remaining gaps with all later ones.
    open_gaps = open_gaps.join(_aggregate_covered_spans(added), "digest", "left").where(
        is_uncovered(col("word"), col("end"))
    )
    remaining = stage(
        unsettled(open_gaps.drop("covered", "exact"), gaps.wanted, passages, search),
        "open-gaps",
    )
    added = _aligned_gaps(
        pair_gaps(remaining.frame, gaps.frame, earliest.frame, search),
        _aggregate_covered_spans(passages),
        texts,
        search,
    )
    for staged in (gaps, earliest, remaining):
        staged.discard()
    return passages.unionByName(added)


def _aligned_gaps(
    pairs: DataFrame, known: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    pairs = stage(pairs, "gap-pairs").frame

    def prefilter_texts(digest_col: str) -> DataFrame:
        return prefilter_by_keys(
            texts,
            pairs.selectExpr(f"{digest_col} AS digest"),
            "digest",
            words=FIXED_WORDS,
        ).candidates

    gaps_by_source = (
        pairs.groupBy("source_digest")
        .agg(collect_list(struct("digest", *_GAP_COLUMNS)))
        .toDF("digest", "gaps")
    )
    sources = prefilter_texts("source_digest").join(gaps_by_source, "digest")
    sources = map_batches(
        sources,
        partial(_extract_source_excerpts, search),
        from_arrow_schema(_SOURCE_SCHEMA),
    )
    targets = prefilter_texts("digest").join(
        known.select("digest", "covered"), "digest", "left"
    )
    # Sort each document ahead of its sources, earliest first, so any number of sources can be streamed.
    df = targets.unionByName(sources, allowMissingColumns=True)
    # Alignment costs far more than the data size suggests, so set the partition count to prevent coalescing.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(num_partitions, "digest").sortWithinPartitions(
        *_SOURCE_POSITION_COLUMNS
    )
    return stage(
        map_batches(
            df, partial(_align_gaps, search), from_arrow_schema(_PASSAGE_SCHEMA)
        ),
        "passages",
    ).frame


def _aggregate_covered_spans(passages: DataFrame) -> DataFrame:
    span = expr("array(first_word, first_word + n_words)")
    return passages.groupBy("digest").agg(
        collect_list(span).alias("covered"),
        collect_list(when(col("identity") == 1, span)).alias("exact"),
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage. For identical spans, keep the one with the earliest source."""
    order = (
        "start",
        desc("end"),
        asc_nulls_last("source_doc_id"),
        "source_start",
        "source_end",
        "identity",
    )
    preceding = (
        Window.partitionBy("doc_id", "digest")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end").over(preceding))
    return with_max_end.where("reached IS NULL OR reached < end").drop("reached")


def _find_candidates(
    seeds: DataFrame, buckets: int, choose: Callable[[np.ndarray, int], dict]
) -> DataFrame:
    """Match open seeds that occur in multiple documents, then select each document's candidates with ``choose``."""
    matches = map_buckets(seeds, partial(_match_seeds, buckets), PACKED_SCHEMA)
    candidates = map_buckets(
        matches,
        partial(_select_matches_per_document, choose),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    return stage(candidates, "seed-chains").frame


def _align_candidates(
    candidates: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    chains = candidates.selectExpr(*_DOCUMENT_KEY, "inline(chains)")
    for prefix in ("", "source_"):
        chains = chains.join(
            texts.toDF(*(prefix + name for name in texts.columns)),
            [prefix + name for name in _DOCUMENT_KEY],
        )
        excerpt = expr(
            f"substring({prefix}text, {prefix}start + 1, {prefix}end - {prefix}start)"
        )
        chains = chains.withColumn(f"{prefix}text", excerpt)
    return map_batches(
        chains, partial(_align_chains, search), from_arrow_schema(_PASSAGE_SCHEMA)
    )


def _extract_short_seeds(
    search: PassageSearch, buckets: int, batches: Batches
) -> Batches:
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        kmers = Kmers(documents, search.k)
        minimizers = kmers.minimizers(search.window)
        yield from pack_occurrences(
            kmers.seeds(minimizers, is_open=minimizers), buckets
        )


def _extract_long_seeds(
    search: PassageSearch, buckets: int, batches: Batches
) -> Batches:
    """Extract seeds of ``min_words`` words from the shared spans.

    K-mers inside a known passage need no source. Those inside an exact duplicate cannot be a source either.
    """
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        kmers = Kmers(documents, search.min_words)
        shared, covered, exact = (
            kmers.within(documents[name]) for name in ("stretches", "covered", "exact")
        )
        yield from pack_occurrences(
            kmers.seeds(shared & ~exact, is_open=~covered), buckets
        )


def _match_seeds(buckets: int, batches: Batches) -> Batches:
    for seeds, sources in read_shared_occurrences(batches, SEED_DTYPE):
        open_idx = np.flatnonzero(seeds["state"] & OPEN)
        columns = {}
        for prefix, records in (
            ("", seeds.take(open_idx)),
            ("source_", sources.take(open_idx)),
        ):
            columns |= {
                prefix + name: records[name] for name in (*_DOCUMENT_KEY, "word")
            }
            columns |= {
                f"{prefix}start": records["char"],
                f"{prefix}end": records["char"] + records["chars"],
            }
        yield pack_records(build_records(_MATCH_DTYPE, **columns), "digest", buckets)


def _select_matches_per_document(
    choose: Callable[[np.ndarray, int], dict], batches: Batches
) -> Batches:
    for bucket in read_buckets(batches, _MATCH_DTYPE):
        # Deduplicate matches, since rows with the same id and text produce each one multiple times.
        doc_idx = np.unique(bucket["digest"], return_inverse=True)[1]
        match_keys, unique_idx = np.unique(
            doc_idx << 32 | bucket["word"], return_index=True
        )
        bucket = bucket.take(unique_idx)
        offsets = sizes_to_offsets(np.bincount(match_keys >> 32))
        matches = bucket[[*MATCH_DTYPE.names]].astype(MATCH_DTYPE)
        documents = zip(
            bucket[_DOCUMENT_KEY][offsets[:-1]].tolist(),
            np.split(matches, offsets[1:-1]),
        )
        rows = (
            {"rank": rank, "digest": digest} | choose(doc_matches, digest)
            for (rank, digest), doc_matches in documents
        )
        yield pa.RecordBatch.from_pylist(
            [row for row in rows if row["chains"] or row["stretches"]],
            _CANDIDATE_SCHEMA,
        )


class Excerpt:
    """The words of a text excerpt, with their character offsets in the full text."""

    def __init__(self, text: str, start: int):
        self._text = text
        ascii_bytes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
        self.starts, self.ends = (
            offsets + start for offsets in find_word_bounds(ascii_bytes)
        )

    @cached_property
    def words(self) -> list[bytes]:
        return self._text.encode().split()


def _align_chains(search: PassageSearch, batches: Batches) -> Batches:
    for batch in batches:
        rows = [
            row
            for chain in batch.to_pylist()
            for row in _extract_chain_passages(chain, search)
        ]
        yield pa.RecordBatch.from_pylist(rows, _PASSAGE_SCHEMA)


def _extract_chain_passages(chain: dict, search: PassageSearch) -> Iterator[dict]:
    target = Excerpt(chain["text"], chain["start"])
    source = Excerpt(chain["source_text"], chain["source_start"])
    offsets, source_offsets, spans = zip(*chain["runs"])
    word_idx = target.starts.searchsorted(offsets)
    source_word_idx = source.starts.searchsorted(source_offsets)
    runs = [*map(Run, word_idx.tolist(), source_word_idx.tolist(), spans)]
    for alignment in align_chain(
        target.words, source.words, runs, search.min_identity, search.patience
    ):
        if (
            alignment.end - alignment.start >= search.min_words
            and alignment.identity >= search.min_identity
        ):
            yield _build_passage_row(
                chain,
                target,
                source,
                alignment,
                chain["word"] + alignment.start - runs[0].word,
            )


def _gap_window(search: PassageSearch, word: int, end: int) -> slice:
    """Return the window of words to align around a gap. Longer passages are continued from their later gaps."""
    return slice(max(word - search.margin_words, 0), end + search.margin_words)


def _extract_source_excerpts(search: PassageSearch, batches: Batches) -> Batches:
    """Extract the source excerpts for each gap, deduplicated within each source document.

    A repetitive source can produce the same excerpt for a gap many times, but only the first can add a passage.
    """

    def iter_excerpts(document: dict) -> Iterator[dict]:
        full_text = Excerpt(document["text"], 0)
        seen_by_excerpt = {}
        if len(full_text.starts) < search.min_words - search.max_edits(
            search.min_words
        ):
            return
        source = {
            f"source_{name}": document[name] for name in ("rank", "digest", "doc_id")
        }
        get_source_span = itemgetter("source_word", "source_end")
        for (word, stop), gaps in groupby(
            sorted(document["gaps"], key=get_source_span), get_source_span
        ):
            window = _gap_window(search, word, stop)
            start = int(full_text.starts[window.start])
            end = full_text.ends[window][-1]
            relative_span = {
                "source_word": word - window.start,
                "source_end": stop - window.start,
            }
            excerpt = relative_span | {"source_text": document["text"][start:end]}
            seen_gaps = seen_by_excerpt.setdefault(tuple(excerpt.values()), set())
            for gap in gaps:
                if (
                    gap_key := (gap["digest"], gap["word"], gap["end"])
                ) not in seen_gaps:
                    seen_gaps.add(gap_key)
                    yield {**gap, **source, **excerpt, "source_start": start}

    rows = (
        row
        for batch in batches
        for document in batch.to_pylist()
        for row in iter_excerpts(document)
    )
    while chunk := [*islice(rows, SLICE_ROWS)]:
        yield pa.RecordBatch.from_pylist(chunk, _SOURCE_SCHEMA)


def _align_gaps(search: PassageSearch, batches: Batches) -> Batches:
    for batch in _prune_candidate_pairs(search, batches):
        rows = []
        for row in batch.to_pylist():
            if row["text"] is not None:
                document, target = row, None
                continue
            if target is None:
                target = Excerpt(document["text"], 0)
                is_covered = np.zeros(len(target.words), bool)
                for start, end in document["covered"] or ():
                    is_covered[start:end] = True
            rows += _find_passages_at_gap(
                row | {"doc_id": document["doc_id"]}, target, is_covered, search
            )
        yield pa.RecordBatch.from_pylist(rows, _PASSAGE_SCHEMA)


def _prune_candidate_pairs(search: PassageSearch, batches: Batches) -> Batches:
    """Keep every document row and filter the source rows that follow it with `candidate_pair_mask`."""
    last_doc_hashes = np.zeros(0, np.uint64)
    for batch in batches:
        keep_mask = pc.is_valid(batch["text"]).to_numpy(
            zero_copy_only=False, writable=True
        )
        pairs = np.flatnonzero(~keep_mask)
        texts, excerpts = (
            split_words(batch[name].drop_null()) for name in ("text", "source_text")
        )
        word, end, source_word, source_end = (
            batch[name].take(pairs).to_numpy() for name in _GAP_COLUMNS
        )
        # A batch may start with source rows that belong to the last document of an earlier batch.
        hashes = np.append(last_doc_hashes, texts.hashes)
        offsets = sizes_to_offsets([len(last_doc_hashes), *texts.per_text])
        last_doc_hashes = hashes[offsets[-2] :]
        doc_idx = np.cumsum(keep_mask)[pairs]
        start = np.maximum(word - search.margin_words, 0)
        stop = np.minimum(end + search.margin_words, np.diff(offsets)[doc_idx])
        target = ExcerptBatch(
            hashes, offsets[doc_idx] + start, stop - start, word - start, end - start
        )
        source = ExcerptBatch(
            excerpts.hashes,
            sizes_to_offsets(excerpts.per_text)[:-1],
            excerpts.per_text,
            source_word,
            source_end,
        )
        keep_mask[pairs] = candidate_pair_mask(
            target, source, search.min_words, search.min_identity
        )
        yield batch.filter(keep_mask)


def _select_runs_to_align(
    words: tuple[bytes, ...],
    source: tuple[bytes, ...],
    runs: tuple[Alignment, ...],
    spans: tuple,
    search: PassageSearch,
) -> tuple[Sequence[Alignment], int]:
    """Return the runs that may belong to a passage within the ``(start, stop)`` spans, and its maximum edit count."""
    thresholds = search.min_words, search.min_identity
    if (
        max_edits := max_possible_edits(
            words[slice(*spans[0])], source[slice(*spans[1])], *thresholds
        )
    ) < 0:
        return (), max_edits
    return (
        runs
        if len(runs) <= _RUN_COUNT_THRESHOLD
        else filter_runs_in_passages(words, source, runs, *thresholds, max_edits)
    ), max_edits


@lru_cache(_RESULT_CACHE_SIZE)
def _call_cached(function: Callable[..., Any], *arguments: Hashable) -> Any:
    """Call ``function`` and cache the result, since repetitive documents produce the same excerpt pair many times."""
    return function(*arguments)


def _find_passages_at_gap(
    gap: dict, target: Excerpt, is_covered: np.ndarray, search: PassageSearch
) -> Iterator[dict]:
    """Yield passages through the shared runs next to a gap that have uncovered words, updating ``is_covered`` in place."""
    window = _gap_window(search, gap["word"], gap["end"])
    thresholds = (search.min_words, search.min_identity)
    if (is_covered := is_covered[window]).all():
        return
    words = tuple(target.words[window])
    source_words = tuple(gap["source_text"].encode().split())
    gap_ranges = range(gap["word"] - window.start, gap["end"] - window.start), range(
        gap["source_word"], gap["source_end"]
    )
    if (
        not (
            spans := _call_cached(
                possible_spans, words, source_words, *gap_ranges, *thresholds
            )
        )
        or is_covered[spans[0]].all()
    ):
        return
    runs, covered_flags = (
        _call_cached(equal_runs, words, source_words, *gap_ranges, search.sure_k),
        is_covered.tobytes(),
    )
    if not (
        runs := tuple(
            run
            for run in runs
            if not all(covered_flags[run.start : run.end]) and run.lies_in(*spans)
        )
    ):
        return
    bounds = tuple((span.start, span.stop) for span in spans)
    runs, max_edits = _call_cached(
        _select_runs_to_align, words, source_words, runs, bounds, search
    )
    for run in runs:
        if is_covered[run.start : run.end].all():
            continue
        if alignment := _call_cached(
            align_through, words, source_words, run, *thresholds, max_edits
        ):
            is_covered[alignment.start : alignment.end] = True
            alignment = alignment._replace(
                start=window.start + alignment.start, end=window.start + alignment.end
            )
            yield _build_passage_row(
                gap,
                target,
                Excerpt(gap["source_text"], gap["source_start"]),
                alignment,
                alignment.start,
            )


def _build_passage_row(
    pair: dict, target: Excerpt, source: Excerpt, alignment: Alignment, first_word: int
) -> dict:
    return {
        "doc_id": pair["doc_id"],
        "start": target.starts[alignment.start],
        "end": target.ends[alignment.end - 1],
        "first_word": first_word,
        "n_words": alignment.end - alignment.start,
        "source_doc_id": pair["source_doc_id"],
        "source_start": source.starts[alignment.source_start],
        "source_end": source.ends[alignment.source_end - 1],
        "identity": alignment.identity,
        "digest": pair["digest"],
    }
