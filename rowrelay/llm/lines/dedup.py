"""Corpus-wide line deduplication using a similarity self-join (PPJoin; Xiao, Wang, Lin and Yu, 2008).

Token frequencies are counted first. The prefix entries of all lines are then shuffled into buckets by token and
filtered, and the few remaining candidates are verified against their word sets. There are about ten entries per line,
so many are packed into each row for the shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowrelay.llm.batches import Batches, map_batches, map_groups
from rowrelay.llm.documents import (
    WORD_PATTERN,
    document_key,
    pack_columns,
    unpack_columns,
)
from rowrelay.llm.lines.postings import Postings
from rowrelay.llm.lines.prefixes import (
    ENTRY_DTYPE,
    EPSILON,
    deduplicate_entries,
    from_bytes,
    generate_prefix_entries,
    to_bytes,
)
from rowrelay.llm.lines.rarity import (
    hashes_to_cells,
    count_upper_bound,
    compute_token_frequency_levels,
)
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.frames import enable_shuffle_reuse, union_all
from rowrelay.support.scratch import StagedDataFrame, stage

BUCKET_ENTRIES = 250_000

_TYPICAL_LINE_WORDS = 20
_INITIAL_QUOTA = 2
_QUOTA_GROWTH_FACTOR = 64
_MIN_PART_ENTRIES = 128
_ENTRY_SCHEMA = "bucket bigint, is_split boolean, entries binary"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("line", "partner", "token"), pa.int64()),
        "entries": pa.binary(),
        **dict.fromkeys(("is_open", "is_late"), pa.bool_()),
    }
)


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Remove lines from ``text`` whose word set has Jaccard similarity of at least ``threshold`` to an earlier line's.

    Lines are split on line feeds, and words are compared without normalisation. The earlier line may be in the same
    document, and may itself be removed. Lines without words are always retained. Adds ``n_lines``, the original line
    count, and ``removed_lines``, the zero-based indices of the removed lines.

    Every row is returned, even if no text remains. Null text stays null and has zero lines. Rows with the same id and
    text are treated as one document and get the same result. ``bucket_entries`` limits memory use per task and does
    not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = documents.where("text IS NOT NULL").select(
        document_key().alias("document"), "text"
    )
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.where(col("text").rlike(WORD_PATTERN)).selectExpr(
        "xxhash64(text) AS line",
        "xxhash64(1, text) AS check",
        "struct(document.*, line_no) AS position",
        "text",
    )
    near_duplicates = _find_near_duplicate_lines(
        texts, lines, threshold, bucket_entries
    )
    # Track retained lines rather than removed ones, so copies of a frequent line are only grouped in an aggregation.
    retained_df = lines.groupBy("line", "check").agg(
        F.min("position").alias("position")
    )
    retained_df = retained_df.join(near_duplicates, ["line", "check"], "left_anti")
    retained_df = retained_df.groupBy(
        struct("position.rank", "position.digest").alias("document")
    )
    return _rewrite_documents(
        documents,
        stage(
            retained_df.agg(collect_list("position.line_no").alias("staying")), "lines"
        ).frame,
    )


def _find_near_duplicate_lines(
    texts: DataFrame, lines: DataFrame, threshold: float, bucket_entries: int
) -> DataFrame:
    """Return the ``line, check`` hashes of the distinct lines that match a different, earlier line."""
    levels = compute_token_frequency_levels(texts)
    expected_entries = count_upper_bound(levels[levels > 0]).sum() * (
        1 - threshold + 1 / _TYPICAL_LINE_WORDS
    )
    buckets = _bucket_count(texts, expected_entries, bucket_entries)
    partition_fn = partial(
        _partition_entries, levels, threshold, buckets, bucket_entries
    )
    entries = map_batches(
        texts.select("document.rank", "text"), partition_fn, _ENTRY_SCHEMA
    )
    quota = _INITIAL_QUOTA
    search_results = _search(entries.withColumn("probing", lit(True)), threshold, quota)

    candidate_keys = search_results.frame.select(
        explode(array_compact(array("line", "partner"))).alias("line")
    ).distinct()
    line_texts = prefilter_by_keys(
        lines, candidate_keys, "line", words=FIXED_WORDS
    ).candidates.groupBy("line", "check")
    line_texts = stage(
        line_texts.agg(
            F.min("position").alias("position"), first("text").alias("text")
        ),
        "line-texts",
    ).frame

    matched_dfs = []
    while True:
        matched_dfs.append(
            stage(
                _verify_candidates(search_results.frame, line_texts, threshold),
                "line-matches",
            ).frame
        )
        if not search_results.measures["open"]:
            return union_all(matched_dfs)
        quota *= _QUOTA_GROWTH_FACTOR
        search_results = _search(
            _build_pending_buckets(
                search_results.frame, union_all(matched_dfs), bucket_entries
            ),
            threshold,
            quota,
        )


def _bucket_count(rows: DataFrame, entries: float, bucket_entries: int) -> int:
    return max(
        math.ceil(entries / bucket_entries),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _partition_entries(
    levels: np.ndarray,
    threshold: float,
    buckets: int,
    bucket_entries: int,
    batches: Batches,
) -> Batches:
    """Partition prefix entries into buckets by token.

    A token that may exceed the bucket capacity is sharded by line hash across as many buckets as needed.
    """

    def pack_buckets(chunks: list[np.ndarray]) -> pa.RecordBatch:
        entries, _ = deduplicate_entries(np.concatenate(chunks))
        shard_counts = np.ceil(
            count_upper_bound(levels[hashes_to_cells(entries["token"])])
            / bucket_entries
        ).astype(np.int64)
        bucket_keys = (
            entries["token"] + entries["line"] % shard_counts
        ) % buckets * 2 + (shard_counts > 1)
        order = np.argsort(bucket_keys)
        bucket_keys, starts = np.unique(bucket_keys[order], return_index=True)
        blobs = pa.array(
            [*map(to_bytes, np.split(entries.take(order), starts)[1:])], pa.binary()
        )
        return pa.record_batch(
            {
                "bucket": bucket_keys // 2,
                "is_split": bucket_keys % 2 == 1,
                "entries": blobs,
            }
        )

    buffer = []
    for batch in batches:
        buffer += generate_prefix_entries(batch, levels, threshold)
        if sum(map(len, buffer)) >= bucket_entries:
            yield pack_buckets(buffer)
            buffer = []
    if buffer:
        yield pack_buckets(buffer)


def _search(entries: DataFrame, threshold: float, quota: int) -> StagedDataFrame:
    """Return candidate ``line, partner`` pairs, plus rows with a null partner for entries a later pass may need."""
    search_results = map_groups(
        entries.groupBy("bucket"),
        partial(_search_bucket, threshold, quota),
        from_arrow_schema(_SEARCH_RESULT_SCHEMA),
    )
    return stage(
        search_results,
        "line-candidates",
        open=count_if("is_open"),
        entries=count("token"),
    )


def _search_bucket(threshold: float, quota: int, bucket: pa.Table) -> pa.Table:
    blobs = bucket["entries"].to_pylist()
    entries, inverse_idx = deduplicate_entries(from_bytes(blobs))
    order = np.lexsort(
        (entries["rank"], entries["token"].astype(np.int64) << 31 | entries["size"])
    )
    entries = entries.take(order)
    entry_counts = [len(blob) // ENTRY_DTYPE.itemsize for blob in blobs]
    is_probe, is_split = (
        np.bincount(inverse_idx, np.repeat(bucket[flag].to_numpy(), entry_counts))[
            order
        ]
        > 0
        for flag in ("probing", "is_split")
    )
    postings = Postings(entries, threshold)
    result = postings.search(np.flatnonzero(is_probe), quota)

    pairs = pa.table(
        {
            "line": entries["line"][result.probes],
            "partner": entries["line"][result.partners],
        }
    )
    # Entries of a sharded token have only been compared with part of their posting list.
    pending_idx = np.flatnonzero(result.is_open | result.in_reach | is_split)
    pending_columns = {
        "line": entries["line"][pending_idx],
        "token": entries["token"][pending_idx].astype(np.int64),
        "entries": pa.array(
            entries.take(pending_idx).view(f"V{ENTRY_DTYPE.itemsize}").tolist(),
            pa.binary(),
        ),
        "is_open": (result.is_open | is_split)[pending_idx],
        "is_late": postings.is_late[pending_idx],
    }
    distinct_pairs = pairs.group_by(["line", "partner"], use_threads=False).aggregate(
        []
    )
    return pa.concat_tables(
        [
            _SEARCH_RESULT_SCHEMA.empty_table(),
            distinct_pairs,
            pa.table(pending_columns),
        ],
        promote_options="default",
    )


def _build_pending_buckets(
    search_results: DataFrame, matched_df: DataFrame, bucket_entries: int
) -> DataFrame:
    """Build the buckets for the next search pass, using the open entries of unmatched lines as probes.

    Each token has two posting lists: all of its entries, for early probes, and only its early entries, for late
    probes. A posting list is split into ``parts`` shards and its probes into ``teams`` shards. Each combination of a
    probe shard and a posting shard is assigned to one bucket.
    """
    entries = search_results.where("token IS NOT NULL")
    probes = entries.where("is_open").join(matched_df, "line", "left_anti")
    probes = probes.selectExpr(
        "2 * token + int(is_late) AS posting", "line", "entries", "true AS probing"
    )
    posting_sql = (
        "explode(sequence(2 * token, 2 * token + int(NOT is_late))) AS posting"
    )
    posting_entries = probes.unionByName(
        entries.selectExpr(posting_sql, "line", "entries", "false AS probing")
    )

    grids = stage(
        _plan_posting_grids(posting_entries, bucket_entries),
        "open-postings",
        visits=F.sum("visits"),
    )
    can_broadcast = fits_broadcast(search_results.sparkSession, grids.rows)
    posting_entries = (
        join_lookup(
            posting_entries,
            grids.frame.drop("visits"),
            ["posting"],
            "line",
            can_broadcast,
        )
        .where("parts > 0")
        .distinct()
    )
    probe_shard = expr(
        "explode(IF(probing, array(pmod(line, teams)), sequence(0, teams - 1)))"
    )
    posting_shard = expr(
        "explode(IF(probing, sequence(0, parts - 1), array(pmod(line, parts))))"
    )
    buckets = _bucket_count(
        search_results, grids.measures["visits"] or 0, bucket_entries
    )
    bucket_sql = f"pmod(xxhash64(posting) % {buckets} + team * parts + part, {buckets}) AS bucket"
    replicated_df = posting_entries.withColumn("team", probe_shard).withColumn(
        "part", posting_shard
    )
    return replicated_df.selectExpr(
        bucket_sql, "false AS is_split", "entries", "probing"
    )


def _plan_posting_grids(posting_entries: DataFrame, bucket_entries: int) -> DataFrame:
    """Return ``posting, teams, parts, visits`` for each posting list that has both probes and entries.

    Probe shards (``teams``) and posting shards (``parts``) are each sized to fit in a bucket. Posting lists are split
    further as long as that at most doubles the replicated row count (``visits``).
    """
    sizes = posting_entries.drop("entries").distinct().groupBy("posting")
    sizes = sizes.agg(
        expr("count_if(probing) AS probes"), expr("count_if(NOT probing) AS length")
    )
    parts_sql = f"greatest(ceil(length / {bucket_entries}), length div greatest(probes, {_MIN_PART_ENTRIES})) AS parts"
    grids = sizes.where("probes > 0 AND length > 0").selectExpr(
        "*", f"ceil(probes / {bucket_entries}) AS teams", parts_sql
    )
    return grids.selectExpr(
        "posting", "teams", "parts", "probes * parts + length * teams AS visits"
    )


def _verify_candidates(
    search_results: DataFrame, lines: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate lines with an earlier partner that meets the Jaccard threshold.

    Adaptive query execution handles join skew from frequent partners.
    """
    partners = lines.selectExpr(
        "line AS partner", "position AS partner_position", "text AS partner_text"
    )
    pairs = (
        search_results.where("partner IS NOT NULL")
        .select("line", "partner")
        .distinct()
        .join(lines, "line")
    )
    pairs = pairs.join(partners, "partner").where("partner_position < position")
    line_words, partner_words = (
        regexp_extract_all(text_col, lit(WORD_PATTERN), 0)
        for text_col in ("text", "partner_text")
    )
    word_sets = pairs.select(
        "line",
        "check",
        inline(array(struct(line_words.alias("own"), partner_words.alias("other")))),
    )
    is_similar = (
        size(array_intersect("own", "other"))
        >= threshold * size(array_union("own", "other")) - EPSILON
    )
    return word_sets.where(is_similar).select("line", "check").distinct()


def _rewrite_documents(documents: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Rebuild each document's text without its removed lines.

    A shuffled hash join avoids sorting the texts, and its hash table holds only a few numbers per document.
    """
    df = pack_columns(documents, document=document_key()).join(
        retained_df.hint("shuffle_hash"), "document", "left"
    )
    df = df.withColumn("lines", split("row.text", "\n"))
    lines_with_words = array_compact(
        transform(
            "lines", lambda line, line_no: when(line.rlike(WORD_PATTERN), line_no)
        )
    )
    df = df.withColumns(
        {
            "n_lines": coalesce(array_size("lines"), lit(0)),
            "removed_lines": coalesce(
                array_except(lines_with_words, coalesce("staying", array())), array()
            ),
        }
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    text = when(isnotnull("lines"), array_join(remaining_lines, "\n"))
    # Prevent a downstream filter on these columns from recomputing them.
    return enable_shuffle_reuse(
        unpack_columns(df.withColumn("text", text), "text", "n_lines", "removed_lines")
    )
