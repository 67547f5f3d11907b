"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rowrelay.llm.documents import pack_columns, unpack_columns, word_count
from rowrelay.operators.ordered import Ordering, with_rank
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.scratch import stage

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one ``source, source_size`` row per source."""

_DRAW_BITS = 53
_RATE_ROW_BYTES = 64


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    weight = coalesce(
        *(when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()),
        lit(default_weight),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""
    block_exprs = tuple(
        f"named_struct('last', source IS NULL, 'head', left(source, {length}))"
        for length in (6, 2)
    )
    ordering = Ordering((), ("source IS NULL", "source"), block_exprs)
    weight = array(*(lit(float(weight)) for weight in weights))[
        col("place") % len(weights)
    ]
    return lambda sources: with_rank(sources, ordering, "place").withColumn(
        "weight", weight
    )


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    num_draws: int = 64,
    size: Column | None = None,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample documents to match the target weight of each source.

    Returns one row per sampled copy, with ``size, source_size, target, rate, copy_no`` added.

    The token budget, ``share`` times the total size, is allocated to sources by weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed to the other sources. A document is emitted
    ``floor(rate)`` times, plus once more if a hash of the seed, its id and its text falls below the fractional part of
    the rate, so results are deterministic regardless of partitioning. For a small source a single draw can be far from
    the target, so each source uses the closest of ``num_draws`` draws. ``size`` is a document's token count and
    defaults to its word count. With ``keep_unused``, an unsampled document yields one row with a null ``copy_no``.

    Null is treated as a regular source, and a null size as 0. A source with no size or no weight has rate 0. Duplicate
    rows all count towards the size and are sampled identically. Empty input produces empty output. Texts are not
    shuffled unless there are too many sources to broadcast their rates, in which case a salted join is used.
    """
    if share < 0 or max_rate <= 0 or num_draws < 1:
        raise ValueError(
            "share must not be negative, and max_rate and draws must be positive"
        )
    size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
    df = pack_columns(
        documents,
        key=struct("source"),
        size=size,
        lot=xxhash64(lit(seed), "doc_id", "text"),
    )
    document_sizes = stage(df.drop("row"), "document-sizes").frame

    source_sizes = stage(
        document_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    sources = stage(
        weight_fn(source_sizes.frame),
        "source-weights",
        total=F.sum("source_size"),
        longest=F.max(octet_length("source")),
    )
    can_broadcast = fits_broadcast(
        documents.sparkSession,
        sources.rows,
        _RATE_ROW_BYTES + (sources.measures["longest"] or 0),
    )
    rates = _compute_sampling_rates(
        sources.frame, share * (sources.measures["total"] or 0), max_rate
    )
    rates = stage(
        _with_closest_draw(
            join_lookup(document_sizes, rates, ["key"], "lot", can_broadcast), num_draws
        ),
        "source-rates",
    )
    df = join_lookup(df, rates.frame, ["key"], "lot", can_broadcast)

    copy_count = expr(_copy_count_sql("draw_no"))
    copy_numbers = when(copy_count > 0, sequence(lit(0), copy_count - 1))
    df = df.withColumn(
        "copy_no", explode_outer(copy_numbers) if keep_unused else explode(copy_numbers)
    )
    return unpack_columns(df, "size", "source_size", "target", "rate", "copy_no")


def _copy_count_sql(draw_no: str | int) -> str:
    uniform_sql = f"shiftrightunsigned(xxhash64(lot, {draw_no}), {64 - _DRAW_BITS}) / {2**_DRAW_BITS}"
    return f"CAST(floor(rate) + IF({uniform_sql} < rate - floor(rate), 1, 0) AS INT)"


def _with_closest_draw(document_rates: DataFrame, num_draws: int) -> DataFrame:
    """Return each source's rate with the ``draw_no`` whose total sampled size is closest to its target."""
    errors_sql = ", ".join(
        f"abs(sum(size * {_copy_count_sql(draw_no)}) - target)"
        for draw_no in range(num_draws)
    )
    sources = document_rates.groupBy("key", "source_size", "target", "rate").agg(
        expr(f"array({errors_sql}) AS misses")
    )
    return sources.withColumn(
        "draw_no", expr("int(array_position(misses, array_min(misses))) - 1")
    ).drop("misses")


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute each source's target size and sampling rate by water-filling.

    Tokens per unit of weight are increased until the uncapped sources absorb the excess from the capped ones.
    """
    max_size = col("source_size") * float(max_rate)
    weight = greatest(col("weight"), lit(0.0))
    tokens_per_weight = 0.0
    while True:
        is_capped = max_size <= weight * tokens_per_weight
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_tokens_per_weight := (budget - (capped_size or 0))
                / uncapped_weight
            )
            <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = least(max_size, weight * tokens_per_weight)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.select(
        struct("source").alias("key"),
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )
