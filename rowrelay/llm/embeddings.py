"""Exact near-duplicate detection for embeddings by cosine similarity, using tiled comparison with PCA-based pruning.

Unit vectors are rotated so that their leading dimensions carry most of the energy. Given the partial dot product over
those dimensions, the rest can add at most the product of the two suffix norms (Cauchy-Schwarz), so most pairs are
pruned early. Tiles are range partitions along the axis of greatest variance, and a vector is compared only with the
tiles that could contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, when

from rowrelay.functions.values import fingerprint
from rowrelay.llm.batches import Arrays, Batches, arrow_column, map_batches, map_groups
from rowrelay.llm.components import node_key, with_connected_components
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage

TILE_ROWS = 8192

_BLOCK_ROWS = 384
# Upper bounds are checked when the leading dimensions reach these fractions of the total energy.
_EXPLAINED_VARIANCE_STEPS = (0.5, 0.75, 0.9)
# Exceeds the rounding error of any bound. Pairs this close to the threshold are verified on the original vectors.
_EPSILON = 1e-9
_LINK_COLUMNS = ("node AS a", "node AS b", "copies AS links")
_IS_VALID_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"


@dataclass(frozen=True)
class TileLayout:
    """PCA rotation and tile boundaries used to compare vectors.

    ``stops`` are the dimension offsets at which bounds are checked. ``edges`` are the tile boundaries along ``axis``.
    """

    threshold: float
    rotation: np.ndarray
    stops: tuple[int, ...]
    axis: np.ndarray
    edges: tuple[float, ...] = ()


def embedding_components(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id, n_links, component_id, kept`` for every input row of ``vec_id, embedding``. Other columns are
    ignored.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    minimum id in the component, and the row with that id is marked ``kept``. Vectors that are null, empty or zero, or
    contain a null or non-finite element, have no links. Vectors of different lengths are never linked. Duplicate rows
    are linked to each other. Rows with a null id can be linked, but are never kept.

    Identical vectors are deduplicated before comparison. Each task holds two tiles and returns link counts and a
    spanning forest, so a large cluster of near-duplicates is never expanded into all of its pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    keyed_df = vectors.select("vec_id", col("embedding").alias("vector"))
    keyed_df = keyed_df.withColumn(
        "key", when(expr(_IS_VALID_VECTOR), fingerprint(["vector"]))
    )
    distinct_df = keyed_df.filter("key IS NOT NULL").groupBy("key", "vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = stage(
        distinct_df.withColumn("width", size("vector")), "vectors"
    ).frame

    nodes = distinct_df.select(
        node_key("first_id", "key").alias("node"), "copies", "vector", "width"
    )
    links = [nodes.filter("false").selectExpr(*_LINK_COLUMNS)]
    for width, count in nodes.groupBy("width").count().filter("count > 1").collect():
        links.append(
            _compare_tiles(
                nodes.filter(col("width") == width), width, threshold, count / tile_rows
            )
        )
    links = stage(union_all(links), "vector-links").frame
    link_counts = links.groupBy("a.key").agg(F.sum("links").alias("links"))
    labels = with_connected_components(distinct_df.drop("vector"), "key", links).join(
        link_counts, "key", "left"
    )
    labels = stage(
        labels.selectExpr(
            "key", "group.id", "copies - 1 + coalesce(links, 0) AS links"
        ),
        "vector-labels",
    )
    can_broadcast = fits_broadcast(vectors.sparkSession, labels.rows)
    return join_lookup(
        keyed_df.drop("vector"), labels.frame, ["key"], "vec_id", can_broadcast
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(id, vec_id) AS component_id",
        "(vec_id = coalesce(id, vec_id)) IS TRUE AS kept",
    )


def _compare_tiles(
    nodes: DataFrame, width: int, threshold: float, min_tiles: float
) -> DataFrame:
    """For each tile pair, return every linked node ``a``, its ``links`` count and a node ``b`` in its component."""
    spark = nodes.sparkSession
    layout = _compute_pca_layout(nodes, width, threshold)

    def assign_tiles(tile_layout: TileLayout) -> Column:
        # Deterministic jitter breaks ties between equal projections, which prevents oversized tiles.
        values = struct(
            "vector", (col("node.key.low") * (_EPSILON / 2**64)).alias("nudge")
        )
        return arrow_column(
            spark,
            partial(_project_onto_axis, tile_layout),
            "position double, own int, low int, high int",
            values,
        )

    parallelism = spark.sparkContext.defaultParallelism
    tiles = max(math.ceil(min_tiles), math.isqrt(4 * parallelism))
    positions = nodes.select(assign_tiles(layout)["position"].alias("position"))
    boundaries = positions.approxQuantile(
        "position", [tile / tiles for tile in range(1, tiles)], 0.1 / tiles
    )
    layout = replace(layout, edges=tuple(boundaries))

    replicated_df = nodes.withColumn("place", assign_tiles(layout)).selectExpr(
        "*", "explode(sequence(place.low, place.high)) AS to"
    )
    replicated_df = replicated_df.selectExpr(
        "least(place.own, to) AS low",
        "greatest(place.own, to) AS high",
        "place.own > to AS second",
        *nodes.columns,
    )
    # The comparison is expensive relative to the data size, so Spark must not coalesce these partitions.
    replicated_df = replicated_df.repartition(
        min(tiles * (tiles + 1) // 2, 16 * parallelism), "low", "high"
    )
    return map_groups(
        replicated_df.groupBy("low", "high"),
        partial(_find_tile_components, layout),
        nodes.selectExpr(*_LINK_COLUMNS).schema,
    )


def _compute_pca_layout(nodes: DataFrame, width: int, threshold: float) -> TileLayout:
    """Run PCA over all distinct vectors, collecting only their second-moment matrix to the driver."""
    partial_sums = map_batches(
        nodes.select("vector"),
        partial(_compute_moments, width),
        "cell bigint, total double",
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    eigenvalues, rotation = (
        array[..., ::-1] for array in np.linalg.eigh(moments[:-1, :-1])
    )
    stops = np.minimum(
        np.searchsorted(np.cumsum(eigenvalues), _EXPLAINED_VARIANCE_STEPS) + 1, width
    )
    variance = eigenvalues - (moments[-1, :-1] @ rotation) ** 2
    return TileLayout(
        threshold,
        rotation,
        tuple(np.unique(stops).tolist()),
        rotation[:, variance.argmax()],
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix, scaling each by a power of two, which is exact and avoids overflow on squaring."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_moments(width: int, batches: Batches) -> Batches:
    """Accumulate second moments. An appended column of ones puts the sums and the row count in the same matrix."""
    total = np.zeros((width + 1, width + 1))
    for batch in batches:
        vectors = np.column_stack(
            [_l2_normalise(_to_scaled_matrix(batch["vector"])), np.ones(len(batch))]
        )
        total += vectors.T @ vectors
    yield pa.record_batch({"cell": np.flatnonzero(total), "total": total[total != 0]})


def _project_onto_axis(layout: TileLayout, arrays: Arrays) -> Arrays:
    """Yield each vector's projection, its tile and the range of tiles that could contain a match.

    Linked unit vectors are at most ``max_distance`` apart, so the same bound holds for their projections.
    """
    max_distance = math.sqrt(2 - 2 * layout.threshold + _EPSILON) + _EPSILON
    boundaries = np.array(layout.edges)
    for batch in arrays:
        position = (
            _l2_normalise(_to_scaled_matrix(batch.field("vector"))) @ layout.axis
            + batch.field("nudge").to_numpy()
        )
        tiles = [
            np.searchsorted(boundaries, position + offset).astype(np.int32)
            for offset in (0, -max_distance, max_distance)
        ]
        yield pa.StructArray.from_arrays(
            [position, *tiles], ["position", "own", "low", "high"]
        )


class BlockComparison:
    """Compares blocks of vectors to find the pairs that meet the cosine similarity threshold."""

    def __init__(self, vectors: pa.ListArray, layout: TileLayout):
        self.threshold = layout.threshold
        self.vectors = _to_scaled_matrix(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = _l2_normalise(self.vectors) @ layout.rotation
        # One matrix product per step adds its dimensions and suffix-norm term, and subtracts the previous such term.
        self.steps = []
        prev_norms = np.zeros(len(vectors))
        for start, stop in zip((0, *layout.stops), layout.stops):
            segment = rotated[:, start:stop]
            suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1)
            self.steps.append(
                (
                    np.column_stack([segment, suffix_norms, prev_norms]),
                    np.column_stack([segment, suffix_norms, -prev_norms]),
                )
            )
            prev_norms = suffix_norms

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the linked pairs where ``row < column``."""
        upper_bound = (
            np.where(rows[:, None] < columns, 0, -np.inf)
            if rows[-1] >= columns[0]
            else None
        )
        for left, right in self.steps:
            delta = left[rows] @ right[columns].T
            upper_bound = delta if upper_bound is None else upper_bound + delta
            row_mask = upper_bound.max(axis=1) >= self.threshold - _EPSILON
            rows = rows[row_mask]
            upper_bound = upper_bound[row_mask]
            if not len(rows):
                return rows, rows
            column_mask = upper_bound.max(axis=0) >= self.threshold - _EPSILON
            columns = columns[column_mask]
            upper_bound = upper_bound[:, column_mask]
        cosine = (
            self.vectors[rows]
            @ self.vectors[columns].T
            / np.outer(self.norms[rows], self.norms[columns])
        )
        row_idx, column_idx = np.nonzero(
            (cosine >= self.threshold) & (rows[:, None] < columns)
        )
        return rows[row_idx], columns[column_idx]


def _find_tile_components(layout: TileLayout, tiles: pa.Table) -> pa.Table:
    tiles = tiles.sort_by("second")
    comparison = BlockComparison(tiles["vector"].combine_chunks(), layout)
    copy_counts = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for rows, columns in _block_pairs(tiles):
        left, right = comparison.links(rows, columns)
        if len(left):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            roots = _union_components(roots, left, right)
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "a": tiles["node"].take(linked_idx),
            "b": tiles["node"].take(roots[linked_idx]),
            "links": link_counts[linked_idx],
        }
    )


def _block_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def split_into_blocks(start: int, stop: int) -> list[np.ndarray]:
        return [
            np.arange(offset, min(offset + _BLOCK_ROWS, stop))
            for offset in range(start, stop, _BLOCK_ROWS)
        ]

    if tiles["low"][0] == tiles["high"][0]:
        return combinations_with_replacement(split_into_blocks(0, len(tiles)), 2)
    first_tile_size = len(tiles) - int(tiles["second"].to_numpy().sum())
    return product(
        split_into_blocks(0, first_tile_size),
        split_into_blocks(first_tile_size, len(tiles)),
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find: attach roots to lower roots and compress paths until no link spans two trees."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
