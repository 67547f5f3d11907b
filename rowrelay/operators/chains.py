"""Resolve roots and connected components in a number of passes that is logarithmic in the chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, xxhash64

from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.scratch import StagedDataFrame, stage

_MAX_PASSES = 64
_HOPS_PER_BROADCAST = 7


def resolve_roots(
    links: DataFrame, combine_sql: str = "value", row_bytes: int = 256
) -> StagedDataFrame:
    """Resolve ``node, parent, value`` to ``node, root, value`` by pointer jumping.

    Nodes must be unique, every parent must be a node, and roots have a null parent. The output ``value`` aggregates
    all values on the path from a node to its root using ``combine_sql``, an associative SQL expression over ``value``
    (the path segment nearer the node) and ``further`` (the next segment). Every pass is materialized, which keeps
    query plans short and limits recomputation after an executor failure to one pass.
    """
    metrics = {"unfinished": count("parent")}
    state = stage(
        links.selectExpr("node", "parent", "node AS root", "value"), "chains", **metrics
    )
    for _ in range(_MAX_PASSES):
        if not state.measures["unfinished"]:
            return state._replace(frame=state.frame.drop("parent"))
        parent_lookup = state.frame.selectExpr(
            "node AS parent", "parent AS next", "root AS reached", "value AS further"
        )
        can_broadcast = fits_broadcast(links.sparkSession, state.rows, row_bytes)
        nodes = state.frame
        # Extra hops through a broadcast table add no stages, so they are almost free.
        for _ in range(_HOPS_PER_BROADCAST if can_broadcast else 1):
            nodes = join_lookup(
                nodes, parent_lookup, ["parent"], "node", can_broadcast
            ).selectExpr(
                "node",
                "next AS parent",
                "coalesce(reached, root) AS root",
                f"IF(reached IS NULL, value, {combine_sql}) AS value",
            )
        previous = state
        state = stage(nodes, "chains", **metrics)
        previous.discard()
    raise ValueError("the links contain a cycle")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group_id`` for every node connected to another by the edges ``a, b``.

    ``group_id`` is the component's minimum node. Each node is attached to its smallest neighbour, the resulting trees
    are contracted to their roots, and the process repeats on the remaining edges. Every two contractions at least
    halve the number of nodes that still have an edge.
    """
    contractions = []
    remaining = _deduplicate_edges(edges)
    while remaining.rows:
        endpoints = remaining.frame.selectExpr(
            "stack(2, a, b, b, NULL) AS (node, lower)"
        )
        roots = resolve_roots(
            endpoints.groupBy("node").agg(
                F.min("lower").alias("parent"), lit(0).alias("value")
            )
        )
        contractions.append(roots)
        # All endpoints in a large tree map to the same root, so only the edge itself can serve as the join salt.
        salted = remaining.frame.withColumn("edge", xxhash64("a", "b"))
        previous = remaining
        remaining = _deduplicate_edges(
            _replace_with_roots(
                _replace_with_roots(salted, "a", roots, "edge"), "b", roots, "edge"
            )
        )
        previous.discard()
    if not contractions:
        return remaining.frame.selectExpr("a AS node", "b AS group_id")
    components = contractions.pop()
    for previous in reversed(contractions):
        components = stage(
            _replace_with_roots(previous.frame, "root", components, "node"), "groups"
        )
    return components.frame.selectExpr("node", "root AS group_id")


def _deduplicate_edges(edges: DataFrame) -> StagedDataFrame:
    return stage(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct(),
        "edges",
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: StagedDataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes without a root unchanged."""
    root_lookup = roots.frame.selectExpr(f"node AS {column}", "root AS _root")
    joined = join_lookup(
        df,
        root_lookup,
        [column],
        salt_column,
        fits_broadcast(df.sparkSession, roots.rows),
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
