"""Select the top-ranked root-to-leaf paths of reply trees and format each as a conversation.

Paths are resolved by pointer jumping: each self-join doubles the distance covered towards the root, so the number of
joins is logarithmic in the tree depth. These joins carry only ids and scores. Only the selected paths are then
expanded into messages and joined to their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from rowrelay.llm.chat import template
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to linear reply trees, where each row's parent is the previous turn.

    Null turns sort last, and ties are broken by role and text. Duplicate rows are kept as separate turns.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top ``branches`` paths of each tree of ``conv_id, message_id, parent_id, score, role, text`` rows.

    Paths are ranked by mean score, then length, then lowest leaf id. Returns ``conv_id, branch`` (1-based),
    ``leaf_id, score, n_turns, formatted`` and ``loss_spans``. The spans locate the text of ``loss_roles`` turns in
    ``formatted``, as end-exclusive code point offsets.

    Null roles and texts are treated as empty, null or NaN scores as 0, and null is a valid ``conv_id``. A message
    with a null or missing parent is a root. Rows are deduplicated by id, keeping the highest score. Rows with a null
    id and paths that reach a cycle are dropped. Other columns are ignored. Trees may be any size, and adaptive query
    execution handles join skew from messages with many replies; only a single path must fit in memory.
    """
    payload = expr(
        "struct(coalesce(nanvl(double(score), 0), 0) AS score, parent_id, role, text)"
    )
    nodes = (
        messages.filter("message_id IS NOT NULL")
        .groupBy("conv_id", "message_id")
        .agg(F.max(payload).alias("it"))
    )
    nodes = stage(
        nodes.selectExpr("struct(conv_id) AS tree", "message_id AS node", "it.*"),
        "replies",
    ).frame

    jump_tables = _build_ancestor_jumps(nodes)
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "leaf_id"
    )
    parents = nodes.selectExpr("tree", "parent_id AS node").distinct()
    leaves = _get_completed_paths(jump_tables).join(
        parents, ["tree", "node"], "left_anti"
    )
    leaves = leaves.selectExpr(
        "tree", "node AS leaf_id", "total / length AS score", "length"
    )
    top_paths = leaves.withColumn("branch", row_number().over(rank_window)).filter(
        col("branch") <= branches
    )
    turns = _expand_paths(top_paths, jump_tables).join(
        nodes.select("tree", "node", "role", "text"), ["tree", "node"]
    )
    return _format_paths(turns, loss_roles)


def _build_ancestor_jumps(nodes: DataFrame) -> list[DataFrame]:
    """Build one ancestor jump table per level.

    Table n holds each message's 2^n-th ancestor as ``up``, and the ``length`` and ``total`` score of the path below
    that ancestor. ``up`` is null once the path includes the root, and later tables omit the message.
    """
    jumps = nodes.selectExpr(
        "tree", "node", "parent_id AS up", "1L AS length", "score AS total"
    )
    jump_tables = []
    while True:
        staged = stage(jumps, "reply-paths", climbing=count("up"))
        jump_tables.append(staged.frame)
        # Each iteration resolves at least the pending message closest to a root. If none resolved, only cycles remain.
        if not staged.measures["climbing"] or (
            len(jump_tables) > 1 and staged.measures["climbing"] == staged.rows
        ):
            return jump_tables
        pending_df = staged.frame.filter("up IS NOT NULL")
        ancestors = pending_df.unionByName(_get_completed_paths(jump_tables)).toDF(
            "tree", "up", "further", "more_length", "more_total"
        )
        jumps = pending_df.join(ancestors, ["tree", "up"], "left").selectExpr(
            "tree",
            "node",
            "further AS up",
            "length + coalesce(more_length, 0) AS length",
            "total + coalesce(more_total, 0) AS total",
        )


def _get_completed_paths(jump_tables: Sequence[DataFrame]) -> DataFrame:
    return union_all(jump_tables).filter("up IS NULL")


def _expand_paths(paths: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each path to one row per ``node`` with its ``height`` above the leaf, applying the longest jumps first."""
    path_nodes = paths.selectExpr("*", "leaf_id AS node", "0L AS height")
    for level in reversed(range(len(jump_tables) - 1)):
        jumps = jump_tables[level].filter("up IS NOT NULL").select("tree", "node", "up")
        stack_expr = (
            f"stack(2, node, height, up, height + {2**level}) AS (node, height)"
        )
        path_nodes = (
            path_nodes.join(jumps, ["tree", "node"], "left")
            .selectExpr(*paths.columns, stack_expr)
            .filter("height < length")
        )
    return path_nodes


def _format_paths(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    turns = turns.withColumn("text", template.escape_text(col("text")))
    turns = turns.withColumn(
        "turn",
        concat(
            template.format_turn_header(col("role")), "text", lit(template.TURN_END)
        ),
    )
    cumulative_window = (
        Window.partitionBy("tree", "branch")
        .orderBy(desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(length("turn")).over(cumulative_window) - len(template.TURN_END)
    )
    loss_span = when(
        col("role").isin(*loss_roles), expr("struct(end - length(text) AS start, end)")
    )
    conversations = turns.groupBy("tree", "branch", "leaf_id", "score").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(struct("end", "turn")))["turn"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
    return conversations.select("tree.conv_id", *conversations.columns[1:])
