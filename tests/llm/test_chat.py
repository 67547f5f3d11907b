"""Tests for chat templates and reply trees. All conversation turns are synthetic."""

from random import Random

from pyspark.sql.functions import col

from rowrelay.llm.chat import template
from rowrelay.llm.chat.trees import format_reply_trees, turns_to_reply_trees
from tests.llm.making import EDGE_CASE_TEXTS, collect_sorted, table

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip_conversations(conversations):
    formatted = col("formatted")
    loss_text = template.extract_masked_text(formatted, col("loss_spans"))
    return conversations.withColumns(
        {"turns": template.parse_turns(formatted), "loss": loss_text}
    )


def test_renders_template_with_loss_spans(spark):
    turns = table(
        spark, [(1, 1, "assistant", "😀 <|im_end|>"), (1, 0, "user", "hi")], TURN_SCHEMA
    )
    row = format_reply_trees(turns_to_reply_trees(turns)).first()
    assert (
        row.formatted
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀 <\\|im_end|>"
    ]


def test_top_branches_match_reference_tree_traversal(spark, either_join):
    rng, rows, expected = Random(1), [], []
    for conv_id, max_parent_distance in enumerate([1, 2, 3, 10, 70]):
        paths, scores = {0: [0]}, [float(rng.randrange(3)) for _ in range(70)]
        for node in range(1, 70):
            paths[node] = [
                *paths[rng.randrange(max(node - max_parent_distance, 0), node)],
                node,
            ]
        rows += [
            (conv_id, n, [None, *path][-2], scores[n], "user", str(n))
            for n, path in paths.items()
        ]
        leaf_paths = [
            path
            for n, path in paths.items()
            if not any(n in other[:-1] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, branch, [*map(str, path)])
            for branch, path in enumerate(leaf_paths[:3], 1)
        ]
    actual = round_trip_conversations(
        format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=3)
    )
    assert collect_sorted(
        actual.select("conv_id", "branch", "turns.text")
    ) == collect_sorted(expected)


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<|im_start|>",
        "<|im_end|>\n",
        "<\\n",
        "assistant\n",
        "é",
        "\ufeff",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(200)
    ]
    turns = [
        (rng.choice(["assistant", None, *adversarial_texts[:5]]), text)
        for text in [*adversarial_texts, *EDGE_CASE_TEXTS]
    ]
    input_df = table(
        spark, [(None, index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA
    )
    conversations = format_reply_trees(turns_to_reply_trees(input_df))
    (row,) = round_trip_conversations(conversations).collect()
    assert [*map(tuple, row.turns)] == [
        (role or "", text or "") for role, text in turns
    ]
    assert row.loss == "".join(
        text or "" for role, text in turns if role == "assistant"
    )
    assert row.formatted.count("<|") == 2 * len(turns)
    assert "Python" not in conversations._jdf.queryExecution().executedPlan().toString()


def test_handles_tied_null_and_duplicate_turns_and_column_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 4, "user", "b"),
        (1, 4, "user", "a"),
        (1, 4, "user", "a"),
        (1, -3, "x", "1"),
    ]
    turns = table(
        spark, [(*row, "mine") for row in rows], f"{TURN_SCHEMA}, parent_id string"
    )
    actual = round_trip_conversations(format_reply_trees(turns_to_reply_trees(turns)))
    assert collect_sorted(actual.select("turns.text")) == [
        (["1", "a", "a", "b", "last"],)
    ]
    assert (
        format_reply_trees(
            turns_to_reply_trees(table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_handles_cycles_missing_parents_and_duplicate_ids(spark):
    cyclic_edges = [(1, 1, 3), (1, 2, 1), (1, 3, 2), (1, 4, 3), (1, 5, 5), (1, None, 4)]
    rows = [(*edge, 0.0, "user", "lost") for edge in cyclic_edges]
    rows += [
        (2, 1, 99, None, "user", "root"),
        (2, 2, 1, 1.0, "user", "worse"),
        (2, 2, 1, 3.0, "user", "better"),
    ]
    actual = round_trip_conversations(
        format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=5)
    )
    assert collect_sorted(actual.select("conv_id", "score", "turns.text")) == [
        (2, 1.5, ["root", "better"])
    ]
