"""Test the skew-resistant operators against reference implementations that process each group in a single task."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from rowrelay.operators import ordered, sieve, skew
from rowrelay.operators.accounts import find_linked_accounts
from rowrelay.operators.chains import find_connected_components, resolve_roots
from rowrelay.operators.changes import get_latest_changes
from rowrelay.operators.quantiles import compute_exact_percentiles
from rowrelay.plans.tables import Tables
from rowrelay.taxi import USERS
from tests import plain
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.making import frame, stored_rows

BLOCK_SIZE = 2**ordered.BLOCK_BITS


def log_order_window():
    return Window.partitionBy("id").orderBy("msg_partition", "msg_offset")


@pytest.fixture(scope="module")
def log(spark):
    """Build a log with skewed group sizes and offset blocks containing one, two or many rows."""
    rng = Random(3)
    offsets = {
        rng.randrange(40) * BLOCK_SIZE + rng.randrange(-4, 4) for _ in range(150)
    } | {*range(30), 2**50}
    rows = [
        (
            rng.choice((1, 1, 1, 2, offset % 97)),
            partition,
            offset,
            rng.choice((None, *range(-5, 9))),
        )
        for partition in (0, 3)
        for offset in offsets
    ]
    return frame(
        spark,
        rows,
        {
            "id": "bigint",
            "msg_partition": "int",
            "msg_offset": "bigint",
            "value": "bigint",
        },
    )


def test_with_previous_matches_lag(log):
    expected_df = log.withColumn(
        "previous", lag(struct("value")).over(log_order_window())
    )
    result_df = ordered.with_previous(log, ordered.log_order("id"), "value")
    assert_same_rows(
        *(
            df.withColumn("previous", to_json("previous"))
            for df in (result_df, expected_df)
        )
    )


@pytest.mark.parametrize(
    ("add_totals", "rows"),
    [
        (ordered.with_preceding, (Window.unboundedPreceding, -1)),
        (ordered.with_following, (1, Window.unboundedFollowing)),
    ],
)
def test_running_totals_match_window_aggregates(log, add_totals, rows):
    agg_functions = ("sum", "min", "max")
    expected_df = log.withColumns(
        {
            fn: expr(f"{fn}(value)").over(log_order_window().rowsBetween(*rows))
            for fn in agg_functions
        }
    )
    assert_same_rows(
        add_totals(
            log, ordered.log_order("id"), **{fn: (fn, "value") for fn in agg_functions}
        ),
        expected_df,
    )


def test_ranks_are_consecutive_across_block_boundaries_and_extreme_values(spark):
    numbers = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(
                boundary + delta
                for boundary in (0, BLOCK_SIZE, 2**38)
                for delta in (-2, -1, 0, 7)
            ),
        }
    )
    df = frame(spark, zip(reversed(numbers)), {"number": "bigint"})
    assert to_sorted_tuples(
        ordered.with_rank(df, ordered.number_order("number"), "rank"), "rank", "number"
    ) == [*enumerate(numbers)]


def test_latest_changes_match_row_number_deduplication(log):
    latest_first_window = Window.partitionBy("id").orderBy(
        desc("msg_partition"), desc("msg_offset")
    )
    expected_df = log.withColumn(
        "place", row_number().over(latest_first_window)
    ).filter("place = 1")
    assert_same_rows(
        get_latest_changes(log, "msg_offset", "value"),
        expected_df.select("id", "msg_offset", "value"),
    )


def test_group_totals_match_window_sum(log, either_join):
    expected_df = log.withColumn("total", F.sum("value").over(Window.partitionBy("id")))
    assert_same_rows(
        skew.with_group_totals(log, ["id"], "msg_offset", total=("sum", "value")),
        expected_df,
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "64", "-1"], ids=["fits", "too-large", "off"]
)
def test_lookup_matches_left_join(spark, log, set_conf, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = frame(
        spark,
        [(1, "hot"), (2, None), (500, "unused")],
        {"id": "bigint", "label": "string"},
    )
    assert_same_rows(
        skew.join_small_lookup(log, lookup_df, ["id"], "msg_offset"),
        log.join(lookup_df, "id", "left"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordered.with_previous(df, ordered.log_order("id"), "msg_offset"),
        lambda df: ordered.with_preceding(
            df, ordered.log_order("id"), total=("sum", "1L")
        ),
        lambda df: skew.with_group_totals(
            df, ["id"], "msg_offset", total=("sum", "1L")
        ),
        lambda df: skew.join_lookup(
            df, df.groupBy("id").count(), ["id"], "msg_offset", broadcast=False
        ),
    ],
    ids=["previous", "preceding", "group-totals", "lookup"],
)
def test_hot_key_is_distributed_across_partitions(spark, set_conf, operator):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    row_count = 40 * BLOCK_SIZE
    result_df = operator(
        spark.range(row_count).selectExpr(
            f"id div {row_count} AS id", "0 AS msg_partition", "id AS msg_offset"
        )
    )
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*result_df.columns)))
        .collect()
    )
    assert sum(stats[1] for stats in partition_stats) == row_count
    assert max(stats[1] for stats in partition_stats) < row_count / 3


@pytest.mark.parametrize(
    ("threshold", "most"),
    [("10m", 5), ("48", 80), ("-1", 2000)],
    ids=["wide", "tiny", "off"],
)
def test_prefilter_preserves_all_rows_and_has_no_false_negatives(
    spark, set_conf, threshold, most
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = [-(2**63), *range(-999, 999), 2**63 - 1]
    filter_keys = [-(2**63), -64, -1, 63, 63, 2**63 - 1]
    input_dfs = (
        frame(spark, zip(ids), {"id": "bigint"}) for ids in (keys, filter_keys)
    )
    candidates, unmatched = (
        [key for [key] in to_sorted_tuples(df)]
        for df in sieve.prefilter_by_keys(*input_dfs, "id")
    )
    assert sorted(candidates + unmatched) == keys
    assert set(filter_keys) <= set(candidates) and len(candidates) <= most


def test_exact_percentiles(spark):
    rng = Random(4)
    groups = {
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(201)],
        "tied": [5] * 19 + [BLOCK_SIZE, None],
        "single": [-1],
        "nulls": [None, None],
    }
    df = frame(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        {"g": "string", "v": "bigint"},
    )
    expected = []
    for name, values in sorted(groups.items()):
        non_null = sorted(value for value in values if value is not None)
        percentiles = [
            non_null[math.ceil(len(non_null) * percent / 100) - 1] if non_null else None
            for percent in (50, 95, 100)
        ]
        expected.append(
            (name, len(non_null), len(values) - len(non_null), *percentiles)
        )
    assert (
        to_sorted_tuples(
            compute_exact_percentiles(df, ["g"], "v", median=50, high=95, last=100)
        )
        == expected
    )


def test_long_chain_resolves_to_root(spark, either_join):
    edges_df = spark.range(40).selectExpr(
        "id AS node", "nullif(id + 1, 40) AS parent", "1L AS value"
    )
    assert to_sorted_tuples(resolve_roots(edges_df, "value + further").frame) == [
        (node, 39, 40 - node) for node in range(40)
    ]


def test_connected_components(spark, either_join):
    rng = Random(6)
    path = rng.sample(range(-100, 100), 60)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 930)),
        (2000, 2001),
        (2001, 2000),
    ]
    result_df = find_connected_components(
        frame(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert to_sorted_tuples(result_df) == sorted(plain.least_connected(edges).items())


@pytest.mark.parametrize("which", ["odd_folder", "sample_folder"])
def test_linked_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    users = stored_rows(folder, "source_users")
    after_images = [
        c["after"]
        for c in plain.get_valid_changes(stored_rows(folder, "change_messages"), USERS)
        if c["op"] != "d"
    ]
    first_id_by_email = {}
    edges = {(user["id"], user["id"]) for user in users}
    for user in users + after_images:
        if email := (user["email"] or "").strip(" ").encode().lower():
            edges.add((user["id"], first_id_by_email.setdefault(email, user["id"])))
    components = plain.least_connected(edges)
    expected = [
        (
            user["id"],
            components[user["id"]],
            [*components.values()].count(components[user["id"]]),
        )
        for user in users
    ]
    tables = Tables(spark, folder)
    assert to_sorted_tuples(
        find_linked_accounts(tables.source(USERS), tables.changes(USERS))
    ) == sorted(expected)
