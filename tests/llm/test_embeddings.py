import math

import numpy as np
import pytest

from rowrelay.llm.embeddings import embedding_components
from tests.llm.making import collect_sorted, find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "decay, threshold, tile_rows", [(1.0, 0.9, 5000), (0.8, 0.9, 100), (0.6, 0.99, 60)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, decay, threshold, tile_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(300, 24))[rng.zipf(1.3, 2400) % 300]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0, 0.6, (2400, 1))
    ) * decay ** np.arange(24)
    vectors[::50] = vectors[7]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = find_connected_components(
        [*range(len(unit_vectors))], np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    actual = embedding_components(
        table(spark, [*enumerate(vectors.tolist())], SCHEMA), threshold, tile_rows
    )
    assert collect_sorted(actual) == collect_sorted(
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_long_chain_forms_single_component(spark, either_join):
    arc_vectors = [
        [math.cos(step / 50), math.sin(step / 50)]
        for step in np.random.default_rng(2).permutation(200)
    ]
    actual = embedding_components(
        table(spark, [*enumerate(arc_vectors)], SCHEMA), math.cos(0.03), tile_rows=20
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert sorted(row.n_links for row in actual) == [1, 1] + [2] * 198


def test_compares_only_vectors_of_same_dimension(spark):
    vectors = [[1.0], [2.0], [-1.0], [1.0, 0.0], [1.0, 0.1], [1.0] * 200_000]
    actual = (
        embedding_components(table(spark, [*enumerate(vectors)], SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5]


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_rows = [
        (10, [1e-200, 0.0]),
        (11, [1e200, 1.0]),
        (11, [1e200, 1.0]),
        (None, [3.0, 0.1]),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows = [(*row, "mine") for row in [*enumerate(invalid_vectors), *valid_rows]]
    assert collect_sorted(
        embedding_components(table(spark, rows, f"{SCHEMA}, key string"))
    ) == collect_sorted(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 12]]
        + [
            (10, 3, 10, True),
            (11, 3, 10, False),
            (11, 3, 10, False),
            (None, 3, 10, False),
        ]
    )
    assert embedding_components(table(spark, [], SCHEMA)).collect() == []
