"""Cross-check every plan that has a SQL equivalent against DuckDB. Other plans are tested with their operators."""

import pytest

from rowrelay.plans import catalogue, cross_checks
from tests.comparing import assert_same_rows, run_duckdb_query

# Round before comparing because the least-squares fit sums doubles in a nondeterministic order.
_ROUNDING_DIGITS = {"batch_duration_model": 3}
# These plans return rows even for empty input: the sizes of two tables before and after maintenance,
# the declared schema version of each dataset, and four loads per dataset, respectively.
_EMPTY_INPUT_ROW_COUNTS = {
    "maintain_replica_storage": 4,
    "replay_schema_history": 2,
    "seed_replicas_with_key_check": 8,
}


def assert_matches_sql(spark, name: str, folder: str) -> None:
    assert_same_rows(
        catalogue.get_plan(name)(spark, folder),
        run_duckdb_query(folder, cross_checks.load_query(name)),
        _ROUNDING_DIGITS.get(name),
    )


@pytest.mark.parametrize("name", cross_checks.names())
def test_plan_on_edge_case_tables(spark, odd_folder, name):
    assert_matches_sql(spark, name, odd_folder)


@pytest.mark.slow
@pytest.mark.parametrize("name", cross_checks.names())
def test_plan_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(spark, name, sample_folder)


@pytest.mark.slow
@pytest.mark.parametrize("name", catalogue.get_all_plans())
def test_plan_on_empty_tables(spark, empty_folder, name):
    if name in cross_checks.names():
        assert_matches_sql(spark, name, empty_folder)
    else:
        assert catalogue.get_plan(name)(
            spark, empty_folder
        ).count() == _EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_plan_has_a_docstring():
    assert [
        name for name, plan in catalogue.get_all_plans().items() if not plan.__doc__
    ] == []


def test_rejects_unknown_plan():
    with pytest.raises(ValueError, match="unknown plan 'nothing'"):
        catalogue.get_plan("nothing")
