"""Test that task attempts failing midway, as on executor loss, contribute neither rows nor counts."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowrelay.jobs.landing import LandingFolder
from rowrelay.jobs.replica import Replica
from rowrelay.operators.batches import BatchCounts
from rowrelay.support.scratch import stage
from rowrelay.taxi import FILE_COLUMNS, USERS
from tests.comparing import to_sorted_tuples
from tests.making import make_change, frame, make_message, ride


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.coalesce(2).mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_staged_rows_are_written_and_counted_once(spark):
    staged = stage(fail_first_task_attempts(spark.range(100)), "numbers")
    assert (staged.rows, to_sorted_tuples(staged.frame)) == (100, [*zip(range(100))])


def test_batch_is_applied_and_counted_once(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), USERS)
    messages = [
        make_change(offset, "u", offset % 5, name=str(offset)) for offset in range(20)
    ] + [make_message(20, None)]
    assert replica.apply(
        fail_first_task_attempts(frame(spark, messages))
    ) == BatchCounts(21, 20, 0, 1)
    assert to_sorted_tuples(replica.read(), "id", "name") == [
        (key, str(15 + key)) for key in range(5)
    ]


def test_month_is_written_to_landing_folder_once(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path))
    [month_result] = landing.land(
        fail_first_task_attempts(frame(spark, map(ride, range(30)), FILE_COLUMNS)),
        "yellow",
        ["2024-02"],
    )
    assert (month_result.landed_rows, landing.read().count()) == (30, 30)
