"""Test that results and files are unchanged when each task's first attempt fails partway through."""

from modelyard.operators.ranking import with_row_number
from modelyard.operators.splits import train_test_split
from tests.support.comparison import rows
from tests.support.failures import inject_one_failure


def test_row_numbers_and_splits_are_deterministic_across_task_retries(spark):
    ids_df = spark.range(30_000, numPartitions=2)
    numbered_df = with_row_number(inject_one_failure(ids_df), ["id"], "place")
    assert rows(numbered_df) == [(i, i + 1) for i in range(30_000)]
    retried_df, baseline_df = (
        train_test_split(df, ["id"], 0.2) for df in (inject_one_failure(ids_df), ids_df)
    )
    assert rows(retried_df) == rows(baseline_df)
