"""Physical plan tests for column pruning, filter pushdown, shuffles and JVM-only execution."""

import re

import pytest

from modelyard.operators.splits import train_test_split
from modelyard.plans import (
    mortality,
    passengers,
    picture_folders,
    pictures,
    scores,
    training_runs,
)
from modelyard.sources.tables import read_table
from modelyard.tasks import repartition_if_few_splits


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        passengers.passengers_by_fare,
        passengers.passenger_value_counts,
        passengers.ticket_label_codes,
        mortality.missing_sex_groups,
        pictures.image_epoch_batches,
        scores.confusion_cells,
        scores.class_report,
        scores.model_leaderboard,
        scores.predicted_vs_actual_grid,
        training_runs.early_stopping_epochs,
        training_runs.plateau_learning_rates,
    ],
)
def test_plan_has_no_window_cross_join_single_partition_or_python_udf(
    spark, tiny_dir, plan_of, job
):
    forbidden_operators = (
        r"Window|Cartesian|NestedLoop|SinglePartition|EvalPython|InArrow"
    )
    assert not re.findall(forbidden_operators, plan_of(job(spark, tiny_dir)))


def test_death_rate_prunes_columns_and_shuffles_partial_counts_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(mortality.death_rate_by_ticket(spark, tiny_dir))
    assert "ReadSchema: struct<survived:bigint,ticket:string>" in plan
    assert "PushedFilters: [IsNotNull(ticket), IsNotNull(survived)]" in plan
    assert plan.count(") Exchange") == 1 and "partial_count" in plan


def test_csv_lines_are_tokenized_once(spark, tiny_dir, plan_of):
    plan = plan_of(mortality.missing_sex_groups(spark, tiny_dir))
    assert plan.count("regexp_extract_all(concat(,, line_text") == 1


def test_class_index_does_not_read_image_bytes(spark, tiny_dir, plan_of):
    assert "file_bytes" not in plan_of(
        picture_folders.image_class_index(spark, tiny_dir)
    )


def test_train_test_split_does_not_shuffle(spark, tiny_dir, plan_of):
    split_df = train_test_split(
        read_table(spark, tiny_dir, "passengers"), ["passenger_id"], 0.2
    )
    assert "Exchange" not in plan_of(split_df)


def test_scan_with_enough_splits_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_few_splits(df, ["id"]) is df
