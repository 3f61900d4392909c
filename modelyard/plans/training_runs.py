"""Analysis of epoch logs from past training runs, deduplicated to the latest record per epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import charts
from modelyard.operators.history import (
    early_stopping,
    latest_epochs,
    plateau_schedule,
    run_outcomes,
)
from modelyard.operators.ranking import with_row_number
from modelyard.sources.tables import read_table


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss and accuracy curves for each run."""
    return charts.learning_curves(_read_history(spark, data_dir))


def early_stopping_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's early stopping epoch and best epoch, using a patience of five."""
    return early_stopping(_read_history(spark, data_dir))


def plateau_learning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning rate after every epoch under a reduce-on-plateau schedule.

    The rate starts at 0.001 and is multiplied by 0.2, down to a minimum of 0.000001, whenever three
    consecutive epochs fail to improve the validation loss by more than 0.0001.
    """
    return plateau_schedule(_read_history(spark, data_dir))


def training_run_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by best validation loss under early stopping, and report the epochs saved."""
    outcomes_df = run_outcomes(_read_history(spark, data_dir))
    return with_row_number(outcomes_df, ["best_val_loss", "run_id"], "sort_no")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_epochs(read_table(spark, data_dir, "epoch_logs"))
