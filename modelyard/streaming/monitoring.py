"""Monitor deployed classifiers and training runs from logs with late and duplicate records.

There is no watermark because late data is never dropped: any record may update a stored metric.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds

from modelyard.operators.history import early_stopping
from modelyard.operators.metrics import evaluate_classifier, with_prediction_and_loss
from modelyard.sources.keyed_table import KeyedTable
from modelyard.streaming.arrivals import backfill, for_each_batch, state_on_disk
from modelyard.workspace import JobOutputs

DAILY_SCHEMA = (
    "model_id bigint, score_day date, item_count bigint, accuracy double, loss double"
)
LOSSES_SCHEMA = "run_id bigint, epoch int, val_loss double, logged_at timestamp"
VERDICTS_SCHEMA = "run_id bigint, stop_epoch int, best_epoch int, best_val_loss double, batch_no bigint"
SECONDS_PER_DAY = 86_400


def track_daily_accuracy(scores: DataFrame, out: JobOutputs) -> DataFrame:
    """Maintain ``daily_figures`` per model and UTC day; each micro-batch upserts only affected days.

    The deduplication state holds every id seen and grows with the log, so it is kept in RocksDB.
    """
    key_cols = ["model_id", "score_day"]
    # A day's item count only increases, so it serves as the version column.
    metrics_table = KeyedTable(
        out.spark, out.path("daily_figures"), DAILY_SCHEMA, key_cols, ["item_count"]
    )
    utc_day = date_from_unix_date(floor(unix_seconds("scored_at") / SECONDS_PER_DAY))
    predictions_df = with_prediction_and_loss(
        scores, "true_class", "probabilities"
    ).drop("book")
    deduped_df = (
        predictions_df.withColumn("score_day", utc_day)
        .drop("scored_at")
        .dropDuplicates(["score_id"])
    )
    daily_df = evaluate_classifier(deduped_df, "true_class", key_cols)
    with state_on_disk(out.spark):
        for_each_batch(
            daily_df,
            lambda updates_df, _: metrics_table.merge(updates_df),
            out,
            "update",
        )
    return metrics_table.read()


def track_early_stopping(logs: DataFrame, out: JobOutputs) -> DataFrame:
    """Maintain early stopping decisions in ``verdicts``, recomputing only the runs in each micro-batch.

    Logged losses are stored in a table rather than in per-run state, so deduplicating a very large
    run to its latest records is distributed across tasks.
    """
    spark, run_key = out.spark, ["run_id"]
    losses_table = KeyedTable(
        spark, out.path("losses"), LOSSES_SCHEMA, [*run_key, "epoch"], ["logged_at"]
    )
    decisions_table = KeyedTable(
        spark, out.path("verdicts"), VERDICTS_SCHEMA, run_key, ["batch_no"]
    )

    def update_decisions(batch_df: DataFrame, batch_id: int) -> None:
        losses_table.merge(batch_df)
        history_df = losses_table.read().join(
            batch_df.select(*run_key).distinct(), run_key, "left_semi"
        )
        decisions_table.merge(
            early_stopping(history_df).withColumn("batch_no", lit(batch_id))
        )

    for_each_batch(logs, update_decisions, out)
    return decisions_table.read().drop("batch_no")


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each classifier's daily accuracy and loss, counting every scored item once."""
    out = JobOutputs(spark, out_dir, "stream-daily-accuracy")
    job = partial(track_daily_accuracy, out=out)
    return backfill(job, data_dir, "class_scores", ["score_id"], out)


def stream_early_stopping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream training logs and report each run's early stopping epoch and best epoch."""
    out = JobOutputs(spark, out_dir, "stream-early-stopping")
    job = partial(track_early_stopping, out=out)
    return backfill(job, data_dir, "epoch_logs", ["run_id", "epoch", "logged_at"], out)
