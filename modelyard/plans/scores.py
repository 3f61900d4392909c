"""Jobs that evaluate deployed models from their prediction logs.

The logs contain duplicates: rows that share a ``score_id`` are identical. Each job therefore
projects the few values it needs first and then deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, size, struct

from modelyard.functions.arrays import all_finite, confidence_pct, top_class
from modelyard.functions.scalars import format_percent, is_finite
from modelyard.operators import metrics
from modelyard.operators.charts import predicted_vs_actual
from modelyard.operators.encoding import decode_labels
from modelyard.operators.ranking import with_group_row_number
from modelyard.sources.tables import read_table

MODEL_KEY = ["model_id"]


def top_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top class name and formatted confidence for each logged probability vector."""
    top_predictions = (
        read_table(spark, data_dir, "class_scores")
        .filter(all_finite("probabilities") & (size("probabilities") > 0))
        .select(
            "score_id",
            "model_id",
            "book",
            top_class("probabilities").alias("class_code"),
            confidence_pct("probabilities").alias("confidence_pct"),
        )
        .distinct()
    )
    codebook = read_table(spark, data_dir, "codebook")
    return (
        decode_labels(
            top_predictions, "class_code", codebook, "class_name", within=["book"]
        )
        .select("score_id", "model_id", "class_code", "class_name", "confidence_pct")
        .withColumn("confidence_text", format_percent("confidence_pct"))
    )


def classifier_loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and mean cross-entropy loss of every deployed classifier."""
    return metrics.evaluate_classifier(
        _read_class_predictions(spark, data_dir, "item_loss"), "true_class", MODEL_KEY
    )


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of every deployed classifier, including zero-count cells."""
    predictions = _read_class_predictions(spark, data_dir)
    return metrics.confusion_matrix(
        predictions, "true_class", "predicted_class", MODEL_KEY
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class of every classifier, with averages."""
    predictions = _read_class_predictions(spark, data_dir)
    return metrics.classification_report(
        predictions, "true_class", "predicted_class", MODEL_KEY
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers of each task by accuracy, and report each one's lowest-recall class."""
    is_correct = col("true_class") == col("predicted_class")
    recall = col("correct") / col("support")
    class_recall = struct(
        recall.alias("worst_recall"), col("true_class").alias("worst_class")
    )
    model_metrics = (
        _read_class_predictions(spark, data_dir, "book")
        .groupBy("book", "model_id", "true_class")
        .agg(count("*").alias("support"), count_if(is_correct).alias("correct"))
        .groupBy("book", "model_id")
        .agg(
            F.sum("support").alias("item_count"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            F.min(class_recall).alias("worst"),
        )
    )
    order_by = [desc("accuracy"), desc("item_count"), "model_id"]
    ranking_cols = ("book", "model_id", "item_count", "accuracy", "sort_no")
    ranked = with_group_row_number(model_metrics, ["book"], order_by, "sort_no").select(
        *ranking_cols, "worst.*"
    )
    codebook = read_table(spark, data_dir, "codebook")
    decoded = decode_labels(
        ranked, "worst_class", codebook, "worst_class_name", within=["book"]
    )
    return decoded.select(
        *ranking_cols, "worst_class", "worst_class_name", "worst_recall"
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error and R squared of every deployed regression model."""
    predictions = _read_regression_predictions(spark, data_dir).distinct()
    return metrics.evaluate_regressor(predictions, "actual", "predicted", MODEL_KEY)


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each regression model's predicted vs. actual values into a 50x50 grid."""
    predictions = _read_regression_predictions(spark, data_dir)
    return predicted_vs_actual(
        predictions, "score_id", "actual", "predicted", MODEL_KEY
    )


def _read_class_predictions(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    scores = read_table(spark, data_dir, "class_scores")
    predictions = metrics.with_prediction_and_loss(
        scores, "true_class", "probabilities"
    )
    columns = ("score_id", "model_id", "true_class", "predicted_class", *extra_cols)
    return predictions.select(*columns).distinct()


def _read_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "value_scores").drop("scored_at")
    return scores.filter(is_finite("actual") & is_finite("predicted"))
