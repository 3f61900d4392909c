"""Model evaluation metrics as DataFrames. Use ``by`` to evaluate multiple models, one per group.

Every metric starts with an aggregation, so rows are partially aggregated across many tasks before
the shuffle, even when the data is skewed towards one model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from modelyard.functions.arrays import all_finite, top_class
from modelyard.functions.scalars import ratio_or_zero
from modelyard.operators.columns import drop_missing
from modelyard.operators.joins import with_group_stats
from modelyard.workspace import materialize

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7

# Approximate number of classes per side of each square tile of a confusion matrix.
CLASSES_PER_TILE = 256

CLASS_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def mean_squared_error(label: str, prediction: str) -> Column:
    error = col(label) - col(prediction)
    return avg(error * error)


def r2_score(label: str, prediction: str) -> Column:
    """Compute R2: null for a single row; for a constant label, 1 if the fit is perfect, else 0."""
    mse = mean_squared_error(label, prediction)
    return (
        when(F.count(label) < 2, None)
        .when(F.min(label) == F.max(label), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(label)))
    )


def accuracy(label: str, prediction: str) -> Column:
    return avg((col(label) == col(prediction)).cast("double"))


def evaluate_regressor(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``item_count``, ``mse`` and ``r2`` per group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("item_count"),
        mean_squared_error(label, prediction).alias("mse"),
        r2_score(label, prediction).alias("r2"),
    )


def with_prediction_and_loss(
    df: DataFrame, label: str, probabilities: str
) -> DataFrame:
    """Replace each probability vector with its ``predicted_class`` and cross-entropy ``item_loss``.

    Rows are dropped unless all probabilities are finite and the label is a valid index into them.
    """
    is_valid = all_finite(probabilities) & col(label).between(
        0, size(probabilities) - 1
    )
    label_prob = get(probabilities, col(label).cast("int"))
    epsilon = lit(PROBABILITY_EPSILON)
    output_cols = {
        "predicted_class": top_class(probabilities).cast("bigint"),
        "item_loss": -log(least(greatest(label_prob, epsilon), 1 - epsilon)),
    }
    return df.filter(is_valid).withColumns(output_cols).drop(probabilities)


def evaluate_classifier(
    predictions: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``item_count``, ``accuracy`` and mean ``loss`` from ``with_prediction_and_loss`` rows."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("item_count"),
        accuracy(label, "predicted_class").alias("accuracy"),
        avg("item_loss").alias("loss"),
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    classes: Sequence = (),
) -> DataFrame:
    """Return ``(true_class, predicted_class, item_count)`` for every cell, including zero counts.

    The matrix covers all true and predicted classes, plus any listed in ``classes``. The grid is
    generated in tiles and then joined with the counts, so no task holds an entire large matrix.
    """
    class_cols = {"true_class": col(label), "predicted_class": col(prediction)}
    # Wrap the grouping keys in a struct to make the join null-safe.
    matrix_key = struct(lit(0).alias("_all"), *by).alias("_matrix")
    counts = (
        drop_missing(df, [label, prediction])
        .withColumns(class_cols)
        .groupBy(matrix_key, *class_cols)
        .count()
    )
    counts = materialize(counts, "confusion-counts")
    known_classes = lit(list(classes)).cast(f"array<{dict(df.dtypes)[label]}>")
    all_classes = counts.select(
        "_matrix", explode(concat(array(*class_cols), known_classes)).alias("code")
    )
    return (
        _build_class_pairs(all_classes.distinct())
        .join(counts, ["_matrix", *class_cols], "left")
        .select(
            *(col("_matrix")[name].alias(name) for name in by),
            *class_cols,
            coalesce("count", lit(0)).alias("item_count"),
        )
    )


def _build_class_pairs(classes: DataFrame) -> DataFrame:
    """Build all ordered class pairs per matrix, hashing each class to one tile row and column."""
    with_bands = with_group_stats(
        classes, ["_matrix"], bands=ceil(F.count("*") / CLASSES_PER_TILE)
    )
    band = pmod(xxhash64("code"), col("bands"))
    other_band = col("other")
    replicated = (
        with_bands.withColumn("other", explode(sequence(lit(0), col("bands") - 1)))
        .withColumn("is_true", explode(lit([True, False])))
        .withColumn(
            "tile",
            when(col("is_true"), array(band, other_band)).otherwise(
                array(other_band, band)
            ),
        )
    )
    # Fix the partition count, since AQE would coalesce partitions based on their pre-explode size.
    num_partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        replicated.repartition(num_partitions, "_matrix", "tile")
        .groupBy("_matrix", "tile")
        .agg(
            collect_list(when(col("is_true"), col("code"))).alias("true_class"),
            collect_list(when(~col("is_true"), col("code"))).alias("predicted_class"),
        )
    )
    for class_col in ("true_class", "predicted_class"):
        tiles = tiles.withColumn(class_col, explode(class_col))
    return tiles.drop("tile")


def class_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the actual (``support``), ``predicted`` and ``correct`` rows per ``class_code``."""
    count = col("count")
    zero = lit(0).cast("bigint")
    correct_count = when(col(label) == col(prediction), count).otherwise(zero)
    count_cols = ("support", "predicted", "correct")

    def build_counts(class_col: str, *values: Column) -> Column:
        return struct(
            col(class_col).alias("class_code"), *map(_alias, values, count_cols)
        )

    count_structs = array(
        build_counts(label, count, zero, correct_count),
        build_counts(prediction, zero, count, zero),
    )
    return (
        df.groupBy(*by, label, prediction)
        .count()
        .select(*by, inline(count_structs))
        .filter(isnotnull("class_code"))
        .groupBy(*by, "class_code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def with_class_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to the output of ``class_counts``; a zero denominator gives 0."""
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero("correct", "predicted"),
            "recall_score": ratio_or_zero("correct", "support"),
            "f1_score": ratio_or_zero(
                2 * col("correct"), col("predicted") + col("support")
            ),
        }
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and ``support`` per ``report_line``.

    The report has one row per class, plus ``macro avg``, ``weighted avg`` and ``accuracy`` rows.
    Accuracy is reported in the F1 column.
    """
    scores = with_class_scores(class_counts(df, label, prediction, by))
    return add_summary_rows(scores, "class_code", by)


def add_summary_rows(
    scores: DataFrame, class_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add summary rows to the output of ``with_class_scores``, each a weighted mean over classes."""
    metric_cols = list(map(col, CLASS_METRIC_COLUMNS))
    null_score = lit(None).cast("double")
    unit_weight = lit(1).cast("bigint")
    support_weight = col("support")

    def build_entry(
        report_line: Column, weight: Column, values: Sequence[Column]
    ) -> Column:
        aliased_values = map(_alias, values, CLASS_METRIC_COLUMNS)
        return struct(
            report_line.alias("report_line"), weight.alias("weight"), *aliased_values
        )

    entries = array(
        build_entry(col(class_col).cast("string"), unit_weight, metric_cols),
        build_entry(lit("macro avg"), unit_weight, metric_cols),
        build_entry(lit("weighted avg"), support_weight, metric_cols),
        build_entry(
            lit("accuracy"),
            support_weight,
            [null_score, null_score, col("recall_score")],
        ),
    )
    weighted_means = [
        try_divide(F.sum(col(name) * col("weight")), F.sum("weight")).alias(name)
        for name in CLASS_METRIC_COLUMNS
    ]
    return (
        scores.select(*by, "support", inline(entries))
        .groupBy(*by, "report_line")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )


def _alias(value: Column, name: str) -> Column:
    return value.alias(name)
