"""Imputation, classification and charts for the cell measurements of tissue samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, isnull, lit, size

from modelyard.filesystem import Folder
from modelyard.functions.arrays import feature_at, is_complete
from modelyard.models.logistic import LogisticModel, fit_logistic
from modelyard.operators.charts import scatter_by_group
from modelyard.operators.columns import filter_rows
from modelyard.operators.encoding import decode_labels
from modelyard.operators.imputation import fill_arrays
from modelyard.operators.medians import array_medians
from modelyard.operators.metrics import classification_report, confusion_matrix
from modelyard.operators.splits import TEST, TRAIN, filter_split, train_test_split
from modelyard.session import run_concurrently, create_local_df
from modelyard.sources.tables import read_codebook, read_table
from modelyard.workspace import JobOutputs

# Class names for diagnosis labels 0 and 1.
CLASS_NAMES = ["malignant", "benign"]
NUM_FEATURES = 30
TEST_FRACTION = 0.25
MEDIANS_FILE = "medians.json"


def tumour_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each of the 30 features, ignoring non-finite values."""
    medians = array_medians(
        read_table(spark, data_dir, "tumours"), "features", NUM_FEATURES
    )
    rows = [(index, *median) for index, median in enumerate(medians)]
    medians_df = create_local_df(
        spark, rows, "feature_no int, value_count bigint, median_value double"
    )
    feature_names = read_codebook(spark, data_dir, "tumour_features")
    decoded_df = decode_labels(medians_df, "feature_no", feature_names, "feature_name")
    return decoded_df.select(
        "feature_no", "feature_name", "value_count", "median_value"
    )


def tumour_median_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing measurements with the feature median and return one row per imputed value.

    Writes all samples, each with exactly 30 features, as ``samples``.
    """
    outputs = JobOutputs(spark, out_dir, "tumour-median-imputation")
    tumours_df = read_table(spark, data_dir, "tumours")
    imputed_df = outputs.save(
        "samples", fill_arrays(tumours_df, "features", _compute_medians(tumours_df))
    )
    return imputed_df.withColumn("feature_no", explode("filled_positions")).select(
        "sample_id",
        "feature_no",
        feature_at("features", col("feature_no")).alias("fill_value"),
    )


def tumour_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the first two features into a 50 by 50 scatter plot grid, grouped by diagnosis."""
    return scatter_by_group(
        read_table(spark, data_dir, "tumours"), "features", "diagnosis"
    )


def tumour_diagnosis_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a logistic regression tumour classifier on a 75/25 train/test split.

    Writes ``model``, ``set_aside`` (incomplete or undiagnosed samples), ``predictions``, ``scatter``
    (chart data), and the test set metrics ``confusion_matrix`` and ``class_report``.
    """
    outputs = JobOutputs(spark, out_dir, "tumour-diagnosis-job")
    diagnosed_df, excluded_df = _split_by_diagnosed(spark, data_dir)
    split_df = train_test_split(diagnosed_df, ["sample_id"], TEST_FRACTION)
    model = _fit_model(filter_split(split_df, TRAIN))
    model.save(outputs.path("model"))
    predictions_df = outputs.save(
        "predictions", model.predict(split_df).drop("features")
    )
    test_df = filter_split(predictions_df, TEST)
    outputs.save_all(
        set_aside=excluded_df,
        scatter=scatter_by_group(diagnosed_df, "features", "diagnosis"),
        confusion_matrix=confusion_matrix(
            test_df, "diagnosis", "prediction", classes=(0, 1)
        ),
        class_report=classification_report(test_df, "diagnosis", "prediction"),
    )
    return predictions_df


def tumour_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised logistic regression on all diagnosed samples and return named coefficients.

    ``objective`` is the final regularised loss. The result is empty unless both classes are present.
    """
    model = _fit_model(_split_by_diagnosed(spark, data_dir)[0])
    coefficients_df = model.terms(read_codebook(spark, data_dir, "tumour_features"))
    return coefficients_df.withColumn("objective", lit(model.objective))


def score_undiagnosed_tumours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score undiagnosed samples, imputing missing values with the training set medians.

    Saves medians and weights as ``model``, scores with the saved model and writes ``scores``.
    The result is empty unless both classes are present in the training set.
    """
    outputs = JobOutputs(spark, out_dir, "score-undiagnosed-tumours")
    diagnosed_df, excluded_df = _split_by_diagnosed(spark, data_dir)
    model, medians = run_concurrently(
        spark,
        partial(_fit_model, diagnosed_df),
        partial(_compute_medians, diagnosed_df),
    )
    Folder(outputs.path("model")).write_json(MEDIANS_FILE, medians)
    model.save(outputs.path("model"))
    return outputs.save(
        "scores",
        score_samples(excluded_df.filter(isnull("diagnosis")), outputs.path("model")),
    )


def score_samples(samples: DataFrame, model_dir: str) -> DataFrame:
    """Impute and score samples with the model saved by ``score_undiagnosed_tumours``."""
    model = LogisticModel.load(model_dir)
    imputed_df = fill_arrays(
        samples, "features", Folder(model_dir).read_json(MEDIANS_FILE)
    )
    return model.predict(imputed_df.filter(lit(model.is_fitted))).select(
        "sample_id",
        size("filled_positions").alias("filled_count"),
        "probability",
        get(lit(CLASS_NAMES), col("prediction").cast("int")).alias("predicted_class"),
    )


def _split_by_diagnosed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    is_valid = col("diagnosis").isin(0, 1) & is_complete("features", NUM_FEATURES)
    return filter_rows(read_table(spark, data_dir, "tumours"), is_valid)


def _fit_model(samples: DataFrame) -> LogisticModel:
    return fit_logistic(samples, "features", NUM_FEATURES, "diagnosis")


def _compute_medians(samples: DataFrame) -> list[float | None]:
    return [median.value for median in array_medians(samples, "features", NUM_FEATURES)]
