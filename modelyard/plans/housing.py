"""Linear regression jobs for district house values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, size

from modelyard.filesystem import Folder
from modelyard.functions.arrays import feature_at, is_complete
from modelyard.functions.scalars import is_finite
from modelyard.models.linear import LinearModel, fit_linear
from modelyard.operators.charts import predicted_vs_actual
from modelyard.operators.columns import filter_rows, load_dataset
from modelyard.operators.imputation import fill_arrays
from modelyard.operators.medians import approx_array_medians, array_medians
from modelyard.operators.metrics import evaluate_regressor, mean_squared_error
from modelyard.operators.splits import TEST, TRAIN, filter_split, train_test_split
from modelyard.session import run_concurrently
from modelyard.sources.tables import read_codebook, read_table
from modelyard.workspace import JobOutputs

FEATURE_NAMES = (
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "latitude",
    "longitude",
)
NUM_FEATURES = len(FEATURE_NAMES)
TEST_FRACTION = 0.2
MEDIANS_FILE = "medians.json"


def district_named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the feature arrays into one column per feature, using the indices in the codebook."""
    codebook = read_codebook(spark, data_dir, "district_features")
    feature_entries = codebook.filter(col("entry_name").isin(*FEATURE_NAMES))
    codes = dict(feature_entries.groupBy("entry_name").agg(F.min("code")).collect())
    feature_indices = {name: codes.get(name) for name in FEATURE_NAMES}
    districts = read_table(spark, data_dir, "districts")
    return load_dataset(
        districts, "district_id", "features", feature_indices, "house_value"
    )


def approx_district_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature medians for imputation in one pass, within 0.05% rank error."""
    return approx_array_medians(
        read_table(spark, data_dir, "districts"), "features", NUM_FEATURES
    )


def house_value_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict house values with a linear model trained on 80% of districts and tested on the rest.

    Writes ``model``, ``set_aside`` (incomplete districts), ``predictions``, and for the test rows
    ``test_errors`` and the chart data ``predicted_vs_actual``.
    """
    out = JobOutputs(spark, out_dir, "house-value-regression")
    complete, incomplete = _split_by_completeness(spark, data_dir)
    split_df = train_test_split(complete, ["district_id"], TEST_FRACTION)
    model = _fit_model(filter_split(split_df, TRAIN))
    model.save(out.path("model"))
    scored = (
        model.predict(split_df)
        .drop("features")
        .withColumnRenamed("prediction", "predicted")
    )
    predictions = out.save_all(predictions=scored, set_aside=incomplete)["predictions"]
    test_df = filter_split(predictions, TEST)
    reports = out.save_all(
        test_errors=evaluate_regressor(test_df, "house_value", "predicted"),
        predicted_vs_actual=predicted_vs_actual(
            test_df, "district_id", "house_value", "predicted"
        ),
    )
    test_metrics = reports["test_errors"].first()
    return predictions.withColumns(
        {
            f"test_{name}": lit(test_metrics[name]).cast("double")
            for name in ("mse", "r2")
        }
    )


def house_value_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on all complete districts and return its named coefficients."""
    model = _fit_model(_split_by_completeness(spark, data_dir)[0])
    terms = model.terms(read_codebook(spark, data_dir, "district_features"))
    return terms.withColumn("row_count", lit(model.row_count).cast("bigint"))


def house_value_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the linear model's prediction error per 1-degree latitude/longitude grid cell."""
    complete, _ = _split_by_completeness(spark, data_dir)
    grid_cols = [
        floor(feature_at("features", FEATURE_NAMES.index(axis))).alias(f"{axis}_cell")
        for axis in ("latitude", "longitude")
    ]
    predictions = _fit_model(complete).predict(complete)
    return predictions.groupBy(*grid_cols).agg(
        count("*").alias("district_count"),
        avg("house_value").alias("mean_actual"),
        avg("prediction").alias("mean_predicted"),
        mean_squared_error("house_value", "prediction").alias("mse"),
    )


def score_unvalued_districts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict house values for unlabelled districts, imputing missing features with training medians.

    Saves medians and weights as ``model``, scores with the saved model and writes ``estimates``.
    The result is empty if there are no complete districts to train on.
    """
    out = JobOutputs(spark, out_dir, "score-unvalued-districts")
    complete, incomplete = _split_by_completeness(spark, data_dir)
    compute_medians = partial(array_medians, complete, "features", NUM_FEATURES)
    model, medians = run_concurrently(
        spark, partial(_fit_model, complete), compute_medians
    )
    Folder(out.path("model")).write_json(
        MEDIANS_FILE, [median.value for median in medians]
    )
    model.save(out.path("model"))
    _, unlabelled = filter_rows(incomplete, is_finite("house_value"))
    return out.save("estimates", predict_house_values(unlabelled, out.path("model")))


def predict_house_values(districts: DataFrame, model_dir: str) -> DataFrame:
    """Impute and score districts using the model saved by ``score_unvalued_districts``."""
    model = LinearModel.load(model_dir)
    imputed = fill_arrays(
        districts, "features", Folder(model_dir).read_json(MEDIANS_FILE)
    )
    return model.predict(imputed.filter(lit(model.is_fitted))).select(
        "district_id",
        size("filled_positions").alias("filled_count"),
        col("prediction").alias("predicted"),
    )


def _split_by_completeness(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    is_valid = is_complete("features", NUM_FEATURES) & is_finite("house_value")
    return filter_rows(read_table(spark, data_dir, "districts"), is_valid)


def _fit_model(districts: DataFrame) -> LinearModel:
    return fit_linear(districts, "features", NUM_FEATURES, "house_value")
