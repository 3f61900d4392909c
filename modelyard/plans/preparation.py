"""Preprocessing of passenger records into the seven features of the survival model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from modelyard.filesystem import Folder
from modelyard.functions.scalars import log1p
from modelyard.operators.columns import select_features
from modelyard.operators.encoding import apply_codes, code_table
from modelyard.operators.frequencies import column_mode
from modelyard.operators.imputation import (
    fill_categorical_columns,
    fill_numeric_columns,
)
from modelyard.operators.medians import column_median
from modelyard.session import run_concurrently
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs

FEATURES = ("pclass", "sex_code", "age", "sibsp", "parch", "log_fare", "embarked_code")
MEDIAN_IMPUTED_COLUMNS = ("age", "fare")
MODE_IMPUTED_COLUMNS = ("embarked",)
ENCODED_COLUMNS = ("sex", "embarked")

FILL_VALUES_FILE = "fills.json"
CODES_SCHEMA = "value string, frequency bigint, code bigint"


@dataclass(frozen=True)
class Preprocessor:
    """Imputation values and code tables, fitted on one passenger dataset and applicable to any."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    codes: dict[str, DataFrame]

    @classmethod
    def learn(cls, passengers: DataFrame) -> Preprocessor:
        medians, modes, *codes = run_concurrently(
            passengers.sparkSession,
            partial(column_median, passengers, MEDIAN_IMPUTED_COLUMNS),
            partial(column_mode, passengers, MODE_IMPUTED_COLUMNS),
            *(partial(code_table, passengers, name) for name in ENCODED_COLUMNS),
        )
        mode_values = {name: mode.value for name, mode in modes.items()}
        return cls(medians, mode_values, dict(zip(ENCODED_COLUMNS, codes, strict=True)))

    def apply(self, passengers: DataFrame) -> DataFrame:
        """Impute missing values and add ``log_fare`` and the label codes, independently per row."""
        preprocessed = fill_categorical_columns(
            fill_numeric_columns(passengers, self.medians), self.modes
        )
        for name, codes in self.codes.items():
            preprocessed = apply_codes(preprocessed, name, codes, f"{name}_code")
        return preprocessed.withColumn("log_fare", log1p("fare"))

    def save(self, spark: SparkSession, path: str) -> None:
        JobOutputs(spark, f"{path}/codes", "codes").save_all(**self.codes)
        Folder(path).write_json(
            FILL_VALUES_FILE, {"medians": self.medians, "modes": self.modes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        reader = spark.read.schema(CODES_SCHEMA)
        codes = {
            name: reader.parquet(f"{path}/codes/{name}") for name in ENCODED_COLUMNS
        }
        return cls(**Folder(path).read_json(FILL_VALUES_FILE), codes=codes)


def filter_labelled(passengers: DataFrame) -> DataFrame:
    return passengers.filter(col("survived").isin(0, 1))


def filter_unlabelled(passengers: DataFrame) -> DataFrame:
    return passengers.filter(isnull("survived"))


def build_feature_table(passengers: DataFrame, key_cols: list[str]) -> DataFrame:
    """Fit and apply a preprocessor on the same rows; return the key, ``survived`` and features."""
    preprocessed = Preprocessor.learn(passengers).apply(passengers)
    return select_features(preprocessed, key_cols, FEATURES, "survived")


def passenger_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the seven model features from the passengers table, and write them to ``features``.

    Age and fare are imputed with their exact median and the port with its mode. The fare is
    log-transformed, and sex and port are label-encoded in lexicographic order.
    """
    features = build_feature_table(
        read_table(spark, data_dir, "passengers"), ["passenger_id"]
    )
    return JobOutputs(spark, out_dir, "passenger-features").save("features", features)


def unlabelled_passenger_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features for unlabelled passengers with a preprocessor fitted only on labelled ones.

    Saves the imputation values and code tables to ``preparation`` and applies the reloaded copy.
    """
    path = JobOutputs(spark, out_dir, "unlabelled-passenger-features").path(
        "preparation"
    )
    passengers = read_table(spark, data_dir, "passengers")
    Preprocessor.learn(filter_labelled(passengers)).save(spark, path)
    preprocessed = Preprocessor.load(spark, path).apply(filter_unlabelled(passengers))
    return preprocessed.select("passenger_id", *FEATURES)
