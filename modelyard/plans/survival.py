"""Jobs that train, evaluate, explain and apply the survival decision tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from modelyard.functions.arrays import all_finite
from modelyard.models.tree import TreeModel, feature_importances, fit_tree, tree_nodes
from modelyard.operators.columns import filter_rows
from modelyard.operators.metrics import accuracy, classification_report
from modelyard.operators.splits import TEST, TRAIN, filter_split, train_test_split
from modelyard.plans.deliveries import ingest_deliveries
from modelyard.plans.passengers import TEST_FRACTION
from modelyard.plans.preparation import (
    FEATURES,
    Preprocessor,
    build_feature_table,
    filter_labelled,
    filter_unlabelled,
)
from modelyard.sources.deliveries import LINE_KEY
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, materialize, release

# Class names for labels 0 and 1.
CLASS_NAMES = ["Not Survived", "Survived"]
MAX_DEPTH = 8
PASSENGER_KEY = ["passenger_id"]


@dataclass(frozen=True)
class SurvivalModel:
    """A fitted preprocessor and the tree trained on its output, which must be used together."""

    preparation: Preprocessor
    tree: TreeModel

    @classmethod
    def learn(cls, passengers: DataFrame) -> SurvivalModel:
        """Fit both the preprocessor and the tree on the labelled passengers."""
        preprocessor = Preprocessor.learn(filter_labelled(passengers))
        examples, _ = _split_valid_invalid(
            preprocessor.apply(filter_labelled(passengers))
        )
        train_df = materialize(examples.select(*FEATURES, "survived"), "examples")
        return cls(preprocessor, _fit_model(train_df))

    def score(self, passengers: DataFrame) -> DataFrame:
        """Add ``predicted_class`` and ``scored``, which is false if a feature is still missing."""
        predictions = self.tree.predict(self.preparation.apply(passengers))
        class_name = get(lit(CLASS_NAMES), col("prediction").cast("int"))
        return predictions.withColumns(
            {"scored": isnotnull("prediction"), "predicted_class": class_name}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The tree is written last, so its presence marks a complete save."""
        self.preparation.save(spark, path)
        self.tree.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SurvivalModel:
        return cls(Preprocessor.load(spark, path), TreeModel.load(path))


def survival_tree_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and explain a survival tree from the delivered CSV files.

    Holds out 20% of the valid lines. Writes ``quarantine``, ``set_aside`` (lines missing a label
    or a feature), ``predictions``, ``class_report`` for the test set, ``tree_nodes`` and
    ``feature_importances``. Returns each line's split and prediction, with the test accuracy.
    """
    out = JobOutputs(spark, out_dir, "survival-tree-job")
    lines = ingest_deliveries(
        read_table(spark, data_dir, "passenger_files"), out.path("quarantine")
    )
    features = materialize(
        build_feature_table(lines, [*LINE_KEY, "passenger_id"]), "features"
    )
    valid_df, invalid_df = _split_valid_invalid(features)
    split_df = train_test_split(valid_df, LINE_KEY, TEST_FRACTION)
    tree = _fit_model(filter_split(split_df, TRAIN))
    predictions = out.save("predictions", tree.predict(split_df).drop(*FEATURES))
    test_predictions = filter_split(predictions, TEST)
    out.save_all(
        set_aside=invalid_df,
        class_report=classification_report(test_predictions, "survived", "prediction"),
        tree_nodes=_build_node_table(spark, tree),
        feature_importances=feature_importances(spark, tree),
    )
    release(features)
    test_accuracy = test_predictions.agg(accuracy("survived", "prediction")).first()[0]
    return predictions.withColumn("test_accuracy", lit(test_accuracy).cast("double"))


def survival_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on the passengers table and return its nodes down to depth 4."""
    return _build_node_table(spark, _fit_model(_materialize_examples(spark, data_dir)))


def survival_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by their share of the survival tree's total information gain."""
    return feature_importances(
        spark, _fit_model(_materialize_examples(spark, data_dir))
    )


def survival_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trees of depth 1 to 8 on one holdout split to find where overfitting begins.

    A shallower greedy tree is a truncation of the deepest, so one fit and pass cover all depths.
    """
    split_df = train_test_split(
        _materialize_examples(spark, data_dir), PASSENGER_KEY, TEST_FRACTION
    )
    tree = _fit_model(filter_split(split_df, TRAIN))
    is_correct = tree.prediction_at(col("max_depth"), col("leaf")) == col("survived")
    size_aggs, accuracy_aggs = [], []
    for split_name in (TRAIN, TEST):
        row_count = when(col("split") == split_name, col("count")).otherwise(0)
        correct_count = when(is_correct, row_count).otherwise(0)
        size_aggs.append(F.sum(row_count).alias(f"{split_name}_rows"))
        accuracy_aggs.append(
            try_divide(F.sum(correct_count), F.sum(row_count)).alias(
                f"{split_name}_accuracy"
            )
        )
    # The aggregation yields at most four rows per leaf, regardless of input size.
    leaf_counts = tree.locate(split_df).groupBy("leaf", "split", "survived").count()
    return (
        leaf_counts.agg(collect_list(struct("*")).alias("counts"))
        .withColumn("max_depth", explode(sequence(lit(1), lit(MAX_DEPTH))))
        .select("max_depth", inline_outer("counts"))
        .groupBy("max_depth")
        .agg(*size_aggs, *accuracy_aggs)
    )


def score_unlabelled_passengers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict survival for the unlabelled passengers.

    Saves the preprocessor and tree to ``model``, scores with the reloaded copy and writes
    ``predictions``.
    """
    out = JobOutputs(spark, out_dir, "score-unlabelled-passengers")
    passengers = read_table(spark, data_dir, "passengers")
    SurvivalModel.learn(passengers).save(spark, out.path("model"))
    scored = SurvivalModel.load(spark, out.path("model")).score(
        filter_unlabelled(passengers)
    )
    return out.save(
        "predictions", scored.select("passenger_id", "scored", "predicted_class")
    )


def _split_valid_invalid(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    return filter_rows(
        features, col("survived").isin(0, 1) & all_finite(array(*FEATURES))
    )


def _materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_feature_table(
        read_table(spark, data_dir, "passengers"), PASSENGER_KEY
    )
    return materialize(_split_valid_invalid(features)[0], "examples")


def _fit_model(examples: DataFrame) -> TreeModel:
    return fit_tree(examples, FEATURES, "survived", MAX_DEPTH)


def _build_node_table(spark: SparkSession, tree: TreeModel) -> DataFrame:
    nodes = tree_nodes(spark, tree, CLASS_NAMES).withColumnRenamed(
        "class_counts", "survivors"
    )
    return nodes.withColumn("survivors", get("survivors", 1))
