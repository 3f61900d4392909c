"""Convert and classify images as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.models.network import (
    Network,
    deal_for_scoring,
    load_network,
    predict_images,
)
from modelyard.operators.conversion import conversion_ledger, convert_new_files
from modelyard.operators.images import filter_valid_images
from modelyard.plans.pictures import PREDICTION_COLUMNS
from modelyard.sources.folder_trees import FILE_KEY
from modelyard.sources.tables import read_codebook, read_table
from modelyard.streaming.arrivals import backfill, for_each_batch
from modelyard.tasks import repartition_if_few_splits
from modelyard.workspace import JobOutputs

PREDICTIONS_SCHEMA = (
    "image_id bigint, class_code int, predicted_class string, confidence_pct double"
)


def convert_arrivals(files: DataFrame, out: JobOutputs) -> DataFrame:
    """Convert a stream of image files to PNGs under ``png`` and return the conversion ``ledger``."""
    ledger = conversion_ledger(out.spark, out.path("ledger"))

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        convert_new_files(
            repartition_if_few_splits(batch_df, FILE_KEY), out.path("png"), ledger
        )

    for_each_batch(files, convert_batch, out)
    return ledger.read().drop("modified_at")


def classify_arrivals(
    images: DataFrame, network: Network, names: DataFrame, out: JobOutputs
) -> DataFrame:
    """Classify each micro-batch into its own ``predictions`` partition, which a replay overwrites."""

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = predict_images(
            deal_for_scoring(filter_valid_images(batch_df), "image_id"), network, names
        )
        out.save(
            f"predictions/batch_no={batch_id}",
            predictions_df.select(*PREDICTION_COLUMNS),
        )

    for_each_batch(images, classify_batch, out)
    return out.read("predictions", PREDICTIONS_SCHEMA).select(*PREDICTION_COLUMNS)


def stream_image_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert images to PNG as they land in the class folders.

    If several files map to the same PNG, the name that sorts last wins, regardless of arrival order.
    """
    out = JobOutputs(spark, out_dir, "stream-image-conversion")
    job = partial(convert_arrivals, out=out)
    return backfill(job, data_dir, "image_files", FILE_KEY, out)


def stream_image_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the stored network's weights, then use it to classify images as they arrive."""
    out = JobOutputs(spark, out_dir, "stream-image-predictions")
    network = load_network(read_table(spark, data_dir, "network_weights"))
    class_names_df = read_codebook(spark, data_dir, "produce")
    job = partial(classify_arrivals, network=network, names=class_names_df, out=out)
    return backfill(job, data_dir, "image_arrays", ["image_id"], out)
