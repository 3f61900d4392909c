"""Jobs that resize, warp, augment, label and score images stored as raw pixels.

Rows whose dimensions do not match their byte length are dropped. Jobs that produce floating-point
pixels write them to the ``images`` table and return each image's mean and checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, isnotnull, lit

from modelyard.models.network import (
    Network,
    convolution_blocks,
    deal_for_scoring,
    load_network,
    network_features,
    predict_images,
)
from modelyard.models.training import FULL_RECIPE
from modelyard.operators import images
from modelyard.operators.encoding import build_class_index, one_hot_labels
from modelyard.operators.splits import assign_batches, repeat_per_epoch
from modelyard.sources.tables import read_codebook, read_table
from modelyard.tasks import repartition_if_few_splits
from modelyard.workspace import JobOutputs, materialize

PREDICTION_COLUMNS = ("image_id", "class_code", "predicted_class", "confidence_pct")
AUGMENTED_EPOCHS = 2


def resize_images_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize all images to the 100x100 network input using nearest-neighbour interpolation."""
    return images.resize_images(_read_unlabelled_images(spark, data_dir))


def resize_images_bilinear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resize all images to 100x100 using bilinear interpolation."""
    resized = images.resize_images(
        _read_unlabelled_images(spark, data_dir), method="bilinear"
    )
    return _save_and_summarise(
        resized, JobOutputs(spark, out_dir, "resize-images-bilinear")
    )


def rescale_pixels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescale the pixel values of all images to the range [0, 1]."""
    scaled = images.rescale_pixels(_read_unlabelled_images(spark, data_dir))
    return _save_and_summarise(scaled, JobOutputs(spark, out_dir, "rescale-pixels"))


def swap_colour_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the red and blue channels of all images to convert between RGB and BGR."""
    return images.swap_channels(_read_unlabelled_images(spark, data_dir))


def flip_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip all images horizontally."""
    return images.flip_images(_read_unlabelled_images(spark, data_dir))


def rotate_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rotate all images about their centre by the minimum and maximum augmentation angles."""
    variants = _expand_variants(
        _read_unlabelled_images(spark, data_dir), degrees=[-30, 30]
    )
    rotated = images.rotate_images(variants, col("degrees"))
    return _save_and_summarise(rotated, JobOutputs(spark, out_dir, "rotate-images"))


def shift_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shift all images by 20% of their size in both directions, padding with the edge pixels."""
    images_df = _read_unlabelled_images(spark, data_dir)
    variants = _expand_variants(images_df, shift_y_pct=[20, -20], shift_x_pct=[-20, 20])
    shifted = images.shift_images(
        variants, col("shift_y_pct") / 100, col("shift_x_pct") / 100
    )
    return _save_and_summarise(shifted, JobOutputs(spark, out_dir, "shift-images"))


def shear_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shear all images about their centre by the maximum augmentation angle."""
    degrees = images.Augmentation().shear_degrees
    sheared = images.shear_images(_read_unlabelled_images(spark, data_dir), degrees)
    return _save_and_summarise(sheared, JobOutputs(spark, out_dir, "shear-images"))


def zoom_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Zoom all images to the limits of the augmentation range, scaling each axis independently."""
    images_df = _read_unlabelled_images(spark, data_dir)
    variants = _expand_variants(images_df, zoom_y_pct=[70, 130], zoom_x_pct=[130, 70])
    zoomed = images.zoom_images(
        variants, col("zoom_y_pct") / 100, col("zoom_x_pct") / 100
    )
    return _save_and_summarise(zoomed, JobOutputs(spark, out_dir, "zoom-images"))


def augment_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a reproducible random warp and flip to every image for each of two epochs.

    Returns the sampled augmentation parameters and the checksum of each augmented image.
    """
    per_epoch = repeat_per_epoch(_read_images(spark, data_dir), AUGMENTED_EPOCHS)
    augmented = images.augment_images(per_epoch, "image_id")
    saved = JobOutputs(spark, out_dir, "augment-images").save("images", augmented)
    return saved.select("image_id", "epoch", *images.WARP_PARAMETERS, "weighted_sum")


def image_one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class code and one-hot label of each labelled image, even with invalid pixels."""
    labelled = read_table(spark, data_dir, "image_arrays").filter(
        isnotnull("class_name")
    )
    labels = labelled.select("image_id", "class_name")
    return one_hot_labels(labels, build_class_index(labels)).drop("class_name")


def image_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle the labelled images into batches of 32 for each of 20 epochs."""
    valid_images = images.filter_valid_images(
        read_table(spark, data_dir, "image_arrays")
    )
    # Materialize the ids: a sort scans its input twice, and validating an image reads its pixels.
    ids = materialize(
        valid_images.filter(isnotnull("class_name")).select("image_id"), "image-ids"
    )
    batches = assign_batches(repeat_per_epoch(ids, FULL_RECIPE.epochs), "image_id")
    return batches.select("epoch", "image_id", "batch_no", "slot_no")


def image_pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 432 features per image by resizing it and applying 8x8 max pooling."""
    pooled = images.extract_image_features(_read_images(spark, data_dir))
    return pooled.select("image_id", "class_name", "features")


def network_image_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract features from all images using the convolution blocks of the saved network.

    Writes each image's 12,800-element vector to ``features`` and returns its norm and checksum.
    Fails before reading any image if the weights are missing, non-finite or have the wrong shape.
    """
    weights = read_table(spark, data_dir, "network_weights")
    backbone = Network.from_table(convolution_blocks(), weights)
    features = network_features(_read_images(spark, data_dir), backbone).drop(
        "height", "width"
    )
    saved = JobOutputs(spark, out_dir, "network-image-features").save(
        "features", features
    )
    return saved.select("image_id", "feature_norm", "weighted_sum")


def network_image_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all images with the saved network, returning the predicted class and confidence.

    Fails before reading any image if the weights are missing, non-finite or have the wrong shape.
    """
    network = load_network(read_table(spark, data_dir, "network_weights"))
    class_names = read_codebook(spark, data_dir, "produce")
    valid_images = images.filter_valid_images(
        read_table(spark, data_dir, "image_arrays")
    ).drop("class_name")
    predictions = predict_images(
        deal_for_scoring(valid_images, "image_id"), network, class_names
    )
    return predictions.select(*PREDICTION_COLUMNS)


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(
        images.filter_valid_images(read_table(spark, data_dir, "image_arrays")),
        ["image_id"],
    )


def _read_unlabelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_images(spark, data_dir).drop("class_name")


def _expand_variants(images_df: DataFrame, **settings: list[int]) -> DataFrame:
    """Zip the ``settings`` lists and explode each image into one row per tuple of values."""
    zipped_settings = arrays_zip(*map(lit, settings.values()))
    return images_df.select("*", inline(zipped_settings).alias(*settings))


def _save_and_summarise(tensors: DataFrame, out: JobOutputs) -> DataFrame:
    return out.save("images", tensors).drop("tensor", "pixel_min", "pixel_max")
