"""K-means clustering jobs for the tumour, flower and image datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    transform,
)

from modelyard.functions.arrays import is_complete
from modelyard.models.kmeans import assign_clusters, fit_kmeans, fit_kmeans_sweep
from modelyard.operators.charts import scatter_by_group
from modelyard.operators.columns import filter_rows
from modelyard.operators.images import MAX_PIXEL_VALUE
from modelyard.plans import tumours
from modelyard.plans.pictures import image_pooled_features
from modelyard.session import create_local_df
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, materialize

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWER_CLUSTERS = 3
TUMOUR_CLUSTERS = 2
SWEPT_CLUSTER_COUNTS = range(2, 7)


def tumour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the tumour samples into 2 clusters by their unscaled features.

    Writes ``model``, ``set_aside`` (incomplete rows), ``clusters`` and the chart data ``scatter``.
    """
    samples = read_table(spark, data_dir, "tumours").drop("diagnosis")
    out = JobOutputs(spark, out_dir, "tumour-clusters")
    return _cluster_and_report(
        samples, "sample_id", tumours.NUM_FEATURES, TUMOUR_CLUSTERS, out
    )


def flower_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the flowers into 3 clusters by their unscaled features.

    Writes ``model``, ``set_aside`` (incomplete rows), ``clusters`` and the chart data ``scatter``.
    """
    flowers = read_table(spark, data_dir, "flowers").drop("species")
    out = JobOutputs(spark, out_dir, "flower-clusters")
    return _cluster_and_report(
        flowers, "flower_id", len(FLOWER_FEATURES), FLOWER_CLUSTERS, out
    )


def flower_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the flowers for each k from 2 to 6, to help choose the number of clusters.

    Returns every centroid with its ``members`` count and ``squared_error``, computed in one pass.
    """
    flowers = _read_complete_flowers(spark, data_dir)
    models = fit_kmeans_sweep(flowers, "flower_id", "features", SWEPT_CLUSTER_COUNTS)
    assignments = [
        model.nearest(spark).withField("k", lit(k)) for k, model in models.items()
    ]
    cluster_stats = (
        flowers.groupBy("features")
        .count()
        .select("count", inline(array(*assignments)))
        .groupBy("k", "cluster_no")
        .agg(
            F.sum("count").alias("members"),
            F.sum(col("count") * col("squared_distance")).alias("squared_error"),
        )
    )
    centroids = [
        (k, cluster_no, *centroid)
        for k, model in models.items()
        if len(model.centres) == k
        for cluster_no, centroid in enumerate(model.centres)
    ]
    schema = ", ".join(
        ["k int", "cluster_no int", *(f"{name} double" for name in FLOWER_FEATURES)]
    )
    return create_local_df(spark, centroids, schema).join(
        cluster_stats, ["k", "cluster_no"]
    )


def flower_cluster_species_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flowers per cluster and non-null species, including zero counts."""
    flowers = _read_complete_flowers(spark, data_dir)
    clustered = assign_clusters(flowers, "flower_id", "features", FLOWER_CLUSTERS)
    cluster_counts = [count_if(col("cluster_no") == i) for i in range(FLOWER_CLUSTERS)]
    species_counts = (
        clustered.filter(isnotnull("species"))
        .groupBy("species")
        .agg(array(*cluster_counts).alias("cells"), count("*").alias("species_total"))
    )
    exploded_counts = posexplode("cells").alias("cluster_no", "flower_count")
    crosstab = materialize(
        species_counts.select("species", exploded_counts, "species_total"),
        "species-table",
    )
    non_empty_clusters = (
        crosstab.filter(col("flower_count") > 0).select("cluster_no").distinct()
    )
    return crosstab.join(non_empty_clusters, "cluster_no", "left_semi")


def image_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all images by their pooled pixel features, with k set to the number of classes."""
    pooled = materialize(image_pooled_features(spark, data_dir), "pooled-features")
    class_count = pooled.agg(count_distinct("class_name")).first()[0]
    scaled = pooled.withColumn(
        "features", transform("features", lambda pixel: pixel / MAX_PIXEL_VALUE)
    )
    return assign_clusters(scaled, "image_id", "features", max(class_count, 1)).drop(
        "features"
    )


def _read_complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    flowers = read_table(spark, data_dir, "flowers")
    return flowers.filter(is_complete("features", len(FLOWER_FEATURES)))


def _cluster_and_report(
    df: DataFrame, key: str, width: int, k: int, out: JobOutputs
) -> DataFrame:
    complete, incomplete = filter_rows(df, is_complete("features", width))
    model = fit_kmeans(complete, key, "features", k)
    model.save(out.path("model"))
    predictions = model.predict(complete).withColumn(
        "chart_point", F.slice("features", 1, 2)
    )
    clusters = out.save_all(
        clusters=predictions.drop("features"), set_aside=incomplete
    )["clusters"]
    out.save("scatter", scatter_by_group(clusters, "chart_point", "cluster_no"))
    return clusters.drop("chart_point")
