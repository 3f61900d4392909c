"""Incrementally update the passenger table, death rates and predictions as deliveries arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.filesystem import Folder
from modelyard.models.base import MODEL_FILE
from modelyard.plans.deliveries import (
    read_current_passengers,
    merge_deliveries,
    get_or_create_passenger_table,
    ingest_deliveries,
)
from modelyard.plans.mortality import (
    require_both_sexes,
    compute_death_rates,
    with_sex_label,
)
from modelyard.plans.survival import SurvivalModel
from modelyard.sources.deliveries import accepted_lines, validate_lines
from modelyard.sources.keyed_table import KeyedTable
from modelyard.sources.tables import read_table
from modelyard.streaming.arrivals import backfill, for_each_batch
from modelyard.workspace import JobOutputs

REPORT_SCHEMA = "sex_label string, total bigint, deaths bigint, death_pct double"
PREDICTIONS_SCHEMA = "file_name string, line_no bigint, passenger_id bigint, scored boolean, predicted_class string"


def merge_arrivals(
    deliveries: DataFrame, stored: DataFrame, out: JobOutputs
) -> DataFrame:
    """Upsert a stream of deliveries into ``passengers``, which is initialized from ``stored``."""
    table = get_or_create_passenger_table(out.spark, out.path("passengers"), stored)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_deliveries(table, batch_df, out.path(f"quarantine/batch_no={batch_id}"))

    for_each_batch(deliveries, upsert_batch, out)
    return read_current_passengers(table)


def count_deaths(deliveries: DataFrame, out: JobOutputs) -> DataFrame:
    """Maintain the ``report`` of deaths by sex. The streaming state is two rows of counts."""
    report_table = KeyedTable(
        out.spark, out.path("report"), REPORT_SCHEMA, ["sex_label"], ["total"]
    )
    passengers_df = with_sex_label(accepted_lines(validate_lines(deliveries)))
    rates_df = compute_death_rates(passengers_df, ["sex_label"])
    for_each_batch(
        rates_df,
        lambda df, _: report_table.replace(require_both_sexes(df)),
        out,
        "complete",
    )
    return report_table.read()


def score_arrivals(
    deliveries: DataFrame, model: SurvivalModel, out: JobOutputs
) -> DataFrame:
    """Score each micro-batch into its own ``predictions`` partition, which a replay overwrites."""
    columns = StructType.fromDDL(PREDICTIONS_SCHEMA).names

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = ingest_deliveries(
            batch_df, out.path(f"quarantine/batch_no={batch_id}")
        )
        out.save(
            f"predictions/batch_no={batch_id}", model.score(lines_df).select(*columns)
        )

    for_each_batch(deliveries, score_batch, out)
    return out.read("predictions", PREDICTIONS_SCHEMA).select(*columns)


def stream_passenger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into the stored passenger table as they arrive.

    Conflicts are resolved by version, not arrival order, so a late file never overwrites newer data.
    """
    out = JobOutputs(spark, out_dir, "stream-passenger-upsert")
    job = partial(
        merge_arrivals, stored=read_table(spark, data_dir, "passengers"), out=out
    )
    return backfill(job, data_dir, "passenger_files", ["file_name"], out)


def stream_death_rate_by_sex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update death rates by sex as deliveries arrive."""
    out = JobOutputs(spark, out_dir, "stream-death-rate-by-sex")
    return backfill(
        partial(count_deaths, out=out), data_dir, "passenger_files", ["file_name"], out
    )


def stream_survival_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict survival for passenger records as their files arrive.

    The ``model`` is trained on the stored passenger table, saved once and reused after a restart.
    """
    out = JobOutputs(spark, out_dir, "stream-survival-scoring")
    model_dir = out.path("model")
    if not Folder(model_dir).exists(MODEL_FILE):
        SurvivalModel.learn(read_table(spark, data_dir, "passengers")).save(
            spark, model_dir
        )
    job = partial(score_arrivals, model=SurvivalModel.load(spark, model_dir), out=out)
    return backfill(job, data_dir, "passenger_files", ["file_name"], out)
