"""Passenger death rates by sex, segment and ticket."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, isnotnull, lit, size, when

from modelyard.functions.scalars import format_percent
from modelyard.operators.encoding import map_values
from modelyard.operators.imputation import impute_mode
from modelyard.operators.rates import event_rate, find_missing_groups
from modelyard.plans.deliveries import RATE_REQUIRED_HEADERS
from modelyard.sources.deliveries import ACCEPTED, validate_lines
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, materialize

# Display labels for each sex in reports.
SEX_LABELS = {"male": "Nam", "female": "Nữ"}
DIED = 0

logger = logging.getLogger(__name__)


def with_sex_label(passengers: DataFrame) -> DataFrame:
    """Add ``sex_label``, which is null unless ``sex`` is exactly ``male`` or ``female``."""
    return map_values(passengers, "sex", SEX_LABELS, into="sex_label")


def compute_death_rates(passengers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``total``, ``deaths`` and ``death_pct`` (null if there are no deaths) per group."""
    rates = event_rate(passengers, group_cols, "survived", DIED)
    return rates.withColumnsRenamed({"events": "deaths", "rate_pct": "death_pct"})


def require_both_sexes(rates: DataFrame) -> DataFrame:
    """Collect the rates by ``sex_label``. If either sex is missing, warn and return no rows."""
    table = rates.toArrow()
    missing_labels = set(SEX_LABELS.values()) - set(table["sex_label"].to_pylist())
    if missing_labels:
        logger.warning(
            "Men and women cannot be compared: no passengers for %s",
            sorted(missing_labels),
        )
    return rates.sparkSession.createDataFrame(
        table.slice(0, 0) if missing_labels else table, rates.schema
    )


def death_rate_by_sex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the report of death rates by sex from the delivered CSV files.

    Every accepted line is counted. Writes ``report``, and ``unusable_files`` listing the files
    whose header is missing Survived or Sex. The report is empty unless both sexes are present.
    """
    out = JobOutputs(spark, out_dir, "death-rate-by-sex")
    missing_required = array_intersect("missing_columns", lit(RATE_REQUIRED_HEADERS))
    lines = _read_labelled_lines(spark, data_dir).withColumn(
        "missing_columns", missing_required
    )
    lines = materialize(lines, "labelled-lines")
    rates = require_both_sexes(compute_death_rates(lines, ["sex_label"]))
    unusable_files = lines.filter(size("missing_columns") > 0).select(
        "file_name", "missing_columns"
    )
    report = rates.withColumn("death_text", format_percent("death_pct"))
    return out.save_all(report=report, unusable_files=unusable_files)["report"]


def missing_sex_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files that have no usable rows for a sex, with each missing label."""
    lines = _read_labelled_lines(spark, data_dir)
    return find_missing_groups(
        lines, "sex_label", list(SEX_LABELS.values()), by=["file_name"]
    )


def death_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death rates by sex, travel class and port, imputing missing ports with the mode."""
    passengers = impute_mode(read_table(spark, data_dir, "passengers"), ["embarked"])
    return compute_death_rates(
        with_sex_label(passengers), ["sex_label", "pclass", "embarked"]
    )


def death_rate_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death rate per ticket, regardless of how many passengers share it."""
    return compute_death_rates(read_table(spark, data_dir, "passengers"), ["ticket"])


def _read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all lines; only accepted ones with a known outcome get a ``sex_label``."""
    lines = with_sex_label(
        validate_lines(read_table(spark, data_dir, "passenger_files"))
    )
    is_usable = (col("status") == ACCEPTED) & isnotnull("survived")
    label = when(is_usable, col("sex_label")).alias("sex_label")
    return lines.select("file_name", "missing_columns", "survived", label)
