"""Test every SQL-expressible job against DuckDB on sample, edge-case and empty tables."""

import pytest

from modelyard.plans import (
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    housing,
    housing_sql,
    mortality,
    mortality_sql,
    passengers,
    passengers_sql,
    picture_folders,
    picture_folders_sql,
    pictures,
    pictures_sql,
    preparation,
    preparation_sql,
    scores,
    scores_sql,
    training_runs,
    training_runs_sql,
    tumours,
    tumours_sql,
)
from modelyard.streaming import monitoring
from modelyard.streaming import passengers as passenger_streams
from tests.support.comparison import assert_matches_sql

JOBS_AND_SQL = {
    deliveries.passenger_csv_ingest: deliveries_sql.ACCEPTED_LINES,
    deliveries.passenger_file_audit: deliveries_sql.FILE_AUDIT,
    deliveries.passenger_upsert: deliveries_sql.MERGED_PASSENGERS,
    exports.passenger_csv_inferred_types: exports_sql.COLUMN_DESCRIPTIONS,
    passengers.passenger_preview: passengers_sql.FIRST_AND_LAST_ROWS,
    passengers.passenger_data_dictionary: passengers_sql.DATA_DICTIONARY,
    passengers.passengers_by_fare: passengers_sql.FARE_RANKING,
    passengers.passenger_column_modes: passengers_sql.COLUMN_MODES,
    passengers.passenger_value_counts: passengers_sql.VALUE_COUNTS,
    passengers.ticket_label_codes: passengers_sql.TICKET_CODES,
    passengers.passenger_csv_export: passengers_sql.EXPORTED_PASSENGERS,
    preparation.passenger_features: preparation_sql.ALL_FEATURES,
    preparation.unlabelled_passenger_features: preparation_sql.UNLABELLED_FEATURES,
    mortality.death_rate_by_sex: mortality_sql.FORMATTED_RATES_BY_SEX,
    mortality.missing_sex_groups: mortality_sql.MISSING_SEX_GROUPS,
    mortality.death_rate_by_segment: mortality_sql.RATES_BY_SEGMENT,
    mortality.death_rate_by_ticket: mortality_sql.RATES_BY_TICKET,
    housing.district_named_features: housing_sql.NAMED_FEATURES,
    tumours.tumour_feature_medians: tumours_sql.FEATURE_MEDIANS,
    tumours.tumour_median_imputation: tumours_sql.FILLED_CELLS,
    tumours.tumour_scatter_grid: tumours_sql.SCATTER_GRID,
    picture_folders.image_folder_scan: picture_folders_sql.LABELLED_FILES,
    picture_folders.image_class_index: picture_folders_sql.CLASS_INDEX,
    pictures.image_one_hot_labels: pictures_sql.ONE_HOT_LABELS,
    scores.top_class_labels: scores_sql.TOP_CLASSES,
    scores.classifier_loss_and_accuracy: scores_sql.LOSS_AND_ACCURACY,
    scores.confusion_cells: scores_sql.CONFUSION_CELLS,
    scores.class_report: scores_sql.CLASS_REPORT,
    scores.model_leaderboard: scores_sql.LEADERBOARD,
    scores.regression_errors: scores_sql.REGRESSION_ERRORS,
    scores.predicted_vs_actual_grid: scores_sql.PREDICTED_VS_ACTUAL_GRID,
    training_runs.learning_curves: training_runs_sql.LEARNING_CURVES,
    training_runs.early_stopping_epochs: training_runs_sql.EARLY_STOPS,
    training_runs.plateau_learning_rates: training_runs_sql.PLATEAU_LEARNING_RATES,
    training_runs.training_run_ranking: training_runs_sql.RUN_RANKING,
    passenger_streams.stream_passenger_upsert: deliveries_sql.MERGED_PASSENGERS,
    passenger_streams.stream_death_rate_by_sex: mortality_sql.RATES_BY_SEX,
    monitoring.stream_daily_accuracy: scores_sql.DAILY_LOSS_AND_ACCURACY,
    monitoring.stream_early_stopping: training_runs_sql.EARLY_STOPS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), JOBS_AND_SQL[job], any_dir)
