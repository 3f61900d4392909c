"""Test streaming jobs with late data, duplicates across batches and mid-batch failures."""

from functools import partial

import pytest
from modelyard.plans import deliveries_sql, mortality_sql, scores_sql, training_runs_sql
from modelyard.plans.survival import SurvivalModel
from modelyard.sources.tables import read_table
from modelyard.streaming import arrivals, monitoring, passengers, pictures
from modelyard.workspace import JobOutputs
from tests.support.awkward import PASSENGER_FILES, at
from tests.support.comparison import assert_matches_sql, rows
from tests.support.picture_files import random_pixels, encode_png, decode_png
from tests.support.tables import (
    read_file_tree,
    read_output_rows,
    read_tuples,
    write_rows,
)


@pytest.fixture
def out(spark, out_dir):
    return JobOutputs(spark, out_dir, "stream")


@pytest.fixture
def feed(spark, out, tmp_path, monkeypatch):
    """Run a job after each input batch. On the last, inject a failure after the write, then restart."""

    def write_then_fail(stream_df, batch_handler, *options):
        def failing_handler(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        arrivals.for_each_batch(stream_df, failing_handler, *options)

    def run(job, table_name, batches):
        def process_available():
            return job(
                arrivals.read_landing_stream(spark, f"{tmp_path}/landing", table_name),
                out=out,
            )

        for i, batch in enumerate(batches):
            if i:
                process_available()
            write_rows(tmp_path / f"landing/{i}.parquet", table_name, batch)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            for module in (monitoring, passengers, pictures):
                patch.setattr(module, "for_each_batch", write_then_fail)
            process_available()
        return process_available()

    return run


def test_late_file_does_not_overwrite_newer_records(spark, feed, awkward_dir, out_dir):
    job = partial(
        passengers.merge_arrivals, stored=read_table(spark, awkward_dir, "passengers")
    )
    merged_df = feed(job, "passenger_files", [PASSENGER_FILES[2:], PASSENGER_FILES[:2]])
    assert_matches_sql(merged_df, deliveries_sql.MERGED_PASSENGERS, awkward_dir)
    assert len(read_output_rows(out_dir, "quarantine")) == 15


def test_deaths_are_counted_exactly_once(feed, awkward_dir):
    batches = [PASSENGER_FILES[1:], PASSENGER_FILES[:1]]
    report_df = feed(passengers.count_deaths, "passenger_files", batches)
    assert_matches_sql(report_df, mortality_sql.RATES_BY_SEX, awkward_dir)


def test_lines_are_scored_exactly_once(spark, feed, awkward_dir):
    model = SurvivalModel.learn(read_table(spark, awkward_dir, "passengers"))
    job = partial(passengers.score_arrivals, model=model)
    scored_df = feed(job, "passenger_files", [PASSENGER_FILES[1:], PASSENGER_FILES[:1]])
    expected_sql = f"SELECT file_name, line_no, passenger_id FROM ({deliveries_sql.ACCEPTED_LINES})"
    assert_matches_sql(
        scored_df.drop("scored", "predicted_class"), expected_sql, awkward_dir
    )


def test_scores_are_deduplicated_across_batches(feed, filled_dir):
    scores = read_tuples(filled_dir, "class_scores")
    batches = [scores[len(scores) // 2 :], scores[::3], scores[::-1]]
    metrics_df = feed(monitoring.track_daily_accuracy, "class_scores", batches)
    assert_matches_sql(metrics_df, scores_sql.DAILY_LOSS_AND_ACCURACY, filled_dir)


def test_late_epoch_logs_update_early_stopping_result(feed, filled_dir):
    epoch_logs = read_tuples(filled_dir, "epoch_logs")[::-1]
    batches = [epoch_logs[::2], epoch_logs[::3], epoch_logs[1::2]]
    early_stops_df = feed(monitoring.track_early_stopping, "epoch_logs", batches)
    assert_matches_sql(early_stops_df, training_runs_sql.EARLY_STOPS, filled_dir)


def test_output_collision_keeps_max_decodable_file_name_in_any_arrival_order(
    feed, out_dir
):
    def make_file_row(name, size):
        return "Test/c", name, at(size), encode_png(random_pixels(size, size))

    unreadable = ("Test/c", "b.txt", at(9), b"")
    batches = [
        [make_file_row("a.png", 1), make_file_row("b.bmp", 2)],
        [make_file_row("a.bmp", 3), make_file_row("b.png", 4), unreadable],
    ]
    manifest_df = feed(pictures.convert_arrivals, "image_files", batches)
    assert rows(manifest_df) == [
        ("Test_png/c/a.png", "a.png", 1, 1),
        ("Test_png/c/b.png", "b.png", 4, 4),
    ]
    sizes = {
        path: len(decode_png(png))
        for path, png in read_file_tree(f"{out_dir}/png").items()
    }
    assert sizes == {"Test_png/c/a.png": 1, "Test_png/c/b.png": 4}


def test_backfill_is_idempotent(spark, awkward_dir, out_dir):
    passengers.stream_death_rate_by_sex(spark, awkward_dir, out_dir)
    report_df = passengers.stream_death_rate_by_sex(spark, awkward_dir, out_dir)
    assert_matches_sql(report_df, mortality_sql.RATES_BY_SEX, awkward_dir)
