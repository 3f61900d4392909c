import csv
import math
import os
from collections import Counter
from pathlib import Path

import pytest

from modelyard.plans import deliveries, deliveries_sql, mortality, passengers
from modelyard.session import with_settings
from modelyard.sources import csv_lines
from modelyard.sources.schemas import PASSENGER_HEADERS
from tests.support.awkward import PASSENGER_FILES, PASSENGERS, at
from tests.support.comparison import assert_matches_sql, collect_by_key, rows
from tests.support.tables import (
    read_file_tree,
    read_records,
    read_output_rows,
    write_rows,
    write_tables,
)


def test_rejected_lines_are_quarantined_once_with_reason(spark, awkward_dir, out_dir):
    first_run = rows(deliveries.passenger_csv_ingest(spark, awkward_dir, out_dir))
    assert (
        rows(deliveries.passenger_csv_ingest(spark, awkward_dir, out_dir)) == first_run
    )
    quarantine = sorted(
        tuple(line.values()) for line in read_output_rows(out_dir, "quarantine")
    )
    assert quarantine == rows(deliveries.passenger_quarantine(spark, awkward_dir))
    assert quarantine[0] == ("bad lines.csv", 2, '30,0,3,"unclosed,male', "bad quoting")
    assert [reason for *_, reason in quarantine[1:]] == [
        "bad quoting",
        "more fields than the header",
        "no PassengerId",
        "Pclass is not a bigint",
        "Age is not a double",
        "Survived is not a bigint",
        "PassengerId is not a bigint",
        "PassengerId is not a bigint",
        "Age is not a double",
        "PassengerId is not a bigint",
        "PassengerId is not a bigint",
        "bad quoting",
        "more fields than the header",
        "no PassengerId",
    ]


def test_fields_are_parsed_by_file_header_without_trimming(spark, awkward_dir):
    lines = collect_by_key(
        deliveries.passenger_csv_ingest(spark, awkward_dir), "file_name", "line_no"
    )
    assert lines["a.csv", 2][5:] == (
        'Vale, "Ty"',
        "male",
        22.5,
        0,
        0,
        "007",
        -7.25,
        None,
        "S",
    )
    assert lines["a.csv", 5][5:8] == ('back\\slash 5" tall', " female ", None)
    assert lines["b.csv", 2][2:7] == (1, 1, None, None, "male")
    assert lines["bulk.csv", 2_501].pclass == 2_499


def test_reads_deliveries_from_csv_directory(spark, awkward_dir, tmp_path):
    write_rows(tmp_path / "passengers.parquet", "passengers", PASSENGERS)
    (tmp_path / "passenger_files").mkdir()
    for name, exported_at, text in PASSENGER_FILES:
        file = tmp_path / "passenger_files" / name
        file.write_bytes(text.encode())
        os.utime(file, (exported_at.timestamp(), exported_at.timestamp()))
    merged_df = deliveries.passenger_upsert(spark, str(tmp_path))
    assert_matches_sql(merged_df, deliveries_sql.MERGED_PASSENGERS, awkward_dir)
    audit_df = deliveries.passenger_file_audit(spark, str(tmp_path))
    assert_matches_sql(audit_df, deliveries_sql.FILE_AUDIT, awkward_dir)


@pytest.mark.parametrize("bytes_per_split", [7, 1_000])
def test_line_numbers_are_preserved_across_input_splits(
    spark, awkward_dir, tmp_path, bytes_per_split
):
    (tmp_path / "passenger_files").mkdir()
    for name, _, text in PASSENGER_FILES:
        (tmp_path / "passenger_files" / name).write_bytes(text.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": bytes_per_split,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with with_settings(spark, split_conf):
        blocks_df = csv_lines.read_csv_folder(spark, f"{tmp_path}/passenger_files")
    bulk_df = blocks_df.filter("file_name = 'bulk.csv'")
    assert (
        max(len(block.csv_text) for block in bulk_df.collect()) < bytes_per_split + 100
    )
    split_df = deliveries.ingest_deliveries(
        blocks_df.withColumnRenamed("modified_at", "exported_at"), f"{tmp_path}/bad"
    )
    for lines_df in (
        split_df.drop("exported_at"),
        deliveries.passenger_csv_ingest(spark, str(tmp_path)),
    ):
        assert_matches_sql(lines_df, deliveries_sql.ACCEPTED_LINES, awkward_dir)


def test_single_row_upsert_does_not_rewrite_data_files(
    spark, awkward_dir, tmp_path, out_dir
):
    deliveries.passenger_upsert(spark, awkward_dir, out_dir)
    files_before = read_file_tree(f"{out_dir}/passengers")
    input_dir = write_tables(
        tmp_path, passenger_files=[("one.csv", at(99), "PassengerId\n1\n")]
    )
    merged_df = deliveries.passenger_upsert(spark, input_dir, out_dir)
    assert collect_by_key(merged_df, "passenger_id")[1].source_file == "one.csv"
    files_after = read_file_tree(f"{out_dir}/passengers")
    assert [
        name for name in files_before if files_after[name] != files_before[name]
    ] == ["manifest.json"]
    (added_dir,) = {name.split("/")[0] for name in files_after.keys() - files_before}
    assert len(read_output_rows(out_dir, f"passengers/{added_dir}")) == 1


def test_upsert_result_is_independent_of_file_batching(
    spark, awkward_dir, tmp_path, out_dir
):
    for i, files in enumerate(
        [PASSENGER_FILES[2:], PASSENGER_FILES[:2], PASSENGER_FILES[3:4]]
    ):
        input_dir = write_tables(
            tmp_path / str(i), passengers=PASSENGERS, passenger_files=files
        )
        merged_df = deliveries.passenger_upsert(spark, input_dir, out_dir)
    assert_matches_sql(merged_df, deliveries_sql.MERGED_PASSENGERS, awkward_dir)


def test_missing_sex_group_logs_warning_and_returns_empty_report(
    spark, tmp_path, out_dir, caplog
):
    files = [
        ("men.csv", at(0), "PassengerId,Survived,Sex\n1,0,male\n2,,female\n"),
        ("no outcome.csv", at(0), "PassengerId,Sex\n3,female\n"),
    ]
    input_dir = write_tables(tmp_path, passenger_files=files)
    assert rows(mortality.death_rate_by_sex(spark, input_dir, out_dir)) == []
    assert "Nữ" in caplog.text
    expected_unusable = [
        {"file_name": "no outcome.csv", "missing_columns": ["Survived"]}
    ]
    assert read_output_rows(out_dir, "unusable_files") == expected_unusable


def test_export_overwrites_previous_output_with_standard_csv(
    spark, sample_dir, awkward_dir, out_dir
):
    passengers.passenger_csv_export(spark, sample_dir, out_dir)
    passengers.passenger_csv_export(spark, awkward_dir, out_dir)
    lines = []
    for path in Path(out_dir, "passengers_csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        assert tuple(header) == PASSENGER_HEADERS
        lines += body
    assert len(lines) == len(PASSENGERS)
    names_and_cabins = {(row[3] or "", row[10] or "") for row in PASSENGERS}
    assert {(line[3], line[10]) for line in lines} == names_and_cabins
    assert "0.30000000000000004" in {line[9] for line in lines}


def test_holdout_output_is_partitioned_by_split(spark, filled_dir, out_dir):
    ids = {
        passenger["passenger_id"]
        for passenger in read_records(filled_dir, "passengers")
    }
    rows_by_id = collect_by_key(
        passengers.passenger_holdout_split(spark, filled_dir, out_dir), "passenger_id"
    )
    assert set(rows_by_id) == ids
    test_rows = read_output_rows(out_dir, "passengers/split=test")
    assert len(test_rows) == math.ceil(len(ids) / 5) and len(test_rows[0]) == 12
    assert {rows_by_id[passenger["passenger_id"]].split for passenger in test_rows} == {
        "test"
    }
    assert len(read_output_rows(out_dir, "passengers/split=train")) == len(ids) - len(
        test_rows
    )


def test_approx_frequent_tickets_are_within_error_bounds(spark, any_dir):
    counts = Counter(
        p["ticket"]
        for p in read_records(any_dir, "passengers")
        if p["ticket"] is not None
    )
    estimates = dict(passengers.approx_frequent_tickets(spark, any_dir).collect())
    n = counts.total()
    assert {ticket for ticket, count in counts.items() if count >= 0.002 * n} <= set(
        estimates
    )
    for ticket, estimate in estimates.items():
        assert (
            counts[ticket] >= 0.001 * n and abs(estimate - counts[ticket]) <= 0.001 * n
        )


def test_approx_category_counts_are_within_error_bounds(spark, any_dir):
    records = read_records(any_dir, "passengers")
    actual = rows(passengers.approx_category_counts(spark, any_dir))
    assert len(actual) == 5
    for column, count, estimate in actual:
        values = [
            passenger[column] for passenger in records if passenger[column] is not None
        ]
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=1)
