"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb


def rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_by_key(df, *key_cols):
    """Collect a DataFrame into a dict of rows by key, asserting that keys are unique."""
    collected = df.collect()
    by_key = {
        tuple(row[k] for k in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in collected
    }
    assert len(by_key) == len(collected)
    return by_key


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    sort_key_indices = [
        i for i, (_, data_type) in enumerate(df.dtypes) if data_type != "double"
    ]

    def sort_rows(records):
        return sorted(
            map(tuple, records),
            key=lambda row: [repr(row[i]) for i in sort_key_indices],
        )

    actual = sort_rows(df.collect())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return got == wanted
