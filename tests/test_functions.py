from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from modelyard.functions import arrays, draws, scalars


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_log1p_is_null_outside_its_domain(spark):
    result = evaluate(spark, scalars.log1p, [-2.0, -1.0, 0.0, nan, None], "double")
    assert result == [None, None, 0.0, None, None]


def test_format_percent_matches_python_formatting(spark):
    values = [
        0.0,
        0.005,
        0.015,
        0.125,
        0.375,
        7.5,
        2.675,
        12.345,
        99.995,
        100.0,
        1234.5,
    ]
    values += [deaths / 4000 * 100 for deaths in range(4000)]
    expected = [f"{value:.2f}%" for value in values]
    assert evaluate(spark, scalars.format_percent, [*values, None], "double") == [
        *expected,
        None,
    ]


def test_top_class_returns_index_of_first_maximum(spark):
    vectors = [[0.4, 0.4, 0.2], [0.1, 0.9]]
    assert evaluate(spark, arrays.top_class, vectors, "array<double>") == [0, 1]
    assert evaluate(spark, arrays.confidence_pct, vectors, "array<double>") == [
        40.0,
        90.0,
    ]


def test_all_finite_is_never_null(spark):
    vectors = [[1.0], [], None, [None], [nan], [1.0, inf], [-inf, None]]
    assert (
        evaluate(spark, arrays.all_finite, vectors, "array<double>")
        == [True] * 2 + [False] * 5
    )


def test_uniform_covers_range_and_is_uncorrelated_across_seeds(spark):
    col_a, col_b = (draws.uniform(-1, 3, seed, "id") for seed in (1, 2))
    stats = (
        spark.range(50_000)
        .agg(F.min(col_a), avg(col_a), F.max(col_a), corr(col_a, col_b))
        .first()
    )
    assert tuple(stats) == pytest.approx((-1, 1, 3, 0), abs=0.025)
