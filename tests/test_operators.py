"""Test the DataFrame operators, lowering size thresholds to cover the large-input code paths too."""

import math
from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from modelyard.operators import (
    columns,
    encoding,
    frequencies,
    imputation,
    joins,
    medians,
    metrics,
    ranking,
    rates,
    splits,
)
from tests.support.comparison import collect_by_key, rows


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small test shuffles into a single partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key in a third of the rows, plus nulls and many rare keys."""
    word = when(col("id") % 3 == 0, "hot").when(
        col("id") % 10 > 0, F.hex(col("id") % 700)
    )
    return spark.range(3_000, numPartitions=5).withColumn("word", word)


def test_column_checks_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "Sex int, age int")
    assert rows(columns.check_columns(df, ["Sex", "Age"])) == [
        ("Age", False),
        ("Sex", True),
    ]
    with pytest.raises(ValueError, match="Age"):
        columns.select_features(df, [], ["Age"], "Sex")


def test_missing_values_do_not_match_filter_and_are_dropped(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, None), (3, nan), (4, 1.0)], "id int, x double"
    )
    matched_df, unmatched_df = columns.filter_rows(df, col("x") == 0)
    assert (
        set(collect_by_key(matched_df, "id")),
        set(collect_by_key(unmatched_df, "id")),
    ) == ({1}, {2, 3, 4})
    assert set(collect_by_key(columns.drop_missing(df, ["id", "x"]), "id")) == {1, 4}


@pytest.mark.parametrize("broadcast_rows", [3, 5_000])
def test_rows_are_numbered_across_partitions(
    skewed, many_partitions, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    numbered_df = ranking.with_group_row_number(skewed, ["word"], [desc("id")], "place")
    group_sizes = Counter(row.word for row in skewed.collect())
    seen = Counter()
    for row in sorted(numbered_df.collect(), key=lambda row: -row.id):
        seen[row.word] += 1
        assert (row.place, row.group_size) == (seen[row.word], group_sizes[row.word])
    assert seen == group_sizes


def test_sort_values_puts_missing_last_in_both_directions(spark):
    df = spark.createDataFrame(
        [(1, nan), (2, 5.0), (3, None), (4, -inf)], "id int, x double"
    )
    for ascending, expected_ids in ((False, [2, 4, 1, 3]), (True, [4, 2, 1, 3])):
        sorted_df = ranking.sort_values(df, "x", "id", ascending).select(
            "sort_no", "id"
        )
        assert rows(sorted_df) == list(enumerate(expected_ids, 1))


@pytest.mark.parametrize(
    ("bound", "limit"), [("BROADCAST_ROWS", 10), ("BROADCAST_BYTES", 200)]
)
def test_label_encode_handles_vocabulary_too_large_to_broadcast(
    skewed, many_partitions, monkeypatch, bound, limit
):
    monkeypatch.setattr(encoding, "FEW_VALUES", 10)
    monkeypatch.setattr(joins, bound, limit)
    vocabulary = sorted({row.word for row in skewed.collect()} - {None})
    expected = [
        (row_id, word, word and vocabulary.index(word)) for row_id, word in rows(skewed)
    ]
    assert rows(encoding.label_encode(skewed, ["word"])) == expected


def test_imputation_and_encoding_fit_on_training_rows_only(spark):
    schema = "id int, x int, port string"
    train_df = spark.createDataFrame(zip(range(5), [1, 2, 3, 4, None], "SSCCQ"), schema)
    test_df = spark.createDataFrame([(1, None, None), (2, 100, "unseen")], schema)
    imputed_df = imputation.impute_median(test_df, ["x"], fit_on=train_df)
    imputed_df = imputation.impute_mode(imputed_df, ["port"], fit_on=train_df)
    encoded_df = encoding.label_encode(imputed_df, ["port"], fit_on=train_df)
    assert rows(encoded_df) == [(1, 2.5, "C", 0), (2, 100.0, "unseen", None)]


@pytest.mark.parametrize("buckets", [2, 2_048])
@pytest.mark.parametrize("count", [1, 2, 1_000, 1_001])
def test_medians_are_exact_for_any_distribution(spark, monkeypatch, buckets, count):
    monkeypatch.setattr(medians, "BUCKETS_PER_PASS", buckets)
    rng = np.random.default_rng(count)
    features = [
        rng.normal(size=count),
        1e9 + rng.normal(size=count) * 1e-5,
        -rng.lognormal(sigma=100, size=count),
        rng.integers(-1, 2, count).astype(float),
        rng.integers(0, 9, count) * 1e-323,
        np.where(np.arange(count) % 2, 8e307, -8e307),
    ]
    points = [(point.tolist(),) for point in np.column_stack(features)]
    df = spark.createDataFrame(
        [*points, ([nan, inf, None],), (None,)], "x array<double>"
    )
    expected = [(count, np.median(feature)) for feature in features]
    assert medians.array_medians(df, "x", 7) == [*expected, (0, None)]


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    n = 600_000
    word = (
        when(col("id") < n / 3, "")
        .when(col("id") >= n - 1_200, "just frequent")
        .when(col("id") >= n - 1_799, "just rare")
        .otherwise(F.hex("id"))
    )
    df = spark.range(n).select(
        word.alias("word"), lit(None).cast("string").alias("blank")
    )
    frequent_counts = dict(
        frequencies.approx_frequent_values(df.repartition(7), "word", 0.002).collect()
    )
    assert frequent_counts == pytest.approx(
        {"": n / 3, "just frequent": 1_200}, abs=0.0005 * n
    )
    assert rows(frequencies.approx_frequent_values(df, "blank", 0.002)) == []
    assert rows(frequencies.approx_distinct_counts(df, ["word", "blank"])) == [
        ("blank", 0, 0),
        ("word", n, pytest.approx(398_204, rel=0.05)),
    ]


def test_event_rate_is_null_without_events_unless_fill_zero(spark):
    outcomes = [
        ("p", 0),
        ("p", 1),
        ("p", 1),
        ("p", 1),
        ("p", None),
        ("q", 1),
        (None, 0),
    ]
    df = spark.createDataFrame(outcomes, "g string, y int")
    assert rows(rates.event_rate(df, ["g"], "y", 0)) == [
        ("p", 4, 1, 25.0),
        ("q", 1, 0, None),
    ]
    assert rows(rates.event_rate(df, ["g"], "y", 0, fill_zero=True))[1] == (
        "q",
        1,
        0,
        0.0,
    )
    assert rows(rates.find_missing_groups(df, "g", ["q", "r"])) == [("r",)]


@pytest.mark.parametrize(
    ("n", "share"), [(0, 0.2), (1, 0.2), (10, 0.25), (100, 0.07), (5, 1.0)]
)
def test_split_produces_exact_test_set_size(spark, n, share):
    split_df = splits.train_test_split(spark.range(n), ["id"], share)
    assert splits.filter_split(split_df, "test").count() == math.ceil(
        n * int(share * 100) / 100
    )
    assert split_df.count() == n


def test_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    def get_test_ids(df, **options):
        split_df = splits.train_test_split(df, ["id"], 0.2, **options)
        return set(collect_by_key(splits.filter_split(split_df, "test"), "id"))

    ids_df = spark.range(20_001)
    test_ids = get_test_ids(ids_df)
    assert len(test_ids) == 4_001
    assert len(test_ids & get_test_ids(ids_df, seed=7)) < 1_000
    for group in (range(2_000), range(0, 20_000, 10)):
        assert len(test_ids.intersection(group)) == pytest.approx(
            400, abs=5 * math.sqrt(320)
        )
    monkeypatch.setattr(splits, "SORTED_ROWS", 1)
    assert (
        get_test_ids(ids_df.repartition(7).sortWithinPartitions(desc("id"))) == test_ids
    )


def test_split_per_class_assigns_first_20_percent_to_validation(spark):
    records = [(size, f"{size}/{i}") for size in (4, 5, 11) for i in range(size)]
    df = spark.createDataFrame(records, "label int, name string")
    validation_df = splits.split_per_class(df, "label", "name").filter(
        "subset = 'validation'"
    )
    assert set(collect_by_key(validation_df, "name")) == {"5/0", "11/0", "11/1"}


def test_batches_are_full_except_last_and_reshuffled_per_epoch(spark, many_partitions):
    def collect_assignments(df):
        batches_df = splits.assign_batches(splits.repeat_per_epoch(df, 2), "id")
        return rows(batches_df.select("epoch", "batch_no", "slot_no", "id"))

    assignments = collect_assignments(spark.range(1_030))
    expected_slots = [
        (epoch, *divmod(position, 32)) for epoch in (1, 2) for position in range(1_030)
    ]
    assert [row[:3] for row in assignments] == expected_slots
    ids_by_epoch = np.array([row[3] for row in assignments]).reshape(2, -1)
    correlations = np.corrcoef([*ids_by_epoch.argsort(), np.arange(1_030)]) - np.eye(3)
    assert np.abs(correlations).max() < 5 / math.sqrt(1_030)
    assert collect_assignments(spark.range(1_030).repartition(3)) == assignments


def test_report_and_confusion_matrix_include_predicted_only_class(spark):
    df = spark.createDataFrame(zip([0, 0, 1, 1], [0, 1, 1, 2]), "y int, guess int")
    report_df = metrics.classification_report(df, "y", "guess").select(
        "report_line", "f1_score"
    )
    averages = {"accuracy": 0.5, "macro avg": 7 / 18, "weighted avg": 7 / 12}
    assert dict(report_df.collect()) == pytest.approx(
        {"0": 2 / 3, "1": 0.5, "2": 0, **averages}
    )
    cells = rows(metrics.confusion_matrix(df, "y", "guess"))
    assert [count for *_, count in cells] == [1, 1, 0, 0, 1, 1, 0, 0, 0]
    assert metrics.confusion_matrix(df, "y", "guess", classes=[0, 9]).count() == 16
