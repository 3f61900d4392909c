import pytest
from modelyard.plans import training_runs
from tests.support.comparison import collect_by_key, rows


def test_improvement_below_threshold_delays_early_stopping_but_not_lr_reduction(
    spark, awkward_dir
):
    early_stops = collect_by_key(
        training_runs.early_stopping_epochs(spark, awkward_dir), "run_id"
    )
    assert tuple(early_stops[1]) == (1, 8, 3, 0.79995)
    schedule = rows(
        training_runs.plateau_learning_rates(spark, awkward_dir).filter("run_id = 1")
    )
    assert [rate for *_, rate in schedule] == pytest.approx(
        [1e-3] * 4 + [2e-4] * 3 + [4e-5] * 2
    )
