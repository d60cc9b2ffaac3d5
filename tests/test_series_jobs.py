"""Per-series jobs against their SQL statements."""

import pytest

from ledgerline.plans import series as S
from tests.compare import assert_same_rows
from tests.conftest import data_path

CASES = [
    (S.run_train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (S.run_difference, S.DIFFERENCE_SQL),
    (S.run_undifference, S.UNDIFFERENCE_SQL),
    (S.run_previous_month_forecast, S.PREVIOUS_MONTH_FORECAST_SQL),
    (S.run_rolling_mean_forecast, S.ROLLING_MEAN_FORECAST_SQL),
    (S.run_rolling_last_forecast, S.ROLLING_LAST_FORECAST_SQL),
    (S.run_align_holdout, S.ALIGN_HOLDOUT_SQL),
    (S.run_percentage_error, S.PERCENTAGE_ERROR_SQL),
    (S.run_mape, S.MAPE_SQL),
    (S.run_error_metrics, S.ERROR_METRICS_SQL),
    (S.run_iqr_filter, S.IQR_FILTER_SQL),
    (S.run_mean_forecast, S.MEAN_FORECAST_SQL),
    (S.run_combine_forecasts, S.COMBINE_FORECASTS_SQL),
    (S.run_forecast_calendar, S.FORECAST_CALENDAR_SQL),
    (S.run_holiday_features, S.HOLIDAY_FEATURES_SQL),
    (S.run_latest_tuned_parameters, S.LATEST_TUNED_PARAMETERS_SQL),
    (S.run_reuse_parameters, S.REUSE_PARAMETERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, rel=1e-6)
