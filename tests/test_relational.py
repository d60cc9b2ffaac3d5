"""Table jobs against their SQL statements, on a generated scale and on the odd-rows copy."""

import pytest

from ledgerline.plans import relational as R
from tests.compare import assert_same_rows
from tests.conftest import data_path

CASES = [
    (R.run_monthly_spend, R.MONTHLY_SPEND_SQL),
    (R.run_fill_missing_months, R.FILL_MISSING_MONTHS_SQL),
    (R.run_densify_to_cutoff, R.DENSIFY_TO_CUTOFF_SQL),
    (R.run_restrict_to_series, R.RESTRICT_TO_SERIES_SQL),
    (R.run_filter_most_frequent_series, R.FILTER_SERIES_SQL),
    (R.run_filter_series, "SELECT * FROM transformed_spend"),
    (R.run_unassigned_extract, R.UNASSIGNED_EXTRACT_SQL),
    (R.run_spend_reconciliation, R.SPEND_RECONCILIATION_SQL),
    (R.run_fiscal_to_calendar, R.FISCAL_TO_CALENDAR_SQL),
    (R.run_settled_months, R.SETTLED_MONTHS_SQL),
    (R.run_active_spend, R.ACTIVE_SPEND_SQL),
    (R.run_enrich_spend, R.ENRICH_SPEND_SQL),
    (R.run_active_series, R.ACTIVE_SERIES_SQL),
    (R.run_series_coverage, R.SERIES_COVERAGE_SQL),
    (R.run_active_monthly_panel, R.ACTIVE_MONTHLY_PANEL_SQL),
    (R.run_watchlist_monthly_panel, R.WATCHLIST_MONTHLY_PANEL_SQL),
    (R.run_subcategory_gap_report, R.SUBCATEGORY_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root)
