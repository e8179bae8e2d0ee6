"""Report jobs against their reference SQL."""

import os

import pytest

from cohortrank.plans import reports
from tests.compare import assert_same_rows

CASES = [
    (reports.holdings_validation, reports.HOLDINGS_VALIDATION_SQL),
    (reports.holdings_quarantine, reports.HOLDINGS_QUARANTINE_SQL),
    (reports.fund_renames, reports.FUND_RENAMES_SQL),
    (reports.fund_coverage, reports.FUND_COVERAGE_SQL),
    (reports.asset_class_exposure, reports.ASSET_CLASS_EXPOSURE_SQL),
    (reports.top_issuer_exposure, reports.TOP_ISSUER_EXPOSURE_SQL),
    (reports.nav_reconciliation, reports.NAV_RECONCILIATION_SQL),
    (reports.daily_quota_features, reports.DAILY_QUOTA_FEATURES_SQL),
    (reports.two_dataset_features, reports.TWO_DATASET_FEATURES_SQL),
    (reports.refetch_merge, reports.REFETCH_MERGE_SQL),
    (reports.monthly_fund_ranking, reports.MONTHLY_FUND_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
