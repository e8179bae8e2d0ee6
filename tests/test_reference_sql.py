"""Each job against its reference SQL on the sf0.01 and odd tables."""

import pytest

from cohortrank.plans import holdings, ranks, scores
from tests.compare import assert_same_rows

CASES = [
    (holdings.total_position_value, holdings.TOTAL_POSITION_VALUE_SQL),
    (holdings.largest_nav, holdings.LARGEST_NAV_SQL),
    (holdings.distinct_assets_and_issuers, holdings.DISTINCT_ASSETS_AND_ISSUERS_SQL),
    (holdings.credit_line_counts, holdings.CREDIT_LINE_COUNTS_SQL),
    (holdings.credit_share_by_fund, holdings.CREDIT_SHARE_SQL),
    (holdings.related_party_share_by_fund, holdings.RELATED_PARTY_SHARE_SQL),
    (holdings.issuer_concentration_by_fund, holdings.ISSUER_CONCENTRATION_SQL),
    (holdings.issuer_weight_by_fund, holdings.ISSUER_WEIGHT_SQL),
    (holdings.holdings_features_by_period, holdings.HOLDINGS_FEATURES_BY_PERIOD_SQL),
    (holdings.holdings_features, holdings.HOLDINGS_FEATURES_SQL),
    (holdings.assembled_features, holdings.ASSEMBLED_FEATURES_SQL),
    (holdings.positions_with_keys, holdings.POSITIONS_WITH_KEYS_SQL),
    (holdings.numeric_values, holdings.NUMERIC_VALUES_SQL),
    (holdings.asset_class_flags, holdings.ASSET_CLASS_FLAGS_SQL),
    (holdings.related_flag_values, holdings.RELATED_FLAG_VALUES_SQL),
    (holdings.median_position_by_fund, holdings.MEDIAN_POSITION_SQL),
    (holdings.short_maturity_counts, holdings.SHORT_MATURITY_COUNTS_SQL),
    (holdings.largest_issuer_share_by_fund, holdings.LARGEST_ISSUER_SHARE_SQL),
    (scores.clipped_shares, scores.CLIPPED_SHARES_SQL),
    (scores.log_fund_size, scores.LOG_FUND_SIZE_SQL),
    (scores.filled_concentration, scores.FILLED_CONCENTRATION_SQL),
    (scores.adjustment_orders, scores.ADJUSTMENT_ORDERS_SQL),
    (scores.credit_share_percent, scores.CREDIT_SHARE_PERCENT_SQL),
    (scores.size_and_asset_zscores, scores.SIZE_AND_ASSET_ZSCORES_SQL),
    (scores.inverted_risk_scores, scores.INVERTED_RISK_SCORES_SQL),
    (scores.filled_risk_scores, scores.FILLED_RISK_SCORES_SQL),
    (scores.declared_scores, scores.DECLARED_SCORES_SQL),
    (scores.scored_features, scores.SCORED_FEATURES_SQL),
    (scores.feature_cohort_stats, scores.FEATURE_COHORT_STATS_SQL),
    (ranks.size_score_rank, ranks.SIZE_SCORE_RANK_SQL),
    (ranks.filled_scores, ranks.FILLED_SCORES_SQL),
    (ranks.weighted_profile_scores, ranks.WEIGHTED_PROFILE_SCORES_SQL),
    (ranks.profile_ranks, ranks.PROFILE_RANKS_SQL),
    (ranks.ranked_scores, ranks.RANKED_SCORES_SQL),
    (ranks.normalized_growth_score, ranks.NORMALIZED_GROWTH_SQL),
    (ranks.conservative_rank_by_month, ranks.CONSERVATIVE_RANK_BY_MONTH_SQL),
    (ranks.rank_changes, ranks.RANK_CHANGES_SQL),
    (ranks.rank_stability, ranks.RANK_STABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_top_k_matches_reference_sql_in_order(spark, sf01):
    assert_same_rows(ranks.conservative_top_k(spark, sf01), sf01, ranks.CONSERVATIVE_TOP_K_SQL, ordered=True)
