"""Physical plans: built-in features stay JVM-side, scans are pruned and filtered at the source."""

from pyspark.sql import functions as F

from cohortrank.manifest import shipped_features
from cohortrank.operators.features import feature_table
from cohortrank.plans.common import FUND_KEYS, positions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_has_no_python_and_prunes_columns(spark, sf01):
    src = positions(spark, sf01).where(F.col("period") == "202503")
    plan = _plan(feature_table(src, FUND_KEYS, list(shipped_features())))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,202503)" in plan
    import re

    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("DS_ATIVO" not in s and ",EMISSOR:" not in s for s in schemas)


def test_feature_table_aggregates_partially_before_the_shuffle(spark, sf01):
    plan = _plan(feature_table(positions(spark, sf01), FUND_KEYS, list(shipped_features())))
    assert "partial_max" in plan and "partial_sum" in plan


def test_issuer_count_reuses_the_concentration_aggregate(spark, sf01):
    plan = _plan(feature_table(positions(spark, sf01), FUND_KEYS, list(shipped_features())))
    assert "Expand" not in plan
