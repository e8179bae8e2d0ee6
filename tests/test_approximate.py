"""Approximate jobs stay within their stated error against exact answers."""

import bisect

from pyspark.sql import functions as F

from cohortrank.plans import holdings, ranks
from cohortrank.plans.common import score_rows


def test_deciles_hold_their_rank_bounds(spark, sf01):
    got = ranks.conservative_deciles(spark, sf01).collect()
    df = score_rows(spark, sf01)
    from cohortrank.operators.ranking import weighted_score

    scored = df.select("competencia", weighted_score(df, ranks.CONSERVATIVE.weights).alias("s")).where(F.col("s").isNotNull())
    by_month = {}
    for r in scored.collect():
        by_month.setdefault(r["competencia"], []).append(r["s"])
    assert {r["competencia"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["competencia"]])
        n = len(values)
        at_most = bisect.bisect_right(values, r["value"])
        assert r["value"] in values
        assert (r["quantile"] - 0.01) * n <= at_most <= (r["quantile"] + 0.01) * n + 1


def test_approximate_distinct_counts_within_five_percent(spark, sf01):
    approx = {tuple(r[:3]): r for r in holdings.approx_distinct_assets_and_issuers(spark, sf01).collect()}
    exact = {tuple(r[:3]): r for r in holdings.distinct_assets_and_issuers(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        for ea, aa in (("n_ativos", "n_ativos_approx"), ("n_emissores", "n_emissores_approx")):
            assert abs(a[aa] - e[ea]) <= max(1, 0.05 * e[ea])
            if e[ea] == 0:
                assert a[aa] == 0


def test_approximate_counts_hold_no_more_than_the_values(spark):
    rows = [("a", "x"), ("a", "x"), ("a", ""), ("a", None), ("b", None), ("c", "")]
    got = spark.createDataFrame(rows, "k string, v string").groupBy("k").agg(holdings.approx_nunique("v", 0.01).alias("n"))
    assert {tuple(r) for r in got.collect()} == {("a", 2.0), ("b", 0.0), ("c", 1.0)}
    size = spark.createDataFrame(rows, "k string, v string").groupBy("k").agg(F.length(holdings.distinct_sketch("v", 0.01)).alias("n"))
    assert max(r["n"] for r in size.collect()) < 100
