"""Cohort z-scores, profile scores and dense ranks on small made-up tables; ordinal operators against brute force."""

import random

import numpy as np
import pytest

from cohortrank.manifest import ProfileSpec, ScoreSpec, parse_profiles, profile_section
from cohortrank.operators.ordinal import approx_percentile_position, dense_rank_desc, dense_rank_desc_many, exact_median
from cohortrank.operators.ranking import profile_ranking, top_k
from cohortrank.operators.scoring import score_layers, score_table

FEATS = "CNPJ_FUNDO_CLASSE string, DENOM_SOCIAL string, competencia string, log_aum double, n_ativos long, credito_share double"


def _features(spark):
    # Made-up funds: three in 202506, one alone in 202507.
    rows = [("P", "Pine", "202506", 1.0, 4, 0.2), ("Q", "Quartz", "202506", 2.0, 9, 0.4), ("R", "River", "202506", 6.0, 2, 0.9), ("S", "Stone", "202507", 3.0, 1, 0.5)]
    return spark.createDataFrame(rows, FEATS)


def test_zscores_of_small_cohorts(spark):
    specs = [ScoreSpec("size_score", "log_aum"), ScoreSpec("credit_risk_score", "credito_share", adjustments=("invert",))]
    got = {r[0]: r for r in score_table(_features(spark), specs, "competencia").collect()}
    assert [got[f]["size_score"] for f in "PQR"] == pytest.approx([-0.755929, -0.377964, 1.133893], abs=1e-5)
    assert [got[f]["credit_risk_score"] for f in "PQR"] == pytest.approx([0.832050, 0.277350, -1.109400], abs=1e-5)
    assert got["S"]["size_score"] is None and got["S"]["credit_risk_score"] is None


def test_constant_cohort_is_zero_and_absent_feature_is_null(spark):
    rows = [(f"F{i}", "n", "202411", 0.1, 3, 0.1) for i in range(3)] + [("G", "n", "202412", 1.0, 1, None)]
    df = spark.createDataFrame(rows, FEATS)
    specs = [ScoreSpec("s", "credito_share"), ScoreSpec("absent", "liquidez", adjustments=("invert", "coalesce")),
             ScoreSpec("c", "credito_share", adjustments=("invert", "coalesce"))]
    got = {r[0]: r for r in score_table(df, specs, "competencia").collect()}
    assert [got[f"F{i}"]["s"] for i in range(3)] == [0.0, 0.0, 0.0]
    assert all(r["absent"] is None for r in got.values())
    assert got["G"]["s"] is None and got["G"]["c"] == 0.0


def test_score_rules(spark):
    with pytest.raises(ValueError, match="unknown type"):
        score_table(_features(spark), [ScoreSpec("x", "log_aum", type="minmax")], "competencia")
    with pytest.raises(ValueError, match="cycle"):
        score_layers([ScoreSpec("a", "b"), ScoreSpec("b", "a")], [])
    layers = score_layers([ScoreSpec("stability", "size"), ScoreSpec("size", "log_aum")], [])
    assert [[s.name for s in layer] for layer in layers] == [["size"], ["stability"]]


SCORES = "CNPJ_FUNDO_CLASSE string, DENOM_SOCIAL string, competencia string, size_score double, diversification_score double"


def test_profile_scores_and_global_ranks(spark):
    rows = [("U", "Umber", "202506", 3.0, -1.0), ("V", "Violet", "202506", 0.0, 2.0), ("W", "White", "202507", 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCORES)
    cfg = {"large": {"size_score": 0.6, "diversification_score": 0.4}, "spread": {"size_score": 0.1, "diversification_score": 0.9}}
    for section in ("profile", "profiles"):
        profiles = parse_profiles(profile_section({section: cfg}))
        got = {r[0]: r for r in profile_ranking(df, profiles).collect()}
        assert [got[f]["score_large"] for f in "UVW"] == pytest.approx([1.4, 0.8, 1.0])
        assert [got[f]["rank_large"] for f in "UVW"] == [1, 3, 2]
        assert [got[f]["score_spread"] for f in "UVW"] == pytest.approx([-0.6, 1.8, 1.0])
        assert [got[f]["rank_spread"] for f in "UVW"] == [3, 1, 2]


def test_null_metric_ranks_zero_and_missing_metrics_score_zero(spark):
    rows = [("A", "a", "1", 2.0, 0.0), ("B", "b", "1", None, 0.0), ("C", "c", "1", 2.0, 0.0), ("D", "d", "1", 1.0, 0.0)]
    df = spark.createDataFrame(rows, SCORES)
    out = profile_ranking(df, [ProfileSpec("p", (("size_score", 1.0), ("diversification_score", 0.0))), ProfileSpec("none", (("liquidity", 1.0),))])
    got = {r[0]: r for r in out.collect()}
    assert [got[k]["rank_p"] for k in "ABCD"] == [1, 0, 1, 2]
    assert {got[k]["score_none"] for k in "ABCD"} == {0.0} and {got[k]["rank_none"] for k in "ABCD"} == {1}
    with pytest.raises(ValueError, match="empty"):
        profile_ranking(df, [])
    top = top_k(out, "rank_p", ["CNPJ_FUNDO_CLASSE"], 10).collect()
    assert [r[0] for r in top] == ["A", "C", "D"]


def _brute_dense(values, groups):
    out = []
    for v, g in zip(values, groups):
        if v is None:
            out.append(0)
            continue
        bigger = {w for w, h in zip(values, groups) if h == g and w is not None and w > v}
        out.append(1 + len(bigger))
    return out


@pytest.mark.parametrize("local_limit", [0, 10_000])
def test_dense_rank_paths_match_brute_force(spark, local_limit):
    rnd = random.Random(7)
    # Made-up scores with heavy ties (one value holds a third of the rows), nulls and -0.0.
    vals = [rnd.choice([0.5, 0.5, 0.5, -0.0, 0.0, None, round(rnd.uniform(-1, 1), 2)]) for _ in range(600)]
    groups = [rnd.choice(["m1", "m1", "m2", "m3"]) for _ in vals]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(zip(groups, vals))], "id long, g string, s double")
    glob = {r["id"]: r["r"] for r in dense_rank_desc(df, "s", "r", local_limit=local_limit).collect()}
    part = {r["id"]: r["r"] for r in dense_rank_desc(df, "s", "r", ["g"], local_limit=local_limit).collect()}
    assert [glob[i] for i in range(len(vals))] == _brute_dense(vals, ["all"] * len(vals))
    assert [part[i] for i in range(len(vals))] == _brute_dense(vals, groups)
    both = df.withColumn("t", -df["s"])
    many = {r["id"]: (r["r1"], r["r2"]) for r in dense_rank_desc_many(both, {"r1": "s", "r2": "t"}, ["g"], local_limit=local_limit).collect()}
    neg = [None if v is None else -v for v in vals]
    assert [many[i] for i in range(len(vals))] == list(zip(_brute_dense(vals, groups), _brute_dense(neg, groups)))


def test_distributed_rank_sorts_values_in_range_partitions(spark):
    """Only the per-partition totals (one row per range partition) meet in a single partition."""
    df = spark.range(1000).selectExpr("id", "cast(id % 37 as double) as s")
    lines = dense_rank_desc(df, "s", "r", local_limit=0)._jdf.queryExecution().executedPlan().toString().splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) <= 1
    for i in single:
        assert "HashAggregate(keys=[__pid" in lines[i + 1]


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(20):
        n = 1 if g == 0 else rnd.randint(0, 40) if g != 1 else 400  # group 1 is a hot group
        for _ in range(n):
            rows.append((f"g{g}", rnd.choice([None, 1.0, 2.0, round(rnd.uniform(0, 100), 1)])))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "x", "m").collect()}
    for g in {r[0] for r in rows}:
        xs = [x for k, x in rows if k == g and x is not None]
        if xs:
            assert got[g] == pytest.approx(float(np.median(xs)))
        else:
            assert g not in got


def test_approx_percentile_within_tolerance(spark):
    rnd = random.Random(11)
    vals = [None if rnd.random() < 0.05 else rnd.choice([0.0, 0.0, rnd.gauss(0, 1)]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, s double")
    got = {r["id"]: r["p"] for r in approx_percentile_position(df, "s", "p").collect()}
    clean = sorted(v for v in vals if v is not None)
    import bisect

    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            exact = bisect.bisect_left(clean, v) / len(clean)
            assert abs(got[i] - exact) <= 0.01


def test_salted_rank_join_matches_brute_force(spark, monkeypatch):
    import cohortrank.operators.ordinal as ordinal

    monkeypatch.setattr(ordinal, "HOT_MIN_ROWS", 1)
    rnd = random.Random(5)
    # Made-up scores where 0.5 holds about a third of the rows.
    vals = [rnd.choice([0.5, None, round(rnd.uniform(-1, 1), 3), 0.5, 0.5, round(rnd.uniform(-1, 1), 3)]) for _ in range(900)]
    groups = [rnd.choice(["m1", "m2"]) for _ in vals]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(zip(groups, vals))], "id long, g string, s double")
    out = ordinal.dense_rank_desc(df, "s", "r", ["g"], local_limit=0)
    got = {r["id"]: r["r"] for r in out.collect()}
    assert len(got) == len(vals)
    assert [got[i] for i in range(len(vals))] == _brute_dense(vals, groups)
    assert "__salt" not in " ".join(out.columns)


def test_previous_month_rank_ignores_copies(spark, tmp_path):
    from cohortrank.plans import ranks

    cols = "CNPJ_FUNDO_CLASSE string, DENOM_SOCIAL string, competencia string, size_score double, diversification_score double, issuer_diversification_score double, credit_risk_score double, governance_risk_score double, concentration_risk_score double"
    # Made-up score rows: fund A in two months, its second month filed twice (a copy); fund B once per month.
    rows = [
        ("A", "a", "202501", 1.0, 1, 1, 1, 1, 1), ("A", "a", "202502", 0.0, 0, 0, 0, 0, 0), ("A", "a", "202502", 0.0, 0, 0, 0, 0, 0),
        ("B", "b", "202501", 2.0, 2, 2, 2, 2, 2), ("B", "b", "202502", 3.0, 3, 3, 3, 3, 3),
    ]
    rows = [tuple(float(v) if i >= 3 else v for i, v in enumerate(r)) for r in rows]
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "score_rows.parquet"))
    got = sorted(tuple(r) for r in ranks.rank_changes(spark, str(tmp_path)).collect())
    assert got == [
        ("A", "a", "202501", 2, None, None), ("A", "a", "202502", 2, 2, 0), ("A", "a", "202502", 2, 2, 0),
        ("B", "b", "202501", 1, None, None), ("B", "b", "202502", 1, 1, 0),
    ]
