"""Recommendations and portfolio overlaps against their reference SQL."""

import os
import random

import pytest

from cohortrank.operators import overlap, preferences
from cohortrank.plans import recommendations
from tests.compare import PROJECT_TABLES, assert_same_rows, duck

JOBS = [
    (recommendations.portfolio_overlaps, recommendations.PORTFOLIO_OVERLAPS_SQL),
    (recommendations.customer_recommendations, recommendations.CUSTOMER_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, tables=(*PROJECT_TABLES, "customer"))


def test_overlaps_across_many_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(overlap, "BLOCK", 4)
    monkeypatch.setattr(overlap, "VISITORS", 3)
    r = random.Random(5)
    rows = []
    for i in range(60):
        # One bond is held by every fund, and some funds hold nothing else.
        items = {"bond"} | {f"a{r.randrange(30)}" for _ in range(r.randrange(6))}
        rows += [("202501", f"f{i:02}", a, r.choice([1.0, 5.0, 30.0])) for a in items]
    held = spark.createDataFrame(rows, "scope string, owner string, item string, value double")
    held.selectExpr("scope period", "owner CNPJ_FUNDO_CLASSE", "item CD_ATIVO", "string(value) VL_MERC_POS_FINAL").coalesce(1).write.parquet(str(tmp_path / "fund_positions.parquet"))
    sql = recommendations.PORTFOLIO_OVERLAPS_SQL
    _, want = duck(str(tmp_path), sql.replace("fund_positions", f"read_parquet('{tmp_path}/fund_positions.parquet/*.parquet')"), tables=())
    got = [(x["owner"], x["scope"], x["place"], x["peer"], x["overlap"], x["shared"]) for x in overlap.top_overlaps(held).collect()]
    assert sorted(got) == [(a, b, c, d, pytest.approx(e), f) for a, b, c, d, e, f in sorted(want)]


def test_portfolios_travel_once_unless_their_month_is_large(spark, monkeypatch):
    rows = [(m, f"f{i:02}", ["bond"], [1.0]) for m in ("a", "b") for i in range(40)]
    portfolios = spark.createDataFrame(rows, "scope string, owner string, items array<string>, weights array<double>")
    assert overlap.met(portfolios).count() == len(rows)
    monkeypatch.setattr(overlap, "BLOCK", 20)
    monkeypatch.setattr(overlap, "VISITORS", 10)
    cells = {}
    for r in overlap.met(portfolios).collect():
        visitors, hosts = cells.setdefault((r["scope"], r["block"], r["lot"]), ([], []))
        visitors += [r["owner"]] * r["visits"]
        hosts += [r["owner"]] * r["hosts"]
    pairs = sorted((scope, a, b) for (scope, _, _), (visitors, hosts) in cells.items() for a in visitors for b in hosts)
    assert pairs == [(m, f"f{i:02}", f"f{j:02}") for m in ("a", "b") for i in range(40) for j in range(40)]


def test_recommendations_over_many_lots(spark, monkeypatch):
    rows = [(f"m{i % 2}", f"f{i:03}", float(i % 7), None if i % 5 == 0 else float(-i % 11)) for i in range(90)]
    df = spark.createDataFrame(rows, "month string, fund string, a double, b double")
    weights = [[1, 5], [4, 1], [2, 2]]
    whole = preferences.best_for_weights(df, ["a", "b"], weights, "month", ["fund"], 3).collect()
    monkeypatch.setattr(preferences, "LOT_ROWS", 10)
    monkeypatch.setattr(preferences, "BLOCK_CELLS", 10)
    parts = preferences.best_for_weights(df, ["a", "b"], weights, "month", ["fund"], 3).collect()
    assert sorted(parts) == sorted(whole) and len(whole) == 18
    for w in weights:
        best = sorted((-(w[0] * a + w[1] * (b or 0)), f) for m, f, a, b in rows if m == "m1")[:3]
        assert [(-r["total"], r["fund"]) for r in sorted(whole) if r["weights"] == w and r["month"] == "m1"] == best
    assert preferences.best_for_weights(df, ["a", "b"], [], "month", ["fund"], 3).count() == 0
