"""Restated rankings, changed lines, spans of months and the streamed ranking."""

import os

import pytest

from cohortrank.operators.changes import changed_lines
from cohortrank.plans import deliveries, spans
from cohortrank.plans.common import positions
from cohortrank.plans.deliveries import publish_ranking, restatement
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(deliveries.ranking_restatement(spark, data_dir), data_dir, deliveries.RANKING_RESTATEMENT_SQL)


def test_publishing_the_same_lines_again_changes_nothing(spark, sf01, tmp_path):
    lines = positions(spark, sf01).where("period < '202504'")
    same = restatement(publish_ranking(lines, str(tmp_path / "r")), publish_ranking(lines, str(tmp_path / "r")))
    assert same.where("not (old_score <=> new_score and old_rank <=> new_rank)").count() == 0


def test_changed_lines_count_copies_and_tell_nulls_apart(spark):
    old = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("d", "e")], "x string, y string")
    new = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), ("b", "c"), ("f", "g")], "x string, y string")
    want = {("a", None, 2, 1), (None, "a", 1, 2), ("d", "e", 1, 0), ("f", "g", 0, 1)}
    assert {tuple(r) for r in changed_lines(old, new, ["x", "y"]).collect()} == want
    assert {tuple(r) for r in changed_lines(new, old, ["x", "y"]).collect()} == {(a, b, d, c) for a, b, c, d in want}
    assert changed_lines(old, old, ["x", "y"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_holdings_stay_within_their_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, exact = duck(data_dir, """
        WITH p AS (SELECT DISTINCT CNPJ_FUNDO_CLASSE AS f, period AS p FROM fund_positions)
        SELECT a.f, a.p, b.p, COUNT(DISTINCT CD_ATIVO), COUNT(DISTINCT CPF_CNPJ_EMISSOR) FROM p a JOIN p b ON a.f = b.f AND a.p <= b.p
        JOIN fund_positions ON CNPJ_FUNDO_CLASSE = a.f AND period BETWEEN a.p AND b.p GROUP BY ALL""")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in spans.distinct_holdings_by_span(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for *key, assets, issuers in exact:
        for estimate, n in zip(got[tuple(key)], (assets, issuers)):
            assert abs(estimate - n) <= (max(1, 0.05 * n) if n else 0)
