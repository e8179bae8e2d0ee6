"""Look-through credit shares against a brute-force fixed point on made-up funds of funds."""

import pytest

from cohortrank.operators import lookthrough
from cohortrank.operators.lookthrough import lookthrough_credit_share

COLS = "CNPJ_FUNDO_CLASSE string, period string, CPF_CNPJ_EMISSOR string, VL_MERC_POS_FINAL string, TP_APLIC string"


def _brute(rows, iterations=200):
    funds = {(f, p) for f, p, *_ in rows}
    t, c, edges = {}, {}, {}
    for f, p, issuer, v, cls in rows:
        try:
            v = float(v)
        except (TypeError, ValueError):
            v = 0.0
        t[(f, p)] = t.get((f, p), 0.0) + v
        if issuer is not None and (issuer, p) in funds and issuer != f:
            edges[(f, p, issuer)] = edges.get((f, p, issuer), 0.0) + v
        elif cls in ("CRI", "Debêntures"):
            c[(f, p)] = c.get((f, p), 0.0) + v
    s = {k: min(max(c.get(k, 0.0) / t[k], 0.0), 1.0) for k in funds}
    for _ in range(iterations):
        s = {
            k: min(max((c.get(k, 0.0) + sum(w * s[(g, k[1])] for (f, p, g), w in edges.items() if (f, p) == k)) / t[k], 0.0), 1.0)
            for k in funds
        }
    return s


def test_lookthrough_matches_fixed_point(spark):
    # Made-up chain: A holds B and cash, B holds C and a debenture, C holds credit only; D and A hold each other.
    rows = [
        ("A", "202501", "B", "50", "Cotas"), ("A", "202501", None, "50", "Caixa"), ("A", "202501", "D", "10", "Cotas"),
        ("B", "202501", "C", "40", "Cotas"), ("B", "202501", "E1", "60", "Debêntures"),
        ("C", "202501", "E2", "30", "CRI"), ("C", "202501", "E3", "x", "CRI"),
        ("D", "202501", "A", "20", "Cotas"), ("D", "202501", "E4", "80", "Ações"),
        ("B", "202502", "C", "40", "Cotas"), ("B", "202502", "E1", "60", "Ações"),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = {(r[0], r[1]): r for r in lookthrough_credit_share(df, ("CRI", "Debêntures"), tolerance=1e-12).collect()}
    want = _brute(rows)
    for k, v in want.items():
        assert got[k]["lookthrough_credit_share"] == pytest.approx(v, abs=1e-9), k
    assert got[("B", "202502")]["lookthrough_credit_share"] == pytest.approx(0.0)
    assert got[("A", "202501")]["direct_credit_share"] == 0.0
    assert got[("A", "202501")]["fund_holdings_share"] == pytest.approx(60 / 110)


def test_a_ring_that_never_settles_leaves_other_funds_their_share(spark, monkeypatch):
    monkeypatch.setattr(lookthrough, "PATIENCE", 8)
    # Made-up funds: A and B are short of each other, and D holds E, which holds bonds.
    rows = [
        ("A", "202501", "B", "-200", "Cotas"), ("A", "202501", "E1", "150", "CRI"), ("A", "202501", None, "150", "Caixa"),
        ("B", "202501", "A", "-200", "Cotas"), ("B", "202501", "E1", "150", "CRI"), ("B", "202501", None, "150", "Caixa"),
        ("D", "202501", "E", "50", "Cotas"), ("D", "202501", None, "50", "Caixa"), ("E", "202501", "E2", "70", "CRI"),
    ]
    got = {r[0]: r for r in lookthrough_credit_share(spark.createDataFrame(rows, COLS), ("CRI",)).collect()}
    assert not got["A"]["settled"] and got["A"]["lookthrough_credit_share"] is None
    assert got["D"]["settled"] and got["D"]["lookthrough_credit_share"] == pytest.approx(0.5)
