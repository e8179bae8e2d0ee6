"""Feature engine on small made-up holdings, including the edge cases of null keys, bad numbers and zero totals."""

import pytest

from cohortrank.functions.flags import CREDIT_CLASSES
from cohortrank.manifest import FeatureSpec, shipped_features
from cohortrank.operators.features import MethodRegistry, combine_datasets, feature_table, issuer_weights

KEYS = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "competencia"]
COLS = "CNPJ_FUNDO_CLASSE string, DENOM_SOCIAL string, competencia string, VL_PATRIM_LIQ {t}, VL_MERC_POS_FINAL {t}, CD_ATIVO string, CPF_CNPJ_EMISSOR string, TP_APLIC string, EMISSOR_LIGADO string"

# Made-up funds F1 and F2 with four position lines.
ROWS = [
    ("F1", "Aurora", "202504", 2500.0, 600.0, "LF22", "BANK", "Debêntures", "N"),
    ("F1", "Aurora", "202504", 2500.0, 150.0, "CRI7", "ROAD", "CRI", "S"),
    ("F1", "Aurora", "202504", 2500.0, 250.0, "ACAO", "MINE", "Ações", "N"),
    ("F2", "Boreal", "202504", 80.0, 40.0, "ACAO", "MINE", "Ações", "S"),
]


def _table(spark, rows, typ="double"):
    if typ == "string":
        rows = [tuple(None if v is None else (str(v) if isinstance(v, float) else v) for v in r) for r in rows]
    return spark.createDataFrame(rows, COLS.format(t=typ))


@pytest.mark.parametrize("typ", ["double", "string"])
def test_shipped_features_on_small_holdings(spark, typ):
    out = feature_table(_table(spark, ROWS, typ), KEYS, list(shipped_features()))
    got = {r["CNPJ_FUNDO_CLASSE"]: r.asDict() for r in out.collect()}
    f1, f2 = got["F1"], got["F2"]
    assert (f1["patrimonio_liq"], f1["total_posicao"], f1["n_ativos"], f1["n_emissores"]) == (2500.0, 1000.0, 3, 3)
    assert f1["log_aum"] == pytest.approx(7.824446, abs=1e-6)
    assert (f1["credito_share"], f1["related_party_share"], f1["issuer_hhi"]) == pytest.approx((0.75, 0.15, 0.445))
    assert f2["log_aum"] == pytest.approx(4.394449, abs=1e-6)
    assert (f2["credito_share"], f2["related_party_share"], f2["issuer_hhi"]) == (0.0, 1.0, 1.0)


def test_edge_cases(spark):
    rows = [
        ("N1", None, "202501", 1.0, 1.0, "A", "E", "CRI", "S"),            # null name: in no group
        ("B1", "bad", "202501", None, None, "A", "E", "CRI", "N"),          # every value missing
        ("C1", "credit", "202501", 10.0, 60.0, "A", "E1", "CRI", "N"),     # credit 60 from E1
        ("C1", "credit", "202501", 10.0, 40.0, "B", "E2", "Ações", "N"),   # other 40 from E2
        ("Z1", "cancel", "202501", 1.0, 10.0, "A", "E1", "CRI", "N"),      # +10 credit from E1
        ("Z1", "cancel", "202501", 1.0, -10.0, "B", "E2", "Ações", "N"),   # -10 other from E2
        ("Q1", "zeros", "202501", -1.0, 0.0, "A", "E1", "CRI", "N"),       # all values 0, NAV -1
        ("Q1", "zeros", "202501", -2.0, 0.0, "B", "E2", "CRI", "N"),
        ("I1", "noissuer", "202501", 5.0, 5.0, "A", None, "CRI", "N"),     # no issuer at all
    ]
    df = _table(spark, rows, "double")
    got = {r["CNPJ_FUNDO_CLASSE"]: r.asDict() for r in feature_table(df, KEYS, list(shipped_features())).collect()}
    assert "N1" not in got
    b = got["B1"]
    assert (b["patrimonio_liq"], b["total_posicao"], b["credito_share"], b["related_party_share"]) == (None, 0.0, None, None)
    c = got["C1"]
    assert c["credito_share"] == pytest.approx(0.6) and c["issuer_hhi"] == pytest.approx(0.52)
    z = got["Z1"]
    assert (z["credito_share"], z["issuer_hhi"]) == (1.0, 1.0)
    q = got["Q1"]
    assert (q["credito_share"], q["related_party_share"], q["issuer_hhi"], q["log_aum"]) == (None, None, 0.0, None)
    i = got["I1"]
    assert (i["n_emissores"], i["issuer_hhi"]) == (0, None)


def test_declaration_order_does_not_change_results(spark):
    df = _table(spark, ROWS)
    specs = list(shipped_features())
    a = feature_table(df, KEYS, specs)
    b = feature_table(df, KEYS, list(reversed(specs))).select(*a.columns)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_unknown_method_and_adjustment_fail(spark):
    df = _table(spark, ROWS)
    with pytest.raises(ValueError, match="unknown feature method"):
        feature_table(df, KEYS, [FeatureSpec("x", "mode", ("CD_ATIVO",))])
    with pytest.raises(ValueError, match="unknown adjustment"):
        feature_table(df, KEYS, [FeatureSpec("x", "max", ("VL_PATRIM_LIQ",), ("sqrt",))])


def test_user_methods(spark):
    from pyspark.sql import functions as F

    reg = (
        MethodRegistry()
        .register_aggregation("count_lines", lambda c: F.count(F.col(c)))
        .register_row_operation("is_asset", lambda c, values: F.col(c).isin(values).cast("int"))
        .register_adjustment("double", lambda x: x * 2)
    )
    specs = [
        FeatureSpec("lines", "count_lines", ("CD_ATIVO",), ("double",)),
        FeatureSpec("a1", "is_asset", ("CD_ATIVO", ["CRI7"])),
    ]
    got = {r[0]: (r["lines"], r["a1"]) for r in feature_table(_table(spark, ROWS), KEYS, specs, reg).collect()}
    assert got == {"F1": (6, 1), "F2": (2, 0)}


def test_dataset_join_rules(spark):
    a = spark.createDataFrame([("F1", 1)], "k string, x long")
    b = spark.createDataFrame([("F2", 2.0)], "k string, y double")
    got = sorted(map(tuple, combine_datasets({"a": a, "b": b, "empty": a.select("k")}, ["k"]).collect()))
    assert got == [("F1", 1, None), ("F2", None, 2.0)]
    with pytest.raises(ValueError, match="declared by datasets"):
        combine_datasets({"a": a, "b": a}, ["k"])
    with pytest.raises(ValueError, match="no dataset declares"):
        combine_datasets({"a": a.select("k")}, ["k"])


def test_issuer_weights_sum_to_one(spark):
    w = issuer_weights(_table(spark, ROWS), KEYS).collect()
    by_fund = {}
    for r in w:
        by_fund.setdefault(r["CNPJ_FUNDO_CLASSE"], 0.0)
        by_fund[r["CNPJ_FUNDO_CLASSE"]] += r["weight"]
    assert by_fund == {"F1": pytest.approx(1.0), "F2": pytest.approx(1.0)}


def test_credit_list_is_the_shipped_one():
    assert CREDIT_CLASSES == ("Debêntures", "Cédula de Crédito", "CRI", "CRA", "Notas Promissórias")


def test_python_aggregate_runs_in_its_own_aggregate(spark):
    import pandas as pd
    from pyspark.sql import functions as F

    @F.pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    reg = MethodRegistry().register_python_aggregation("spread", lambda c: spread(F.col(c).cast("double")))
    specs = [FeatureSpec("value_spread", "spread", ("VL_MERC_POS_FINAL",)), FeatureSpec("n_ativos", "nunique", ("CD_ATIVO",))]
    got = {r[0]: (r["value_spread"], r["n_ativos"]) for r in feature_table(_table(spark, ROWS), KEYS, specs, reg).collect()}
    assert got == {"F1": (450.0, 3), "F2": (0.0, 1)}


def test_two_concentration_features_and_an_issuer_count(spark):
    specs = [FeatureSpec("hhi", "issuer_hhi"), FeatureSpec("hhi_again", "issuer_hhi"), FeatureSpec("issuers", "nunique", ("CPF_CNPJ_EMISSOR",))]
    got = {r[0]: tuple(r)[3:] for r in feature_table(_table(spark, ROWS), KEYS, specs).collect()}
    assert got["F1"] == pytest.approx((0.445, 0.445, 3)) and got["F2"] == (1.0, 1.0, 1)
