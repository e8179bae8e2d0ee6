"""Manifest parsing and validation before any data is read."""

import copy

import pytest

from cohortrank.manifest import SHIPPED_MANIFEST, parse_manifest, parse_profiles, profile_section
from cohortrank.plans.manifest_checks import manifest_checks, validate_manifest
from cohortrank.plans.pipeline import validate_run


def test_shipped_manifest_is_valid():
    findings = validate_manifest(SHIPPED_MANIFEST)
    assert findings and all(f[3] for f in findings)
    m = parse_manifest(SHIPPED_MANIFEST)
    assert list(m.group_keys) == ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "reference_date"]
    assert [s.name for s in m.features["cda"]][:3] == ["patrimonio_liq", "log_aum", "total_posicao"]
    assert [p.name for p in m.profiles] == ["conservative", "balanced", "institutional"]
    assert m.fetch[0].file_name("202501") == "cda_fi_202501.zip"


def test_broken_manifest_is_reported_and_rejected():
    cfg = copy.deepcopy(SHIPPED_MANIFEST)
    cda = cfg["feature"]["feature_registry"]["cda"]
    cda["log_aum"]["adjustment"] = ["log", "sqrt"]
    cda["n_ativos"]["method"] = "mode"
    cfg["feature"]["feature_registry"]["cotas"] = {"n_ativos": {"method": "nunique", "args": ["CD_ATIVO"]}}
    cfg["score"]["size_score"]["type"] = "minmax"
    cfg["profile"] = {}
    bad = {(f[1], f[2]) for f in validate_manifest(cfg) if not f[3]}
    assert ("cda.log_aum", "adjustment_known") in bad
    assert ("cda.n_ativos", "method_known") in bad
    assert ("cotas.n_ativos", "name_unique") in bad
    assert ("size_score", "type_known") in bad
    assert ("*", "non_empty") in bad
    with pytest.raises(ValueError):
        validate_run(cfg)


def test_profile_and_profiles_sections():
    body = {"p": {"description": "text", "a": 0.5, "b": 1}}
    assert parse_profiles(profile_section({"profile": body})) == parse_profiles(profile_section({"profiles": body}))
    assert parse_profiles(profile_section({"profile": body}))[0].weights == (("a", 0.5), ("b", 1.0))


def test_manifest_checks_read_the_landed_columns(spark, sf01):
    rows = manifest_checks(spark, sf01).collect()
    cols = {r["item"]: r for r in rows if r["check"] == "column_present"}
    assert cols["cda.VL_MERC_POS_FINAL"]["ok"] and cols["cda.VL_MERC_POS_FINAL"]["detail"] == "string"
    assert all(r["ok"] for r in rows)
