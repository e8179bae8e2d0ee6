"""The stage commands end to end on small made-up landed holdings."""

import os
import tempfile

import yaml

from cohortrank.cli import run
from cohortrank.manifest import SHIPPED_MANIFEST
from cohortrank.sources.tables import write_partitioned


def test_build_score_and_profile_commands(spark):
    folder = tempfile.mkdtemp()
    manifest = os.path.join(folder, "manifest.yaml")
    with open(manifest, "w", encoding="utf-8") as fh:
        yaml.safe_dump(SHIPPED_MANIFEST, fh, allow_unicode=True)
    # Made-up landed holdings of three funds.
    rows = [
        ("F1", "Fund A", "2026-01-12", "1000.0", "600.0", "A1", "E1", "CRI", "N", "202501"),
        ("F1", "Fund A", "2026-01-12", "1000.0", "400.0", "A2", "E2", "Ações", "S", "202501"),
        ("F2", "Fund B", "2026-01-12", "500.0", "500.0", "A3", "E1", "CRI", "N", "202501"),
        ("F3", "Fund C", "2026-01-12", "50.0", "50.0", "A4", None, "Ações", "N", "202502"),
    ]
    cols = "CNPJ_FUNDO_CLASSE string, DENOM_SOCIAL string, reference_date string, VL_PATRIM_LIQ string, VL_MERC_POS_FINAL string, CD_ATIVO string, CPF_CNPJ_EMISSOR string, TP_APLIC string, EMISSOR_LIGADO string, period string"
    write_partitioned(spark.createDataFrame(rows, cols), os.path.join(folder, "landed", "cda"))
    feats, scored, ranked = (os.path.join(folder, n) for n in ("features.parquet", "scored.csv", "ranked.parquet"))
    assert run(["build", "--manifest", manifest, "--input-dir", os.path.join(folder, "landed"), "--output", feats]) == 0
    assert run(["score", "--manifest", manifest, "--input", feats, "--output", scored]) == 0
    assert run(["profile-score", "--manifest", manifest, "--input", scored, "--output", ranked]) == 0
    out = {r["CNPJ_FUNDO_CLASSE"]: r for r in spark.read.parquet(ranked).collect()}
    assert set(out) == {"F1", "F2", "F3"}
    assert sorted(r["rank_conservative"] for r in out.values()) == [0, 1, 2]
    assert out["F3"]["rank_conservative"] == 0
    assert run(["score", "--manifest", manifest, "--input", os.path.join(folder, "missing.parquet"), "--output", scored]) == 1
