"""From a manifest's addresses to the ranking, month by month and after stops."""

import io
import os
import zipfile

import pytest
import yaml

from cohortrank.cli import run
from cohortrank.manifest import SHIPPED_MANIFEST
from cohortrank.plans import monthly
from cohortrank.plans.download import download_and_land
from cohortrank.sources import versions
from cohortrank.sources.fetch import LISTED_SCHEMA
from cohortrank.sources.tables import read_partitioned

HEADER = "CNPJ_FUNDO_CLASSE;DENOM_SOCIAL;VL_PATRIM_LIQ;VL_MERC_POS_FINAL;CD_ATIVO;CPF_CNPJ_EMISSOR"


def archive(text, name="holdings.csv"):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(name, text.encode("latin-1"))
    return out.getvalue()


def holdings(funds, extra="", seed=0):
    """Made-up holdings of a few funds, two lines each."""
    lines = [f"F{i};Fund {i};{100 * (i + 1 + seed)};{v};A{i * j};E{j}{extra and ';Longo'}" for i in range(funds) for j, v in enumerate((10 + i + seed, 5 * i - 3))]
    return archive("\n".join([HEADER + extra, *lines]) + "\n")


def test_downloads_report_every_archive(spark, tmp_path):
    files = {1: holdings(2), 2: b"<html>gone</html>", 3: archive("x", "readme.txt"), 5: archive(HEADER + "\n"), 6: holdings(3)[:150]}
    for i, content in files.items():
        (tmp_path / f"{i}.zip").write_bytes(content)
    rows = [(i, "cda", f"20250{i}", f"{i}.zip", f"file://{tmp_path}/{i}.zip") for i in range(1, 7)]
    got = {r["archive_id"]: r for r in download_and_land(spark.createDataFrame(rows, LISTED_SCHEMA), str(tmp_path / "out"), "2026-01-12", retries=0).collect()}
    assert {i: (r["status"], r["n_lines"]) for i, r in got.items()} == {
        1: ("ok", 4), 2: ("unreadable", None), 3: ("no_csv", None), 4: ("failed", None), 5: ("ok", 0), 6: ("unreadable", None)
    }
    assert all(r["n_bytes"] == (len(files[i]) if i in files else None) and (r["sha256"] is None) == (i == 4) for i, r in got.items())
    assert read_partitioned(spark, str(tmp_path / "out" / "cda")).count() == 4


def test_one_command_from_manifest_to_ranking(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(holdings(3))
    (tmp_path / "b.zip").write_bytes(archive("CNPJ_FUNDO_CLASSE;NR_COTST\nF0;7\nF9;3\n"))
    features = {"cda": SHIPPED_MANIFEST["feature"]["feature_registry"]["cda"], "cotas": {"max_holders": {"method": "max", "args": ["NR_COTST"]}}}
    fetch = {ds: {"archives": [{"period": "202501", "url": f"file://{tmp_path}/{f}"}]} for ds, f in (("cda", "a.zip"), ("cotas", "b.zip"))}
    fetch["cda"]["archives"].append({"period": "202502", "url": f"file://{tmp_path}/missing.zip"})
    cfg = SHIPPED_MANIFEST | {"fetch": fetch, "feature": {"group_keys": ["CNPJ_FUNDO_CLASSE", "period"], "feature_registry": features}}
    (tmp_path / "m.yaml").write_text(yaml.safe_dump(cfg, allow_unicode=True), encoding="utf-8")
    command = ["run", "--manifest", str(tmp_path / "m.yaml"), "--output-dir", str(tmp_path / "out"), "--cohort", "period"]
    assert run(command) == 0
    ranked = {r["CNPJ_FUNDO_CLASSE"]: r for r in versions.read_published(spark, str(tmp_path / "out" / "features_profile_scored")).collect()}
    assert set(ranked) == {"F0", "F1", "F2", "F9"} and ranked["F0"]["max_holders"] == 7 and ranked["F9"]["rank_balanced"] == 0
    # The filings have no asset class: no line is credit.
    assert [ranked[f]["credito_share"] for f in ("F0", "F1", "F2", "F9")] == [0.0, 0.0, 0.0, None]
    bad = dict(cfg, profile={})
    (tmp_path / "m.yaml").write_text(yaml.safe_dump(bad, allow_unicode=True), encoding="utf-8")
    assert run([*command[:4], str(tmp_path / "other"), *command[5:]]) == 1 and not os.path.exists(tmp_path / "other")


def test_months_are_added_and_replaced_alone(spark, tmp_path):
    def table(rows):
        return spark.createDataFrame([(i, "cda", p, f"{i}.zip", c) for i, (p, c) in enumerate(rows)], "archive_id long, dataset string, period string, file_name string, content binary")

    def history():
        return {(r["CNPJ_FUNDO_CLASSE"], r["period"]): tuple(r) for r in monthly.ranking_history(spark, store).collect()}

    store = str(tmp_path / "store")
    assert history() == {}
    old, new = ("202501", holdings(4)), ("202502", holdings(5, extra=";TP_PRAZO"))
    monthly.run_month(spark, table([old, new]), store, "202501")
    first = history()
    files = sorted(os.listdir(f"{store}/ranking/period=202501"))
    monthly.run_month(spark, table([old, new]), store, "202502")
    both = history()
    assert len(first) == 4 and len(both) == 9 and first.items() <= both.items()
    assert files == sorted(os.listdir(f"{store}/ranking/period=202501"))
    assert both["F0", "202501"][2] == 0 and both["F0", "202502"][2] == 2
    monthly.run_month(spark, table([old, new]), store, "202502")
    assert history() == both
    monthly.run_month(spark, table([("202502", holdings(2, seed=5))]), store, "202502")
    assert {k for k in history() if k[1] == "202502"} == {("F0", "202502"), ("F1", "202502")} and first.items() <= history().items()


def test_a_stopped_write_leaves_the_old_version_in_force(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(RuntimeError):
        versions.read_published(spark, path)
    assert versions.publish(spark.range(3), path).count() == 3
    broken = spark.range(5).selectExpr("if(id = 4, raise_error('stop'), id) id")
    with pytest.raises(Exception, match="stop"):
        versions.publish(broken, path)
    assert versions.read_published(spark, path).count() == 3
    versions.publish(spark.range(7), path)
    old, new = versions.published_versions(spark, path)
    assert versions.read_published(spark, path).count() == 7 and versions.read_published(spark, path, old).count() == 3
