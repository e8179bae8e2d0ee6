"""Returns, forecasts and the backtest."""

import os
import statistics

import pytest

from cohortrank.plans import returns
from tests.compare import assert_same_rows

JOBS = [(returns.fund_risk_report, returns.FUND_RISK_REPORT_SQL), (returns.ranking_backtest, returns.RANKING_BACKTEST_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def daily(spark, folder, rows):
    """A made-up table of quotas, one text value per fund and day."""
    full = [(f, d, q, d[:7].replace("-", ""), "2026-01-01") for f, d, q in rows]
    spark.createDataFrame(full, "CNPJ_FUNDO_CLASSE string, DT_COMPTC string, VL_QUOTA string, period string, reference_date string").write.mode("overwrite").parquet(f"{folder}/fund_daily.parquet")
    return str(folder)


def quotas(months, level=1.0, days=range(1, 20)):
    """Quotas of steady and of restless funds."""
    rows = []
    for f in range(12):
        q = level
        for m in range(1, months + 1):
            for d in days:
                q *= 1 + 0.001 * (f - 3) + 0.0005 * ((d * (f + 3) + m) % 17 - 8)
                rows.append((f"f{f:02}", f"2025-{m:02}-{d:02}", repr(q)))
    return rows


def test_forecasts_use_earlier_days_only_and_beat_the_mean(spark, tmp_path):
    rows = quotas(6)
    full = {(r[0], r["month"]): r for r in returns.sharpe_forecast(spark, daily(spark, tmp_path / "a", rows), str(tmp_path / "model")).collect()}
    assert len(full) == 12 * 7 and {m for _, m in full} == {f"2025{m:02}" for m in range(1, 8)}
    assert all((r["predicted"] is None) == (m in ("202501", "202502")) and (r["sharpe"] is None) == (m == "202507") for (_, m), r in full.items())
    assert spark.read.parquet(str(tmp_path / "model")).count() == 7
    cut = [r for r in rows if r[1] < "2025-05"]
    for r in returns.sharpe_forecast(spark, daily(spark, tmp_path / "b", cut)).collect():
        assert r["predicted"] == pytest.approx(full[r[0], r["month"]]["predicted"])
    errors, plain = [], []
    for (_, m), r in full.items():
        if r["predicted"] is not None and r["sharpe"] is not None:
            errors.append(abs(r["predicted"] - r["sharpe"]))
            plain.append(abs(statistics.fmean(x["sharpe"] for (_, n), x in full.items() if n < m) - r["sharpe"]))
    assert sum(errors) < sum(plain)


def test_funds_without_ratios_are_forecast_too(spark, tmp_path):
    rows = [("f1", "2025-12-30", "1.0"), ("f2", "2025-12-30", "x")]
    got = returns.sharpe_forecast(spark, daily(spark, tmp_path, rows)).collect()
    assert sorted(tuple(r) for r in got) == [("f1", "202601", None, 0.0), ("f2", "202601", None, 0.0)]
