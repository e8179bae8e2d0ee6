"""Ingest jobs over downloaded filing archives: member scan, parsing, statuses and landing.

Landed layout under an output folder::

    <out>/<dataset>/period=<YYYYMM>/part-*.parquet   all-string rows, period and reference_date
    <out>/_status/                                     one row per archive: ok, or failed with reason
    <out>/_malformed/                                  one row per dropped line with its reason

Landing writes each dataset in dynamic partition-overwrite mode, so a run replaces only
the periods it fetched, a re-run replaces them again instead of appending, and a
dataset with no readable archive gets no directory.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.manifest import parse_fetch
from cohortrank.plans.common import read_table
from cohortrank.session import path_exists, run_folder
from cohortrank.sources.archives import (
    run_date,
    OK,
    archive_status,
    dataset_columns,
    decode_archives,
    landed_dataset,
    malformed_lines,
    parsed_lines,
)
from cohortrank.sources.tables import read_partitioned, write_partitioned

log = logging.getLogger(__name__)

HOLDINGS = "cda"
QUOTAS = "cotas"
DEFAULT_REFERENCE_DATE = "2026-01-12"


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_archives")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: the CSV member ingest reads, its uncompressed size, and whether the ZIP opens."""
    status = archive_status(decode_archives(archives(spark, data_dir)))
    return status.select("archive_id", "member_name", "member_bytes", "readable")


def parsed_holdings_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surviving line of the holdings archives, with archive id and physical line number."""
    decoded = decode_archives(archives(spark, data_dir))
    return parsed_lines(decoded, HOLDINGS).drop("dataset", "period")


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that archive parsing drops, with the reason."""
    return malformed_lines(decode_archives(archives(spark, data_dir)))


def ingest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: 'ok', 'unreadable' or 'no_csv', and the surviving line count of ok ones."""
    status = archive_status(decode_archives(archives(spark, data_dir)))
    _log_failures(status)
    return status.select("archive_id", "dataset", "period", "status", "n_lines")


def _log_failures(status: DataFrame) -> None:
    for r in status.where(F.col("status") != OK).select("archive_id", "dataset", "period", "status").toLocalIterator():
        log.warning("skipped archive %s (%s %s): %s", r["archive_id"], r["dataset"], r["period"], r["status"])


def land_archives(
    spark: SparkSession,
    archive_table: DataFrame,
    out_dir: str,
    reference_date: str | None = None,
    periods: Sequence[str] | None = None,
    datasets: Sequence[str] | None = None,
) -> dict[str, str]:
    """Land every ok archive into period-partitioned datasets under ``out_dir``.

    Returns the path of each landed dataset.  Failed archives are logged and recorded in
    ``_status`` with their reason; dropped lines are recorded in ``_malformed``.
    """
    reference_date = run_date(reference_date)
    if periods is not None:
        archive_table = archive_table.where(F.col("period").isin(list(periods)))
    if datasets is not None:
        archive_table = archive_table.where(F.col("dataset").isin(list(datasets)))
    decoded = decode_archives(archive_table)
    status = archive_status(decoded)
    status_out = status.withColumns(
        {
            "outcome": F.when(F.col("status") == OK, F.lit("ok")).otherwise(F.lit("failed")),
            "reason": F.when(F.col("status") != OK, F.col("status")),
        }
    )
    by_period = status_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "period")
    by_period.parquet(f"{out_dir}/_status")
    dropped = status.select("archive_id", "dataset", "period").join(malformed_lines(decoded), "archive_id")
    by_period = dropped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "period")
    by_period.parquet(f"{out_dir}/_malformed")
    # Fetched again without a dropped line: the earlier run's report of the period is emptied.
    for r in status.groupBy("dataset", "period").agg(F.sum("n_dropped").alias("n")).where("coalesce(n, 0) = 0").collect():
        folder = f"{out_dir}/_malformed/dataset={r['dataset']}/period={r['period']}"
        if path_exists(spark, folder):
            dropped.drop("dataset", "period").limit(0).write.mode("overwrite").parquet(folder)
    _log_failures(status)
    # Bounded by the fetched periods: those whose archives opened but hold no line.
    lines = status.where(F.col("status") == OK).groupBy("dataset", "period").agg(F.sum("n_lines").alias("n"))
    emptied = lines.where("coalesce(n, 0) = 0 and period is not null").collect()
    paths = {}
    for ds, columns in sorted(dataset_columns(decoded).items()):
        path = f"{out_dir}/{ds}"
        rows = landed_dataset(decoded, ds, reference_date, columns=columns)
        write_partitioned(rows, path)
        for r in emptied:
            if r["dataset"] == ds:
                rows.drop("period").limit(0).write.mode("overwrite").parquet(f"{path}/period={r['period']}")
        paths[ds] = path
    return paths


def fetch_filings(
    spark: SparkSession, data_dir: str, reference_date: str = DEFAULT_REFERENCE_DATE, out_dir: str | None = None
) -> DataFrame:
    """Land holdings and daily-quota archives and return the landed holdings dataset."""
    out = out_dir or run_folder(spark, "landed")
    paths = land_archives(spark, archives(spark, data_dir), out, reference_date)
    if HOLDINGS not in paths:
        raise FileNotFoundError("no readable holdings archive was landed")
    return stamped_order(read_partitioned(spark, paths[HOLDINGS]))


def stamped_order(df: DataFrame) -> DataFrame:
    """Source columns first, then period and reference_date."""
    tail = ["period", "reference_date"]
    return df.select(*[c for c in df.columns if c not in tail], *tail)


def periods_2025() -> list[str]:
    return [f"2025{m:02d}" for m in range(1, 13)]


# Archive names of one delivery lot per dataset and month.
LOT_MANIFEST: dict = {
    HOLDINGS: {"base_url": "", "periods": periods_2025(), "filename_template": "cda_fi_{period}_lote000.zip"},
    QUOTAS: {"base_url": "", "periods": periods_2025(), "filename_template": "inf_diario_fi_{period}_lote000.zip"},
}


def expected_archives(spark: SparkSession, fetch_section: Mapping) -> DataFrame:
    """One row per dataset and period of a manifest's fetch section, with the expanded file name."""
    rows = [(d.name, p, d.file_name(p)) for d in parse_fetch(fetch_section) for p in d.periods]
    return spark.createDataFrame(rows, "dataset string, period string, file_name string")


def manifest_statuses(
    spark: SparkSession,
    data_dir: str,
    fetch_section: Mapping | None = None,
    reference_date: str = DEFAULT_REFERENCE_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Expand a manifest into archive names, land the ok ones, and report one status per dataset and period."""
    fetch_section = fetch_section or LOT_MANIFEST
    wanted = expected_archives(spark, fetch_section)
    table = archives(spark, data_dir)
    # The archive used for a name is the latest fetched row with that exact dataset, period and name.
    # The manifest's names are a short literal table; broadcasting it keeps archive bytes from shuffling.
    chosen = (
        table.select("archive_id", "dataset", "period", "file_name", "fetched_at")
        .join(F.broadcast(wanted), ["dataset", "period", "file_name"], "left_semi")
        .groupBy("dataset", "period", "file_name")
        .agg(F.max_by("archive_id", F.struct("fetched_at", "archive_id")).alias("archive_id"))
    )
    picked = table.join(F.broadcast(chosen.select("archive_id")), "archive_id", "left_semi")
    out = out_dir or run_folder(spark, "manifest")
    decoded = decode_archives(picked)
    status = archive_status(decoded)
    for ds, columns in sorted(dataset_columns(decoded).items()):
        write_partitioned(landed_dataset(decoded, ds, reference_date, columns=columns), f"{out}/{ds}")
    _log_failures(status)
    joined = wanted.join(status.select("dataset", "period", "file_name", "status", "n_lines"), ["dataset", "period", "file_name"], "left")
    return joined.select(
        "dataset",
        "period",
        "file_name",
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"),
        F.col("n_lines").cast("long").alias("n_lines"),
    )
