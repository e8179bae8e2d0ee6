"""From a list of addresses to landed filings, with one status for each archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from cohortrank.plans.ingest import land_archives
from cohortrank.session import run_folder
from cohortrank.sources.fetch import RETRIES, download_listed

log = logging.getLogger(__name__)


def download_and_land(listed: DataFrame, out_dir: str | None = None, reference_date: str | None = None, retries: int = RETRIES) -> DataFrame:
    """Fetch every archive of ``listed`` and land the good ones under ``out_dir``.

    Returns ``archive_id, dataset, period, status, n_bytes, sha256, n_lines``, one row per archive:
    ``failed`` if nothing could be fetched, else the status that landing gives the fetched bytes.
    """
    spark = listed.sparkSession
    out = out_dir or run_folder(spark, "landed")
    fetched = download_listed(listed, f"{run_folder(spark, 'downloads')}/archives", retries=retries)
    for r in fetched.where("content is null").select("archive_id", "url", "error").toLocalIterator():
        log.warning("could not fetch archive %s from %s: %s", r["archive_id"], r["url"], r["error"])
    land_archives(spark, fetched.where("content is not null"), out, reference_date)
    landed = spark.read.parquet(f"{out}/_status").select("archive_id", "status", "n_lines")
    known = fetched.select("archive_id", "dataset", "period", "n_bytes", "sha256", F.col("error").isNotNull().alias("failed"))
    status = F.when(F.col("failed"), F.lit("failed")).otherwise(F.col("status"))
    # Landing writes statuses by period, so the store may also hold those of earlier runs.
    return known.join(landed, "archive_id", "left").select("archive_id", "dataset", "period", status.alias("status"), "n_bytes", "sha256", F.when(~F.col("failed"), F.col("n_lines")).alias("n_lines"))
