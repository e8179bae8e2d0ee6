"""Downloading the archives a manifest names, on the executors.

Each task downloads its archives one after the other and hands each on before it fetches the
next, so it holds one archive at a time. An attempt is given up after a time limit and repeated a
few times. An archive that could not be fetched stays in the table with its error and without
content, so one bad address changes nothing for the others. The bytes are written once to a
staging table, so a retry of a later task reads the same bytes instead of downloading again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import sys
import time
import urllib.request
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.manifest import parse_fetch
from cohortrank.session import run_folder, ship_with_tasks

LISTED_SCHEMA = "archive_id bigint, dataset string, period string, file_name string, url string"
FETCHED_SCHEMA = f"{LISTED_SCHEMA}, fetched_at timestamp, content binary, n_bytes bigint, sha256 string, error string"
CHUNK_BYTES = 1 << 20
#: Seconds after which an attempt is given up, and repeats after the first attempt.
TIMEOUT = 60.0
RETRIES = 2


def _attempt(url: str, timeout: float) -> bytes:
    """The bytes behind a file, http or https URL. An HTTP error status and a late end raise."""
    end = time.monotonic() + timeout
    parts = []
    with urllib.request.urlopen(url, timeout=timeout) as response:
        while part := response.read(CHUNK_BYTES):
            parts.append(part)
            if time.monotonic() > end:
                raise TimeoutError(f"not complete after {timeout:g} seconds")
    return b"".join(parts)


def _download(url: str, timeout: float, retries: int) -> tuple[bytes | None, str | None]:
    last = None
    for attempt in range(retries + 1):
        try:
            return _attempt(url, timeout), None
        except Exception as exc:
            last = f"{type(exc).__name__}: {exc}"
            time.sleep(min(2**attempt, 10) if attempt < retries else 0)
    return None, last


def _fetch(timeout: float, retries: int):
    names = [c.split()[0] for c in FETCHED_SCHEMA.split(", ")]
    types = [pa.int64(), *[pa.string()] * 4, pa.timestamp("us", "UTC"), pa.large_binary(), pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                content, error = _download(r["url"], timeout, retries)
                digest = None if content is None else hashlib.sha256(content).hexdigest()
                row = [*r.values(), _dt.datetime.now(_dt.timezone.utc), content, None if content is None else len(content), digest, error]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    return run


def expand_fetch(spark: SparkSession, fetch_section: Mapping) -> DataFrame:
    """One row per archive of the fetch section, with its dataset, period, file name and URL.

    A dataset names its archives by a file name template and periods, by a list ``archives`` of
    entries with ``period``, ``url`` and, if wanted, ``archive_id``, or by both.
    """
    rows = [(None, d.name, p, d.file_name(p), d.base_url + d.file_name(p)) for d in parse_fetch(fetch_section) for p in d.periods]
    for name, body in (fetch_section or {}).items():
        for a in body.get("archives") or []:
            rows.append((a.get("archive_id"), name, str(a["period"]), a["url"].rsplit("/", 1)[-1], a["url"]))
    listed = spark.createDataFrame(rows, LISTED_SCHEMA)
    return listed.withColumn("archive_id", F.coalesce("archive_id", F.xxhash64("dataset", "period", "url")))


def download_listed(listed: DataFrame, staging: str | None = None, timeout: float = TIMEOUT, retries: int = RETRIES) -> DataFrame:
    """Fetch every archive of ``listed(archive_id, dataset, period, file_name, url)`` into a staging table.

    Adds ``fetched_at``, ``content``, ``n_bytes``, ``sha256`` and ``error``; content, size and digest
    are null where nothing could be fetched.
    """
    spark = listed.sparkSession
    ship_with_tasks(sys.modules[__name__])
    parts = max(1, min(listed.count(), 4 * spark.sparkContext.defaultParallelism))
    columns = [c.split()[0] for c in LISTED_SCHEMA.split(", ")]
    fetched = listed.select(*columns).repartition(parts, "url", "archive_id").mapInArrow(_fetch(timeout, retries), FETCHED_SCHEMA)
    path = staging or f"{run_folder(spark, 'downloads')}/archives"
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def download_archives(
    spark: SparkSession,
    fetch_section: Mapping,
    staging: str | None = None,
    timeout: float = TIMEOUT,
    retries: int = RETRIES,
) -> DataFrame:
    """Download every archive of the fetch section into a staging table shaped like the archive table."""
    return download_listed(expand_fetch(spark, fetch_section), staging, timeout, retries)
