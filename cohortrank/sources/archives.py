"""Downloaded filing archives as Spark jobs.

One pass decodes every archive on the executors (``mapInPandas``: open the ZIP, take
the first member whose name ends in '.csv' in any case, parse its lines with
:mod:`cohortrank.sources.delimited`) and emits flat records:

``archive``  one per archive, last: readable flag, CSV member, size, status, line counts
``header``   the member's column names
``row``      a surviving data line (values as a string array, header order)
``drop``     a dropped line with its reason

Records are emitted in bounded batches, so an archive never has to fit in memory as a
table.  The decoded records are written once to the shared folder, with a folder for each
kind of record, so that looking up statuses or headers reads no data line.  Every report and landed dataset is then a plain DataFrame query over them: rows
are mapped to columns by header name with JVM expressions, and rows of an archive that
failed part-way are removed by a join with the ``ok`` statuses.
"""

from __future__ import annotations

import datetime as _dt
import sys
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.session import run_folder, ship_with_tasks
from cohortrank.sources import delimited
from cohortrank.sources.delimited import parse_lines

DECODED_SCHEMA = (
    "archive_id long, dataset string, period string, file_name string, record string, line_no long, "
    "readable boolean, member_name string, member_bytes long, status string, n_lines long, n_dropped long, "
    "reason string, fields array<string>"
)
_COLS = [f.split()[0] for f in DECODED_SCHEMA.split(", ")]
BATCH_RECORDS = 20_000
ARCHIVES_PER_BATCH = 1
BROADCAST_ARCHIVES = 200_000

OK, UNREADABLE, NO_CSV = "ok", "unreadable", "no_csv"


def first_csv_member(z: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    """The first member, in stored order, whose name ends in '.csv' (any case)."""
    for info in z.infolist():
        if info.filename.lower().endswith(".csv"):
            return info
    return None


#: What reading a truncated, damaged, encrypted or oddly compressed archive raises.
BAD_ARCHIVE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, RuntimeError, ValueError, OSError, EOFError)


def _decode_one(archive_id, dataset, period, file_name, content) -> Iterator[dict]:
    base = dict.fromkeys(_COLS)
    base.update(archive_id=archive_id, dataset=dataset, period=period, file_name=file_name)
    summary = dict(base, record="archive", readable=False, status=UNREADABLE)
    try:
        z = zipfile.ZipFile(io.BytesIO(content or b""))
    except BAD_ARCHIVE:
        yield summary
        return
    summary["readable"] = True
    member = first_csv_member(z)
    if member is None:
        summary["status"] = NO_CSV
        yield summary
        return
    summary["member_name"] = member.filename
    summary["member_bytes"] = int(member.file_size)
    n_rows = n_drops = 0
    try:
        with z.open(member) as fh:
            for kind, no, payload in parse_lines(fh):
                if kind == "header":
                    yield dict(base, record="header", line_no=no, fields=list(payload))
                elif kind == "row":
                    n_rows += 1
                    yield dict(base, record="row", line_no=no, fields=payload)
                else:
                    n_drops += 1
                    yield dict(base, record="drop", line_no=no, reason=payload)
    except BAD_ARCHIVE:
        summary["status"] = UNREADABLE
        yield summary
        return
    summary.update(status=OK, n_lines=n_rows, n_dropped=n_drops)
    yield summary


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf: list[dict] = []
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            for rec in _decode_one(int(r.archive_id), r.dataset, r.period, r.file_name, r.content):
                buf.append(rec)
                if len(buf) >= BATCH_RECORDS:
                    yield pd.DataFrame(buf, columns=_COLS, dtype=object)
                    buf = []
    if buf:
        yield pd.DataFrame(buf, columns=_COLS, dtype=object)


def decode_archives(archives: DataFrame, materialise: bool = True) -> DataFrame:
    """Decode every archive into flat records (see module docstring), materialised once."""
    spark = archives.sparkSession
    src = archives.select("archive_id", "dataset", "period", "file_name", "content")
    # Archives are large and unsplittable: spread them over about two tasks per core.
    n_archives = archives.select("archive_id").count()
    parts = max(1, min(n_archives, 2 * spark.sparkContext.defaultParallelism))
    src = src.repartition(parts, "archive_id")
    ship_with_tasks(delimited, sys.modules[__name__])
    decoded = src.mapInPandas(_decode_batches, DECODED_SCHEMA)
    if not materialise:
        return decoded
    # One archive per Arrow batch while the decode runs, so a task holds one archive's bytes at a time.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(ARCHIVES_PER_BATCH))
    path = run_folder(spark, "decoded")
    try:
        decoded.write.partitionBy("record").parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    return spark.read.schema(decoded.schema).parquet(path)


def archive_status(decoded: DataFrame) -> DataFrame:
    """One row per archive: dataset, period, file, readable, CSV member, status and line counts."""
    return decoded.where(F.col("record") == "archive").select(
        "archive_id", "dataset", "period", "file_name", "readable", "member_name", "member_bytes", "status",
        F.when(F.col("status") == OK, F.col("n_lines")).alias("n_lines"),
        F.when(F.col("status") == OK, F.col("n_dropped")).alias("n_dropped"),
    )


def _ok_ids(decoded: DataFrame, dataset: str | None = None) -> DataFrame:
    cond = (F.col("record") == "archive") & (F.col("status") == OK)
    if dataset is not None:
        cond = cond & (F.col("dataset") == dataset)
    return decoded.where(cond).select("archive_id")


def malformed_lines(decoded: DataFrame) -> DataFrame:
    """Every dropped line of a readable archive's CSV member: archive, physical line number, reason."""
    drops = decoded.where(F.col("record") == "drop").select("archive_id", "line_no", "reason")
    return drops.join(_ok_ids(decoded), "archive_id", "left_semi")


def merge_headers(headers: Sequence[Sequence[str]]) -> list[str]:
    """Union of column names keeping each header's relative order (later names go after their predecessor)."""
    out: list[str] = []
    for h in headers:
        for i, name in enumerate(h):
            if name in out:
                continue
            if i == 0:
                out.insert(0, name)
            else:
                prev = next((h[j] for j in range(i - 1, -1, -1) if h[j] in out), None)
                out.insert(out.index(prev) + 1 if prev is not None else len(out), name)
    return out


def dataset_columns(decoded: DataFrame) -> dict[str, list[str]]:
    """Per dataset with an ok archive: the union of header names, in first-appearance order.

    Only the distinct header layouts per dataset (a handful) reach the driver.
    """
    hdr = decoded.where(F.col("record") == "header").join(_ok_ids(decoded), "archive_id", "left_semi")
    layouts = (
        hdr.groupBy("dataset", "fields")
        .agg(F.min(F.struct("period", "archive_id")).alias("first"))
        .orderBy("dataset", "first")
        .collect()
    )
    out: dict[str, list[list[str]]] = {}
    for r in layouts:
        out.setdefault(r["dataset"], []).append(list(r["fields"]))
    return {ds: merge_headers(h) for ds, h in out.items()}


def header_columns(decoded: DataFrame, dataset: str) -> list[str]:
    """The union of header names over the ok archives of ``dataset``, in first-appearance order."""
    return dataset_columns(decoded).get(dataset, [])


def parsed_lines(decoded: DataFrame, dataset: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Surviving data lines of ok archives: archive_id, dataset, period, line_no and one column per header name."""
    ok = _ok_ids(decoded, dataset)
    hdr = (
        decoded.where(F.col("record") == "header")
        .join(ok, "archive_id", "left_semi")
        .select("archive_id", F.col("fields").alias("__header"))
    )
    # One short row per archive: broadcast it (after checking its size) so lines are not shuffled.
    if hdr.count() <= BROADCAST_ARCHIVES:
        hdr = F.broadcast(hdr)
    rows = decoded.where(F.col("record") == "row")
    if dataset is not None:
        rows = rows.where(F.col("dataset") == dataset)
    if columns is None:
        if dataset is None:
            raise ValueError("columns are needed when lines of several datasets are read together")
        columns = header_columns(decoded, dataset)
    joined = rows.select("archive_id", "dataset", "period", "line_no", "fields").join(hdr, "archive_id", "inner")
    projected = []
    for c in columns:
        pos = F.array_position(F.col("__header"), F.lit(c)).cast("int")
        projected.append(F.when(pos > 0, F.element_at(F.col("fields"), pos)).alias(c))
    return joined.select("archive_id", "dataset", "period", "line_no", *projected)


def run_date(reference_date: str | None = None) -> str:
    """The run's reference date: the argument, else today's ISO date, resolved once on the driver."""
    return reference_date or _dt.date.today().isoformat()


def stamp_period_reference_date(df: DataFrame, period: str, reference_date: str | None = None) -> DataFrame:
    """Tag rows with their file's ``period`` and the run's ``reference_date`` (both text)."""
    return df.withColumns({"period": F.lit(str(period)), "reference_date": F.lit(run_date(reference_date))})


def landed_dataset(
    decoded: DataFrame,
    dataset: str,
    reference_date: str | None = None,
    periods: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The landed table of ``dataset``: header columns (text), then period and reference_date."""
    columns = list(columns) if columns is not None else header_columns(decoded, dataset)
    lines = parsed_lines(decoded, dataset, columns)
    if periods is not None:
        lines = lines.where(F.col("period").isin(list(periods)))
    return lines.select(*columns, "period", F.lit(run_date(reference_date)).alias("reference_date"))
