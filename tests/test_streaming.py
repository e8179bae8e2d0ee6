"""Streaming jobs: results do not depend on batch boundaries, and a restart neither loses nor doubles rows."""

import datetime
import io
import os
import shutil
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest

from cohortrank.plans import ingest
from cohortrank.streaming import archives
from tests.compare import _key


def _split(src_file, folder, stem, parts, reverse=False):
    """Write the table as ``parts`` files named <stem>-<i>.parquet (optionally in reversed row order)."""
    table = pq.read_table(src_file)
    if reverse:
        import pyarrow as pa

        table = table.take(pa.array(list(range(table.num_rows - 1, -1, -1))))
    n = table.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"{stem}-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return files


def _staged(src_file, stem, parts, reverse=False):
    staging, source = tempfile.mkdtemp(), tempfile.mkdtemp()
    return _split(src_file, staging, stem, parts, reverse), source


def _arrive(files, source, upto):
    for f in files[:upto]:
        target = os.path.join(source, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_archive_stream_lands_each_archive_once(spark, sf01):
    files, source = _staged(os.path.join(sf01, "filing_archives.parquet"), "filing_archives", 4)
    out = tempfile.mkdtemp()
    _arrive(files, source, 2)
    archives.land_archive_stream(spark, archives.archive_stream(spark, source), out, "2026-01-12")
    _arrive(files, source, 4)
    archives.land_archive_stream(spark, archives.archive_stream(spark, source), out, "2026-01-12")
    got = archives.read_landed_stream(spark, out, "cda")
    want = ingest.fetch_filings(spark, sf01)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def _stored(df, folder, name, files=2):
    """Write ``df`` as a table that is a folder of several files."""
    df.repartition(files).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _archive(value):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("lines.csv", f"CNPJ_FUNDO_CLASSE;VL_MERC_POS_FINAL\nf;{value}\n")
    return out.getvalue()


def test_archives_in_a_folder_of_files_are_landed(spark, tmp_path):
    day = datetime.datetime(2025, 1, 1)
    rows = [(i, "cda", f"20250{i}", f"{i}.zip", day, _archive(i)) for i in range(1, 5)]
    _stored(spark.createDataFrame(rows, archives.ARCHIVE_SCHEMA), tmp_path, "filing_archives")
    got = archives.archive_ingest_stream(spark, str(tmp_path))
    assert _rows(got) == [("f", str(i), f"20250{i}", "2026-01-12") for i in range(1, 5)]


POSITION_COLUMNS = (
    "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "period", "reference_date", "VL_MERC_POS_FINAL", "CD_ATIVO",
    "CPF_CNPJ_EMISSOR", "VL_PATRIM_LIQ", "TP_APLIC", "EMISSOR_LIGADO",
)


def _positions(spark):
    rows = [(f, f, "202501", "2025-03-01", str(v), a, "i", "9", "CRI", "N") for f, v, a in [("f", 1, "a"), ("f", 2, "b"), ("g", 4, "a"), ("h", 5, "a")]]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POSITION_COLUMNS))
