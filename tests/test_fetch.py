"""Downloading manifest archives from file:// URLs into a table that landing accepts."""

import io
import os
import tempfile
import zipfile

from cohortrank.plans.ingest import land_archives
from cohortrank.sources.fetch import download_archives
from cohortrank.sources.tables import read_partitioned, read_table_by_path, write_table


def test_download_and_land_local_archives(spark):
    folder = tempfile.mkdtemp()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("holdings.csv", "fund;value\nF7;12.5\n")  # made-up one-line file
    with open(os.path.join(folder, "lot-202503.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    section = {"filings": {"base_url": f"file://{folder}/", "periods": ["202503", "202504"], "filename_template": "lot-{period}.zip"}}
    table = download_archives(spark, section, retries=0)
    got = {r["period"]: r for r in table.collect()}
    assert got["202503"]["error"] is None and got["202503"]["content"]
    assert got["202504"]["content"] is None and got["202504"]["error"]
    out = tempfile.mkdtemp()
    paths = land_archives(spark, table, out, "2026-01-12")
    rows = [tuple(r) for r in read_partitioned(spark, paths["filings"]).select("fund", "value", "period", "reference_date").collect()]
    assert rows == [("F7", "12.5", "202503", "2026-01-12")]
    assert sorted(os.listdir(paths["filings"]))[-1] == "period=202503"


def test_no_success_means_no_dataset_folder(spark):
    section = {"filings": {"base_url": "file:///nonexistent-folder/", "periods": ["202503"], "filename_template": "lot-{period}.zip"}}
    table = download_archives(spark, section, retries=0)
    out = tempfile.mkdtemp()
    assert land_archives(spark, table, out, "2026-01-12") == {}
    assert not os.path.exists(os.path.join(out, "filings"))


def test_a_later_delivery_without_lines_empties_its_period_only(spark):
    def table(*lots):
        rows = []
        for i, (period, text) in enumerate(lots):
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w") as z:
                z.writestr("holdings.csv", text)  # made-up files
            rows.append((i, "filings", period, f"lot-{period}.zip", buf.getvalue()))
        return spark.createDataFrame(rows, "archive_id long, dataset string, period string, file_name string, content binary")

    out = tempfile.mkdtemp()
    land_archives(spark, table(("202501", 'fund;value\nF1;1\n"x"y;2\n'), ("202502", 'fund;value\nF2;2\n"x"y;2\n')), out, "2026-01-12")
    paths = land_archives(spark, table(("202502", "fund;value\n")), out, "2026-01-13")
    rows = [tuple(r) for r in read_partitioned(spark, paths["filings"]).select("fund", "value", "period").collect()]
    assert rows == [("F1", "1", "202501")]
    dropped = spark.read.parquet(f"{out}/_malformed").where("line_no is not null")
    assert [str(r["period"]) for r in dropped.collect()] == ["202501"]


def test_ids_and_months_in_text_tables_stay_text(spark):
    path = f"{tempfile.mkdtemp()}/scores.csv"
    write_table(spark.createDataFrame([("007", "202501", 0.5)], "fund string, period string, score double"), path, "csv")
    assert [tuple(r) for r in read_table_by_path(spark, path, text_columns=["fund", "period"]).collect()] == [("007", "202501", 0.5)]
