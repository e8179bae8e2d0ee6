"""Stage tables and period-partitioned datasets: exact round trips, per-period replace, mixed formats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortrank.sources.tables import (
    read_partitioned,
    read_table_by_path,
    replace_periods,
    union_by_name,
    write_partitioned,
    write_table,
)

SCHEMA = "k string, v string, period string"
# Made-up text values that are easy to mangle: commas, quotes, blanks, accents, empty text, null, a newline.
ODD = [("a", "1,5", "202501"), ("b", ' 12.5 ', "202501"), ("c", 'say "x"', "202502"), ("d", "", "202502"),
       ("e", None, "202502"), ("f", "Ação", "202503"), ("g", "null", "202503"), ("h", "two\nlines", "202503"), ("i", "a\\b", "202503")]


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_partitioned_round_trip_is_exact(spark, fmt):
    path = os.path.join(tempfile.mkdtemp(), "ds")
    src = spark.createDataFrame(ODD, SCHEMA)
    write_partitioned(src, path, fmt)
    back = read_partitioned(spark, path).select("k", "v", "period")
    assert _multiset(back) == _multiset(src)
    assert dict(back.dtypes)["period"] == "string"
    assert sorted(d for d in os.listdir(path) if d.startswith("period=")) == ["period=202501", "period=202502", "period=202503"]


def test_replace_only_written_periods(spark):
    path = os.path.join(tempfile.mkdtemp(), "ds")
    src = spark.createDataFrame(ODD, SCHEMA)
    write_partitioned(src, path)
    before = {f: open(os.path.join(path, "period=202501", f), "rb").read() for f in os.listdir(os.path.join(path, "period=202501"))}
    batch = spark.createDataFrame([("z", "new", "202502"), ("y", "new", "202504")], SCHEMA)
    write_partitioned(batch, path)
    after = {f: open(os.path.join(path, "period=202501", f), "rb").read() for f in os.listdir(os.path.join(path, "period=202501"))}
    assert before == after
    merged = _multiset(read_partitioned(spark, path).select("k", "v", "period"))
    assert merged == _multiset(replace_periods(src, batch))
    write_partitioned(batch, path)
    assert _multiset(read_partitioned(spark, path).select("k", "v", "period")) == merged


def test_mixed_formats_read_each_partition_once(spark):
    path = os.path.join(tempfile.mkdtemp(), "ds")
    src = spark.createDataFrame(ODD, SCHEMA)
    write_partitioned(src.where(F.col("period") <= "202502"), path, "parquet")
    write_partitioned(src.where(F.col("period") >= "202502"), path, "csv")
    assert _multiset(read_partitioned(spark, path).select("k", "v", "period")) == _multiset(src)


def test_missing_or_empty_folder_fails(spark):
    empty = tempfile.mkdtemp()
    with pytest.raises(Exception):
        read_partitioned(spark, os.path.join(empty, "absent"))
    with pytest.raises(FileNotFoundError):
        read_partitioned(spark, empty)


def test_stage_table_text_keeps_types_and_replaces(spark):
    folder = tempfile.mkdtemp()
    df = spark.createDataFrame([("007", "202501", 3, float("nan")), ("010", "202502", None, 1.5)], "id string, competencia string, n long, x double")
    path = os.path.join(folder, "features.csv")
    write_table(spark.createDataFrame([(1,)], "old int"), path, "csv")
    write_table(df, path, "csv")
    back = read_table_by_path(spark, path, df.schema)
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect())) == [("007", "202501", 3, None), ("010", "202502", None, 1.5)]
    with pytest.raises(ValueError):
        write_table(df, path, "json")


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("y", "2", "z")], "b string, a string, c string")
    out = union_by_name([a, b], ["a", "b", "c"])
    assert [tuple(r) for r in out.collect()] == [("1", "x", None), ("2", "y", "z")]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_columns_are_matched_by_name_across_periods(spark, fmt):
    path = os.path.join(tempfile.mkdtemp(), "ds")
    write_partitioned(spark.createDataFrame([("a", "1", "202501")], SCHEMA), path, fmt)
    write_partitioned(spark.createDataFrame([("2", "new", "b", "202502")], "v string, extra string, k string, period string"), path, fmt)
    back = read_partitioned(spark, path).select("k", "v", "extra", "period")
    assert _multiset(back.fillna("-")) == [("a", "1", "-", "202501"), ("b", "2", "new", "202502")]
