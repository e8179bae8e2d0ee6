"""Column expressions: coercion, adjustments, flags and guarded shares."""

import math

import pytest
from pyspark.sql import functions as F

from cohortrank.functions import adjust_clip, adjust_coalesce, adjust_log, equality_flag, membership_flag, num
from cohortrank.functions.shares import concentration_index, weighted_share

NUMBERS = [
    ("1e3", 1000.0), ("-0", 0.0), ("12.5", 12.5), (".5", 0.5), ("5.", 5.0), ("+3", 3.0), ("1E-2", 0.01),
    ("1,5", None), ("1d", None), ("NaN", None), ("Infinity", None), ("0x1F", None), ("-", None),
    (" 12.5", None), ("12.5 ", None), ("1.234.567,89", None), ("x", None), ("", None), (None, None),
]


def test_num_accepts_only_plain_decimals(spark):
    df = spark.createDataFrame([(r,) for r, _ in NUMBERS], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", num("raw").alias("v")).collect()}
    for raw, want in NUMBERS:
        assert got[raw] == want, raw


def test_num_on_double_columns_turns_nan_into_null(spark):
    df = spark.createDataFrame([(1000.0,), (float("nan"),), (None,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(num("x")).collect()] == [1000.0, None, None, -2.5]


def test_clip_keeps_null_and_maps_infinities(spark):
    vals = [(-0.5,), (0.3,), (1.7,), (float("inf"),), (float("-inf"),), (None,), (-0.0,)]
    df = spark.createDataFrame(vals, "x double")
    out = [r[0] for r in df.select(adjust_clip(F.col("x"))).collect()]
    assert out == [0.0, 0.3, 1.0, 1.0, 0.0, None, 0.0]
    assert math.copysign(1.0, out[-1]) == 1.0


def test_log_is_null_at_or_below_minus_one(spark):
    df = spark.createDataFrame([(-2.0,), (-1.0,), (0.0,), (math.e - 1,), (None,)], "x double")
    out = [r[0] for r in df.select(adjust_log(F.col("x"))).collect()]
    assert out[:3] == [None, None, 0.0]
    assert out[3] == pytest.approx(1.0)
    assert out[4] is None


def test_coalesce_fills_zero(spark):
    df = spark.createDataFrame([(None,), (0.4,), (-0.0,)], "x double")
    out = [r[0] for r in df.select(adjust_coalesce(F.col("x"))).collect()]
    assert out == [0.0, 0.4, 0.0]


def test_flags_treat_null_as_no(spark):
    df = spark.createDataFrame([("CRI",), ("CRI ",), ("cri",), (None,), ("Debêntures",), ("Debentures",)], "c string")
    got = [r[0] for r in df.select(membership_flag("c", ["CRI", "Debêntures"])).collect()]
    assert got == [1, 0, 0, 0, 1, 0]
    df2 = spark.createDataFrame([("S",), ("s",), (" S",), ("N",), (None,)], "c string")
    assert [r[0] for r in df2.select(equality_flag("c")).collect()] == [1, 0, 0, 0, 0]


def test_guarded_share_and_concentration(spark):
    df = spark.createDataFrame([(6.0, 10.0), (0.0, 0.0), (5.0, 0.0), (-5.0, 0.0)], "n double, t double")
    got = [r[0] for r in df.select(weighted_share(F.col("n"), F.col("t"))).collect()]
    assert got == [0.6, None, float("inf"), float("-inf")]
    df2 = spark.createDataFrame([(5200.0, 100.0), (0.0, 0.0), (200.0, 0.0)], "s2 double, t double")
    got2 = [r[0] for r in df2.select(concentration_index(F.col("s2"), F.col("t"))).collect()]
    assert got2 == [0.52, 0.0, float("inf")]
