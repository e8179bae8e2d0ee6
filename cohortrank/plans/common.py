"""Table access and the key columns shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUND_KEYS = ("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "reference_date")
MONTH_KEYS = ("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "period")
STAGE_KEYS = ("CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "competencia")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_positions")


def daily_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_daily")


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_rows")
