"""Storage jobs: period-partitioned sinks and their read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans.common import daily_quotas, positions, read_table
from cohortrank.session import run_folder
from cohortrank.sources.tables import read_partitioned, write_partitioned


def parquet_sink_replace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land holdings by period, then land the re-delivery in replace-by-period mode; read the folder back."""
    path = out_dir or f"{run_folder(spark, 'parquet_sink')}/cda"
    write_partitioned(positions(spark, data_dir), path, "parquet")
    write_partitioned(read_table(spark, data_dir, "position_refetch"), path, "parquet")
    return read_partitioned(spark, path).select(*positions(spark, data_dir).columns)


def csv_sink_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily reports as comma-separated text, one directory per period, and read them back."""
    path = out_dir or f"{run_folder(spark, 'csv_sink')}/cotas"
    source = daily_quotas(spark, data_dir)
    write_partitioned(source, path, "csv")
    return read_partitioned(spark, path).select(*source.columns)
