"""Distinct assets and issuers of a fund over any stretch of months, from one stored summary per month.

A summary is a theta sketch: exact while a fund has few different values, a small sample of their
hashes beyond. Sketches of several months merge into the sketch of all their lines, so a value
held in many months counts once and no month's lines are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortrank.plans.common import positions
from cohortrank.session import run_folder
from cohortrank.sources.tables import write_partitioned

FUND = "CNPJ_FUNDO_CLASSE"
COUNTED = {"n_ativos_approx": "CD_ATIVO", "n_emissores_approx": "CPF_CNPJ_EMISSOR"}
#: Exact up to 2**LG_VALUES values; beyond, the standard error is about 2**(-LG_VALUES / 2).
LG_VALUES = 14


def add_months(lines: DataFrame, store: str) -> None:
    """Summarise the months of ``lines`` into the store, replacing these months only."""
    keyed = lines.where(F.col(FUND).isNotNull() & F.col("period").isNotNull())
    write_partitioned(keyed.groupBy(FUND, "period").agg(*[F.theta_sketch_agg(c, LG_VALUES).alias(out) for out, c in COUNTED.items()]), store)


def distinct_by_span(summaries: DataFrame) -> DataFrame:
    """One row per fund and pair of its months, with the estimated numbers of distinct values from the first to the last."""
    first = summaries.select(FUND, F.col("period").alias("first_period"))
    spans = first.join(summaries.withColumnRenamed("period", "last_period"), FUND).where("first_period <= last_period")
    so_far = Window.partitionBy(FUND, "first_period").orderBy("last_period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(FUND, "first_period", "last_period", *[F.theta_union_agg(c, LG_VALUES).over(so_far).alias(c) for c in COUNTED])
    return merged.select(FUND, "first_period", "last_period", *[F.theta_sketch_estimate(c).cast("double").alias(c) for c in COUNTED])


def distinct_holdings_by_span(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Distinct assets and issuers of each fund for every stretch of its months."""
    store = store or f"{run_folder(spark, 'spans')}/summaries"
    lines = positions(spark, data_dir)
    add_months(lines, store)
    schema = f"{FUND} string, {', '.join(f'{c} binary' for c in COUNTED)}, period string"
    return distinct_by_span(spark.read.schema(schema).parquet(store))
