"""Jobs that choose funds for customers: by their own weights, and without near-equal portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.functions.numeric import num
from cohortrank.manifest import SCORE_COLUMNS
from cohortrank.operators.overlap import top_overlaps
from cohortrank.operators.preferences import best_for_weights
from cohortrank.plans.common import STAGE_KEYS, positions, read_table, score_rows

#: Answers of the questionnaire go from 1 to this number.
LEVELS = 5
RECOMMENDED = 5
#: Positions of this value or less are dust and not part of a portfolio.
DUST = 0.005


def portfolio_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fund and month, the five funds whose portfolios overlap most with its own."""
    lines = positions(spark, data_dir).where("CD_ATIVO is not null and CNPJ_FUNDO_CLASSE is not null and period is not null")
    value = F.sum(F.coalesce(num("VL_MERC_POS_FINAL"), F.lit(0.0)))
    held = lines.groupBy(F.col("period").alias("scope"), F.col("CNPJ_FUNDO_CLASSE").alias("owner"), F.col("CD_ATIVO").alias("item")).agg(value.alias("value"))
    found = top_overlaps(held.where(F.col("value") > DUST))
    return found.select(F.col("owner").alias("CNPJ_FUNDO_CLASSE"), F.col("scope").alias("period"), "place", "peer", "overlap", F.col("shared").alias("shared_assets"))


def questionnaire_answers(customer_id) -> list:
    """The importance, 1 to ``LEVELS``, of each score: the digits of the customer's number."""
    return [F.call_function("div", F.abs(customer_id), F.lit(LEVELS**k)) % LEVELS + 1 for k in range(len(SCORE_COLUMNS))]


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five funds that suit each customer best every month, weighted by the customer's answers."""
    answers = F.array(*questionnaire_answers(F.col("c_custkey")))
    customers = read_table(spark, data_dir, "customer").select("c_custkey", answers.alias("weights"))
    # At most LEVELS ** 6 different sets of answers, whatever the number of customers.
    sets = [r[0] for r in customers.select("weights").distinct().collect()]
    scope, *ids = STAGE_KEYS[2], *STAGE_KEYS[:2]
    best = best_for_weights(score_rows(spark, data_dir), SCORE_COLUMNS, sets, scope, ids, RECOMMENDED)
    utility = F.col("total") / F.aggregate("weights", F.lit(0).cast("bigint"), lambda a, w: a + w)
    return customers.join(best, "weights").select("c_custkey", scope, "place", *ids, utility.alias("utility"))


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
PORTFOLIO_OVERLAPS_SQL = r"""
WITH v AS (SELECT CNPJ_FUNDO_CLASSE AS f, period AS p, CD_ATIVO AS a, SUM(CASE WHEN regexp_full_match(VL_MERC_POS_FINAL,
             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(VL_MERC_POS_FINAL AS DOUBLE) ELSE 0 END) AS v
           FROM fund_positions WHERE CD_ATIVO IS NOT NULL GROUP BY ALL HAVING v > 0.005),
     w AS (SELECT f, p, a, v / SUM(v) OVER (PARTITION BY f, p) AS w FROM v),
     o AS (SELECT x.f, x.p, y.f AS peer, round(SUM(least(x.w, y.w)), 9) AS overlap, COUNT(*) AS n
           FROM w x JOIN w y ON x.p = y.p AND x.a = y.a AND x.f <> y.f GROUP BY ALL),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY f, p ORDER BY overlap DESC, peer) AS place FROM o)
SELECT f AS CNPJ_FUNDO_CLASSE, p AS period, place, peer, overlap, n AS shared_assets FROM r WHERE place <= 5"""


def _recommendations_sql() -> str:
    answer = [f"(abs(c_custkey) // {LEVELS**k}) % {LEVELS} + 1" for k in range(len(SCORE_COLUMNS))]
    value = [f"CASE WHEN isnan({c}) THEN 0 ELSE coalesce({c}, 0) END" for c in SCORE_COLUMNS]
    total = " + ".join(f"a{k} * {v}" for k, v in enumerate(value))
    return f"""
WITH c AS (SELECT DISTINCT {', '.join(f'{a} AS a{k}' for k, a in enumerate(answer))} FROM customer),
     t AS (SELECT c.*, CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, competencia, round({total}, 9) AS total FROM c, score_rows),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY a0, a1, a2, a3, a4, a5, competencia ORDER BY total DESC, CNPJ_FUNDO_CLASSE, DENOM_SOCIAL) AS place FROM t)
SELECT c_custkey, competencia, place, CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, total / (a0 + a1 + a2 + a3 + a4 + a5) AS utility
FROM customer JOIN r ON {' AND '.join(f'{a} = a{k}' for k, a in enumerate(answer))} WHERE place <= 5"""


CUSTOMER_RECOMMENDATIONS_SQL = _recommendations_sql()
