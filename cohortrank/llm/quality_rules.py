"""Quality rules for documents, applied as a short-circuit cascade.

Each rule is a SQL condition on the text that rejects a document. On a sample, every rule is
timed and its rejections are counted; the cascade then tries the rules with the most
rejections per second first and stops at the first that rejects. The order changes the time
taken and the rule named for a rejection, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
SAMPLE_DOCUMENTS = 2000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")).cast("bigint")


def n_symbols(text: Column) -> Column:
    """Characters that mark-up, tables and code are full of."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def n_repeat_words(text: Column) -> Column:
    """Words within a run of three words that the text holds at least twice, the first included."""

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("key"), i.alias("start"))))

    def repeated(s: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            same = (F.get(s, i - 1)["key"] == x["key"]) | (F.get(s, i + 1)["key"] == x["key"])
            return F.coalesce(same, F.get(s, i - 1)["key"] == x["key"], F.get(s, i + 1)["key"] == x["key"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, again), lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return _let(_let(_let(words(text), windows), repeated), covered).cast("bigint")


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_duplicate_lines,
    "n_repeat_words": n_repeat_words,
}

#: Each rule gets a function from a metric's name to its value and says when a document is rejected.
RULES: dict[str, Callable[[Callable[[str], Column]], Column]] = {
    "few_words": lambda m: m("n_words") < 50,
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word_length": lambda m: ~m("word_chars").between(2 * m("n_words"), 20 * m("n_words")),
    "repeated_lines": lambda m: 20 * m("n_dup_lines") > m("n_words"),
    "repeated_words": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
}


def rule_order(docs: DataFrame, text: str = "text") -> list[str]:
    """Names of the rules by rejections per second, measured on a sample of the documents."""
    rows = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(rows, 1))
    sample = cut_lineage(docs.select(F.col(text).cast("string").alias("text")).sample(share, seed=17))
    gain = {}
    for name, rule in RULES.items():
        rejects = sample.agg(F.count_if(rule(lambda metric: METRICS[metric](F.col("text")))))
        rejected = rejects.first()[0]
        began = time.perf_counter()
        rejects.first()
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(gain, key=lambda name: -gain[name])


def failed_rule(order: list[str], metric: Callable[[str], Column]) -> Column:
    """The first rule in ``order`` that rejects the document, or null."""
    return F.coalesce(*[F.when(RULES[name](metric), F.lit(name)) for name in order])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged. A null or empty text is rejected for its few words."""
    return docs.where(failed_rule(rule_order(docs), lambda metric: METRICS[metric](F.col("text").cast("string"))).isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict for every row of the ``documents`` table.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated runs; ``kept`` is the verdict of all rules.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", *[f(F.col("text")).alias(name) for name, f in METRICS.items()])
    failed = failed_rule(rule_order(docs), F.col)
    base = RULES["few_words"](F.col) | RULES["repeated_words"](F.col)
    return measured.select("doc_id", *METRICS, base.alias("base_failed"), failed.isNull().alias("kept"))
