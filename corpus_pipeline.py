"""From raw documents to packed training sequences, one written table per stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR holds ``documents.parquet`` and ``benchmark.parquet``; OUTPUT is a new folder for the pieces.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.llm.decontamination import clean_documents
from cohortrank.llm.keys import document_key
from cohortrank.llm.near_duplicates import near_duplicate_groups
from cohortrank.llm.packing import pack, word_tokenizer
from cohortrank.llm.quality_rules import good_documents
from cohortrank.llm.repeated_text import without_repeats
from cohortrank.operators.joins import broadcast_if_small
from cohortrank.plans.common import read_table
from cohortrank.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Ids may be missing or used twice: rows count as one document only if id and text are equal.
    """
    keyed = docs.withColumn("document_key", F.xxhash64("doc_id", F.col("text").cast("string")))
    groups = near_duplicate_groups(keyed.select(F.col("document_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("document_key"), "component_id")
    rows = keyed.groupBy("document_key", "doc_id").agg(F.count("*").alias("document_copies")).join(groups.distinct(), "document_key")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "document_key")
    kept = rows.groupBy("component_id").agg(F.min_by(F.struct("document_key", "document_copies"), first).alias("kept")).select("kept.*")
    found = keyed.join(broadcast_if_small(kept), "document_key")
    # Only rows that repeat id and text have to meet; the others, nearly all, stay where they are.
    once = found.where("document_copies = 1").union(found.where("document_copies > 1").dropDuplicates(["document_key"]))
    return once.select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds. ``n_chars`` follows the new text; emptied ones go."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("given")
    cut = without_repeats(docs.select(document_key().alias("doc_id"), rest, "text")).where("n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[new.get(c, F.col(f"row.given.`{c}`")).alias(c) for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's table is written to the shared work folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
