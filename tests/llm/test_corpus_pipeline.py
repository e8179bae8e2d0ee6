"""The corpus pipeline: single stages on documents without proper ids, and all of them in a row."""

import os

import corpus_pipeline
from cohortrank.llm import decontamination
from tests.llm.rows import edited, sentence, table


def test_documents_without_an_id_are_kept_apart(spark):
    a, b, c, d = (sentence(i, 60) for i in range(90, 94))
    docs = table(spark, [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d)])
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, a), (2, b), (0, c), (0, d)])
    benchmark = spark.createDataFrame([(7, c)], "item_id bigint, text string")
    assert sorted(r["text"] for r in decontamination.clean_documents(docs, benchmark).collect()) == sorted([a, a, b, b, d])


def test_texts_that_share_an_id_both_stay(spark):
    a, b = sentence(95, 60), sentence(96, 60)
    kept = corpus_pipeline.near_duplicates(spark, table(spark, [(1, a), (1, b), (1, a), (3, edited(b, 1, 1))]), "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(1, a), (1, b)])


def test_repeated_passages_of_documents_without_an_id(spark):
    passage, own = sentence(97, 60), [sentence(i, 10) for i in (98, 99)]
    docs = table(spark, [(1, f"{own[0]} {passage}"), (None, f"{passage} {own[1]}"), (None, passage)])
    cut = corpus_pipeline.repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert {(r["doc_id"], r["text"].strip()) for r in cut.collect()} == {(1, f"{own[0]} {passage}"), (None, own[1])}


def test_all_stages_in_a_row(spark, sf01, tmp_path):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    docs.limit(200).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "repeated passages", "benchmark decontamination", "packing"]
    lengths = {}
    for r in pieces:
        lengths[r["sequence_id"]] = lengths.get(r["sequence_id"], 0) + r["length"]
    assert 0 < len({r["doc_id"] for r in pieces}) < 200
    assert all(n == 2048 for i, n in lengths.items() if i != max(lengths))
