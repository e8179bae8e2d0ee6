"""Packing of documents into fixed-length training sequences by concatenate and cut.

A first pass writes every document's token ids with its place in its partition. The running
total of the partitions' token counts then gives each document a global offset. A second pass
cuts the line of all tokens into windows of the sequence length; each piece of a document in
a window is one boundary record. Only the last sequence can be short.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortrank.llm.tokens import encoder
from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Texts that a task encodes at once. It needs less memory and time for small lots.
LOT_TEXTS = 256
TOKEN_TABLE = "partition int, doc_id bigint, place bigint, n_tokens bigint, ids binary"


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, texts_of: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """``partition, doc_id, place, n_tokens, ids``: see :func:`unpacked` for the ids, which end with ``end_id``.

    ``place`` counts the tokens before the document in its partition. If ``text`` holds something
    else than text, ``texts_of`` makes texts of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        # Tasks that follow each other in a Python process get the same object, and so an encoder that knows most words.
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = shared.value, 0
        if "encoder" not in held:
            held["encoder"] = encoder(held["tokenizer"])
        ids_of = held["encoder"]
        for batch in (b.slice(i, LOT_TEXTS) for b in batches for i in range(0, len(b), LOT_TEXTS)):
            texts = texts_of(batch.column(2)) if texts_of else batch.column(2)
            rows = [np.append(ids, end_id).astype("<u4") for ids in ids_of(texts)]
            length = np.array([len(x) for x in rows], np.int64)
            place = total + np.cumsum(length) - length
            total += int(length.sum())
            ids = pa.array([x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\0" + x.tobytes() for x in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(place), pa.array(length), ids], ["partition", "doc_id", "place", "n_tokens", "ids"])

    text = F.col("text") if texts_of else F.col("text").cast("string")
    rows = docs.select(F.spark_partition_id().alias("partition"), F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(encode, TOKEN_TABLE)


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """:func:`encoded`, written once."""
    return cut_lineage(encoded(docs, tokenizer_file, end_id))


def unpacked(ids: bytes) -> np.ndarray:
    """The ids of one row of ``token_table``: 16-bit if all fit, else 32-bit after a zero byte."""
    return np.frombuffer(ids, "<u4", offset=1) if len(ids) % 2 else np.frombuffer(ids, "<u2").astype("<u4")


def with_offsets(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``offset``, the number of tokens before each document in the whole table."""
    totals = tokens.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row per input partition, so a few megabytes at most.
    return tokens.join(F.broadcast(bases), "partition").withColumn("offset", F.col("base") + F.col("place"))


def pack(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's. Every
    token is in exactly one piece, and the pieces of a sequence leave no gap. ``ids`` holds
    32-bit little-endian ids. A null or empty text is its end token alone; repeated rows are
    packed each; an empty table gives no pieces. Columns besides id and text are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, offset, ids in zip(*(x.to_pylist() for x in batch.columns)):
                ids = unpacked(ids)
                cuts = [0, *range(sequence_tokens - offset % sequence_tokens, n, sequence_tokens), n]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rows.append((doc_id, a, b - a, ids[a:b].tobytes(), n, *divmod(offset + a, sequence_tokens)))
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    placed = with_offsets(token_table(docs, tokenizer_file, end_id)).select("doc_id", "n_tokens", "offset", "ids")
    return placed.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the whole ``documents`` table, with a checksum in place of the ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
