"""Log-likelihood of whole texts under a language model learnt from the corpus.

The probability of a word is that of its class after all earlier words of the text, times
the word's share of the class. Words are read with A to Z in lower case. Classes follow from how a
word is written (its last letters, a punctuation mark), so no table of words is needed to find them. A gated recurrent
network gives the classes' probabilities; word counts over all training texts give the shares.

Word counts do not fit into one task. Documents are dealt to blocks of bounded size, and each
block is sent the counts of just the words that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.llm import recurrent
from cohortrank.llm.language_id import fold
from cohortrank.llm.words import Chunk, chunks, mix, signed
from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage

#: The end of a text, among the fingerprints of words.
END = np.uint64(1)
#: The network is first trained on about so many documents by one task, then in parallel on
#: all training texts, and averaged.
FIRST_DOCUMENTS = 300
FIRST_UPDATES = 400
UPDATES = 50

#: Text in a block of documents that are scored together, in bytes. A task needs about 15 times as much memory.
BLOCK_BYTES = 1 << 24

_ENDINGS = np.zeros(256, bool)
_ENDINGS[list(b".,;:!?")] = True


def word_classes(c: Chunk) -> np.ndarray:
    """A class from 1 up for each word, from its last two letters and a final mark."""
    mark = _ENDINGS[c.data[c.end - 1]]
    last = np.maximum(c.end - 1 - mark, c.begin)
    code = c.data[last].astype(np.uint64) | c.data[np.maximum(last - 1, c.begin)].astype(np.uint64) << np.uint64(8)
    code |= mark.astype(np.uint64) << np.uint64(16)
    return (mix(code) % np.uint64(recurrent.CLASSES - 1)).astype(np.int64) + 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and classes of all tokens, and the texts' edges. Each text ends with END."""
    words, classes, edges, total = [], [], [np.zeros(1, np.int64)], 0
    for c in chunks(texts, lower=True):
        words.append(np.insert(c.hashes, c.bounds[1:], END))
        classes.append(np.insert(word_classes(c), c.bounds[1:], 0))
        edges.append(total + c.bounds[1:] + np.arange(1, c.texts + 1))
        total = int(edges[-1][-1])
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(words or none), np.concatenate(classes or none).astype(np.int64), np.concatenate(edges)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, classes, _ = _tokens(batch.column("text"))
        distinct, first, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(signed(distinct)), pa.array(classes[first]), pa.array(n)], ["word", "class", "n"])


def _requested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = np.asarray(batch.column("block"))
        for block in np.unique(blocks):
            words = np.unique(_tokens(batch.column("text").filter(pa.array(blocks == block)))[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), block)), pa.array(signed(words))], ["block", "word"])


def train_network(texts: DataFrame) -> tuple[recurrent.Weights, int]:
    """Network weights from a table with the column ``text``, and the number of tokens that the parallel pass read.

    Without rows, the weights are those of an untrained network.
    """

    def trainer(weights: np.ndarray, updates: int):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    _, classes, _ = _tokens(batch.column("text"))
                    new = recurrent.flat(recurrent.trained(recurrent.shaped(weights), [classes], updates))
                    yield pa.RecordBatch.from_arrays([pa.array([new.astype(np.float64)], pa.list_(pa.float64())), pa.array([float(len(classes))])], ["weights", "tokens"])

        return train

    def averaged(sample: DataFrame, start: np.ndarray, updates: int) -> tuple[np.ndarray, int]:
        found = sample.mapInArrow(trainer(start, updates), "weights array<double>, tokens double")
        value = found.select("tokens", F.posexplode("weights").alias("i", "value")).groupBy("i").agg((F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")).alias("value"), F.sum("tokens").alias("tokens"))
        rows = value.toArrow().sort_by("i")
        return (np.asarray(rows.column("value")), int(rows.column("tokens")[0].as_py())) if len(rows) else (start, 0)

    rows = texts.count()
    first = texts.sample(min(1.0, FIRST_DOCUMENTS / max(rows, 1)), seed=3).repartition(1)
    weights, _ = averaged(first, recurrent.flat(recurrent.fresh()), FIRST_UPDATES)
    weights, tokens = averaged(texts, weights, UPDATES)
    return recurrent.shaped(weights), tokens


def scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs(doc_id, text)``.

    ``base_score`` is the log10 probability under the word counts of ``training(text)`` alone,
    ``score`` that under the whole model. A null or empty text is its end alone. Repeated rows
    are scored each. Without training texts no token is known.
    """
    lexicon = cut_lineage(training.select("text").mapInArrow(_counted, "word bigint, class bigint, n bigint").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))
    sizes = lexicon.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, known = sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)
    mass = np.full(recurrent.CLASSES, 0.5)
    for r in sizes:
        mass[r["class"]] += r["n"] + 0.5 * r["words"]
    weights, _ = train_network(training)

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        listed = np.asarray(counts.column("word")).astype(np.int64)
        order = np.argsort(listed)
        listed, n = np.append(listed[order], np.iinfo(np.int64).max), np.append(np.asarray(counts.column("n")).astype(np.int64)[order], 0)
        words, classes, edges = _tokens(rows.column("text"))
        at = np.searchsorted(listed, signed(words))
        n = np.where(listed[at] == signed(words), n[at], 0)
        logs = np.log10(n + 0.5)
        total = lambda x: np.add.reduceat(x, edges[:-1]) if len(x) else np.zeros(0)
        length = np.diff(edges)
        network = recurrent.log_likelihoods(weights, classes, edges) / np.log(10)
        return pa.table({
            "doc_id": rows.column("doc_id"),
            "n_tokens": length,
            "n_known": total((n > 0).astype(np.int64)),
            "train_tokens": np.full(len(length), tokens),
            "base_score": total(logs) - length * np.log10(tokens + 0.5 * (known + 1)),
            "score": network + total(logs - np.log10(mass)[classes]),
        })

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-text_bytes // BLOCK_BYTES) or 1
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text").repartition(blocks, "block")
    counts = dealt.mapInArrow(_requested, "block bigint, word bigint").join(lexicon.select("word", "n"), "word").select("block", "word", "n")
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every row of the ``documents`` table; a fifth of the rows is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    return scores(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
