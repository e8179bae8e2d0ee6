"""Language of whole texts by the nearest centroid of letter n-grams.

A text becomes a TF-IDF vector of its letter sequences of one to three bytes, scaled to
length one. Each language has several centroids, found by clustering its training texts, so
that different kinds of text in one language keep their own. The language of the centroid
with the largest cosine wins; texts that are further from every centroid than nearly all
training texts were are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortrank.llm.words import chunks
from cohortrank.plans.common import read_table

DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 10
#: Labelled texts that each language is learnt from, on average.
TRAINING_TEXTS = 400
#: Share of training texts that would be rejected.
REJECTED = 0.005
UNKNOWN = "und"

#: Letters in lower case; other ASCII characters as a space. Bytes of non-ASCII letters stay.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 32
_LETTER[65:91] = np.arange(97, 123)
_LETTER[97:123] = np.arange(97, 123)


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of n-gram counts, for some texts at a time and in their order.

    Texts lie end to end in a chunk. Two spaces after each keep its n-grams from reaching into the
    next text; those that begin in these spaces are not counted.
    """
    plain = texts.cast(pa.large_string()).fill_null("")
    apart = pc.binary_join_element_wise(plain, *(pa.scalar(s, pa.large_string()) for s in ("  ", "")))
    lengths = np.asarray(pc.binary_length(apart))
    for c in chunks(apart):
        letters = np.append(_LETTER[c.data], np.uint32(32))
        grams = [letters[:-1], letters[:-1] << 8 | letters[1:], letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]]
        ends = np.cumsum(lengths[c.first : c.first + c.texts])
        for a in range(0, c.texts, 512):
            b = min(a + 512, c.texts)
            at = np.arange(0 if a == 0 else ends[a - 1], ends[b - 1])
            row = np.searchsorted(ends[a:b], at, "right")
            own = at < ends[a:b][row] - 2
            at, row = at[own], row[own]
            total = np.zeros((b - a) * DIMENSIONS, np.float32)
            for g in grams:
                slot = (g[at] * np.uint32(0x9E3779B1)) >> np.uint32(20)
                total += np.bincount(row * DIMENSIONS + slot, minlength=len(total))
            yield total.reshape(b - a, DIMENSIONS)


def _scaled(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts) * weight
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray) -> np.ndarray:
    """Unit centroids of unit vectors; the first ones are far from each other."""
    centres = rows[:1]
    while len(centres) < min(CENTROIDS, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, float]:
    """Languages of the centroids, centroids, n-gram weights and least cosine, from ``labelled(text, lang)``.

    About TRAINING_TEXTS rows of each language are used, a bounded sample.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float32).tobytes() for part in ngram_counts(batch.column(0)) for row in part]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["lang", "counts"])

    sample = labelled.sampleBy("lang", {k: min(1.0, TRAINING_TEXTS / n) for k, n in sizes.items()}, seed=23)
    found = sample.mapInArrow(count, "lang string, counts binary").toArrow()
    names = np.array(found.column("lang").to_pylist(), object)
    if not len(names):
        return [], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), 0.0
    counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), np.float32).reshape(len(names), DIMENSIONS)
    weight = np.log((1 + len(names)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _scaled(counts, weight)
    languages, centres = [], []
    for name in sorted(set(names)):
        own = _cluster(rows[names == name])
        languages += [name] * len(own)
        centres.append(own)
    centroids = np.vstack(centres).astype(np.float32)
    return languages, centroids, weight, float(np.quantile((rows @ centroids.T).max(axis=1), REJECTED))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray, float]) -> DataFrame:
    """``row, lang_pred, score, rejected`` for every row of ``docs(row, text)``.

    ``lang_pred`` is the nearest learnt language and ``score`` its cosine. A null text, and one
    without letters, is ``und`` with score 0 and rejected, as is every text if nothing was learnt.
    """
    languages, centroids, weight, least = model

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = [_scaled(part, weight) @ centroids.T for part in ngram_counts(batch.column(1))] if languages else []
            cosines = np.vstack(cosines) if cosines else np.zeros((len(batch), 1))
            best = cosines.argmax(axis=1)
            known = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool) & bool(languages)
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64)
            names = [languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(~known | (score < least))], ["row", "lang_pred", "score", "rejected"])

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters")
    row = docs.schema["row"].dataType.simpleString()
    return docs.select("row", "text", has_letters).mapInArrow(nearest, f"row {row}, lang_pred string, score double, rejected boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the corpus, 0 to ``folds - 1``, that a document belongs to."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of the ``documents`` table; a quarter of the rows is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn(docs.where(~held_out).select("text", "lang"))
    found = predict(docs.select(F.col("doc_id").alias("row"), "text"), model)
    return found.select(F.col("row").alias("doc_id"), F.coalesce(fold(F.col("row"), 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
