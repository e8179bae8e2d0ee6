"""Removal of passages that an earlier document, or an earlier place in the same one, already holds.

A window is 20 consecutive words. A word is removed when a window that covers it has the same
words as a window that starts earlier: in a document with a smaller id, or before it in the
same document. The steps:

1. Each window is filed under an anchor, the five-word sequence in it with the smallest
   fingerprint. Equal windows have equal anchors, and neighbouring windows mostly share one.
2. Anchors that occur only once are dropped. The others name the recurring passages.
3. The passages are dealt to shards by anchor. A shard compiles its windows to Aho-Corasick
   automata of bounded size, word by word, and streams every passage through them to locate
   every occurrence of each window. Only documents that hold an anchor visit its shard.
4. A very common anchor is dealt to several shards by document. The earliest place of its
   windows is then settled between the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from cohortrank.llm.words import chunks, signed
from cohortrank.plans.common import read_table

WINDOW = 20
ANCHOR_WORDS = 5
PLACES = WINDOW - ANCHOR_WORDS + 1
#: Occurrences of one anchor that go to the same shard.
SHARD_OCCURRENCES = 4000
#: Windows in one automaton; a shard compiles as many automata as it needs, one after the other.
AUTOMATON_WINDOWS = 30_000

#: A run is up to PLACES neighbouring windows with the same anchor: first window * PLACES + windows - 1.
_RUN = "doc_id bigint, text_hash int, anchor bigint, run bigint"
_PASSAGE = "doc_id bigint, text_hash int, anchor bigint, shard int, shards int, start bigint, words binary"
_FOUND = "doc_id bigint, text_hash int, start bigint, stop bigint, window binary"


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for c in chunks(batch.column(2)):
            values, _ = c.sequences(ANCHOR_WORDS)
            n = len(c.hashes) - WINDOW + 1
            if n <= 0:
                continue
            least, place = values[:n].copy(), np.arange(n)
            for j in range(1, PLACES):
                smaller = values[j : j + n] < least
                least[smaller] = values[j : j + n][smaller]
                place[smaller] = np.flatnonzero(smaller) + j
            row = c.rows()
            windows = np.flatnonzero(row[:n] == row[WINDOW - 1 :])
            if not len(windows):
                continue
            at = place[windows]
            heads = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[windows[1:]] != row[windows[:-1]])]))
            first = windows[heads]
            length = np.diff(np.append(heads, len(windows)))
            text = row[first]
            run = (first - c.bounds[text]) * PLACES + length - 1
            arrays = [ids[text + c.first], hashes[text + c.first], signed(least[first]), run]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["doc_id", "text_hash", "anchor", "run"])


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, the text, compressed for the shuffle."""
    press = zstandard.ZstdCompressor()
    for batch in batches:
        texts = [None if text is None else press.compress(text.encode()) for text in batch.columns[-1].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], batch.schema.names)


def _unsqueezed(texts: pa.Array) -> pa.Array:
    press = zstandard.ZstdDecompressor()
    return pa.array([None if text is None else press.decompress(text) for text in texts.to_pylist()], pa.large_binary())


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every listed run, cut from its text."""
    names = ["doc_id", "text_hash", "anchor", "shard", "shards", "start", "words"]
    for batch in batches:
        batch = batch.filter(batch.column(3).is_valid())
        runs = batch.column(3)
        edges = np.asarray(runs.offsets)
        inner = runs.flatten()
        anchor, run, shard, shards = (np.asarray(inner.field(i)) for i in range(4))
        edges = edges - edges[0]
        for c in chunks(_unsqueezed(batch.column(2))):
            a, b = edges[c.first], edges[c.first + c.texts]
            text = np.repeat(np.arange(c.texts), np.diff(edges[c.first : c.first + c.texts + 1]))
            start = run[a:b] // PLACES
            first = c.bounds[text] + start
            last = first + run[a:b] % PLACES + WINDOW - 1
            data = c.data.tobytes()
            words = [data[i:j] for i, j in zip(c.begin[first].tolist(), c.end[last].tolist())]
            take = pa.array(text + c.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(anchor[a:b]), pa.array(shard[a:b]), pa.array(shards[a:b]), pa.array(start), pa.array(words, pa.binary())],
                names,
            )


class Letters(dict):
    """A letter of its own for every word."""

    def __missing__(self, word: bytes) -> str:
        n = len(self) + 1
        self[word] = letter = chr(n if n < 0xD800 else n + 0x800)
        return letter


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Whole anchors, collected until their windows fill one automaton."""
    lot, windows = [], 0
    rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns)))
    for _, group in groupby(rows, key=lambda row: (row[2], row[3])):
        if windows >= AUTOMATON_WINDOWS:
            yield lot
            lot, windows = [], 0
        for row in group:
            words = row[6].split()
            lot.append((*row[:6], words))
            windows += len(words) - WINDOW + 1
    if lot:
        yield lot


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that start earlier elsewhere in the shard.

    Rows come sorted by anchor, document and start. For an anchor with several shards the
    windows that are first here are listed too, with a digest of their words.
    """
    for lot in _lots(batches):
        letters = Letters()
        automaton = ahocorasick.Automaton()
        lines, hits = [], {}
        for doc_id, _, _, _, _, start, words in lot:
            line = "".join(map(letters.__getitem__, words))
            lines.append(line)
            if line in hits:
                continue
            hits[line] = None
            for i in range(len(line) - WINDOW + 1):
                window = line[i : i + WINDOW]
                if window not in automaton:
                    automaton.add_word(window, (doc_id, start + i))
        automaton.make_automaton()
        found = []
        for (doc_id, text_hash, _, _, shards, start, words), line in zip(lot, lines):
            begin = end = -1
            if hits[line] is None:
                hits[line] = list(automaton.iter(line))
            for last, first in hits[line]:
                here = start + last - WINDOW + 1
                if first < (doc_id, here):
                    if here != end:
                        if begin >= 0:
                            found.append((doc_id, text_hash, begin, end, None))
                        begin = here
                    end = here + 1
                elif shards > 1:
                    digest = hashlib.blake2b(b" ".join(words[last - WINDOW + 1 : last + 1]), digest_size=16).digest()
                    found.append((doc_id, text_hash, here, here + 1, digest))
            if begin >= 0:
                found.append((doc_id, text_hash, begin, end, None))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["doc_id", "text_hash", "start", "stop", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated words; what lies between the words that stay is left as it is."""
    for batch in batches:
        texts, counts, removed = [], [], []
        stretches = batch.column(2).to_pylist()
        whole = _unsqueezed(batch.column(1))
        for c in chunks(whole):
            data = c.data.tobytes()
            for i in range(c.texts):
                a, b = c.bounds[i], c.bounds[i + 1]
                text, counted = whole[c.first + i].as_py(), 0
                if stretches[c.first + i]:
                    change = np.zeros(b - a + 1, np.int64)
                    for start, stop in {(s["start"], s["stop"]) for s in stretches[c.first + i]}:
                        change[start] += 1
                        change[stop + WINDOW - 1] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    counted = int(gone.sum())
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                    kept = [data[c.begin[a + s] : c.begin[a + e] if e < b - a else c.end[b - 1]] for s, e in zip(edges[::2], edges[1::2])]
                    text = b"".join(kept)
                texts.append(text)
                counts.append(int(b - a))
                removed.append(counted)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            ["row", "text", "n_words", "n_removed"],
        )


def repeated_stretches(texts: DataFrame, squeezed: DataFrame) -> DataFrame:
    """``doc_id, text_hash, stretches``: windows (from start up to stop) of a text that start earlier elsewhere.

    ``texts`` has the columns doc_id, text_hash and text; ``squeezed`` has them too, with row and
    the text compressed. Its join with the listed runs reads the same columns and rows as the
    join in ``without_repeats``, so that Spark shuffles the texts once for both.
    """
    runs = texts.where("doc_id is not null").select("doc_id", "text_hash", "text").mapInArrow(_anchors, _RUN)
    common = runs.groupBy("anchor").count().where("count > 1")
    shards = F.ceil(F.col("count") / SHARD_OCCURRENCES).cast("int")
    listed = (
        runs.join(common, "anchor")
        .select("doc_id", "text_hash", F.struct("anchor", "run", F.pmod(F.xxhash64("doc_id"), shards).cast("int").alias("shard"), shards.alias("shards")).alias("run"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("run").alias("runs"))
    )
    passages = squeezed.join(listed, ["doc_id", "text_hash"], "left").select("doc_id", "text_hash", "text", "runs", "row").mapInArrow(_passages, _PASSAGE)
    dealt = passages.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "doc_id", "start")
    found = dealt.mapInArrow(_locate, _FOUND)
    # Stretches without a window are final; a window listed by several shards stays where it is earliest.
    final = F.col("window").isNull()
    same = Window.partitionBy("window", F.when(final, F.col("doc_id")), F.when(final, F.col("start"))).orderBy("doc_id", "start")
    late = found.withColumn("place", F.rank().over(same)).where(final | (F.col("place") > 1))
    return late.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row, text, n_words, n_removed`` for every row of ``docs``.

    ``row`` holds the other columns as they came, whatever their names; ``text`` has lost its
    repeated words and is otherwise unchanged. A null text stays null and has no words. Rows
    that repeat both id and text are one document and get the same result; a row without an
    id is left whole and is compared with nothing. An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != "text"]
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).withColumn("text_hash", F.hash("text"))
    row = texts.schema["row"]
    pressed = T.StructType([row, T.StructField("doc_id", T.LongType()), T.StructField("text_hash", T.IntegerType()), T.StructField("text", T.BinaryType())])
    cut = T.StructType([row, T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    squeezed = texts.select("row", "doc_id", "text_hash", "text").mapInArrow(_squeezed, pressed)
    return squeezed.join(repeated_stretches(texts, squeezed), ["doc_id", "text_hash"], "left").select("row", "text", "stretches").mapInArrow(_cut, cut)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: words, removed words, and a digest of the words that stay."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
