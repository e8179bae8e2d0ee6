"""Collocations: phrases whose words occur together far more often than apart, for each language.

A phrase scores by its count against the counts of the two parts it is cut into. Counts only
fall as a phrase grows, so the count of a phrase bounds the score of everything that starts with
it: ``count / (count of the first word + count)``. The search grows phrases best bound first:

1. Words and pairs are counted; the pairs give a first bar, a score that enough phrases reach.
2. Only phrases whose bound reaches the bar are grown by a word, and only those that reach it
   themselves are checked for a longer phrase around them. One pass over the texts counts all of
   these at once.
3. If too few phrases of a language are left at the bar, it is lowered and the next part of the
   frontier is grown, until the last place of the report is settled or nothing is left to grow.

Tasks count fingerprints of phrases and send one row for each distinct one. Which phrases to
count reaches them as a table of flags of bounded size, indexed by fingerprint. Phrases that
share a place by chance are counted too, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortrank.llm.words import LOWER, Chunk, chunks, mix, signed
from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage

LONGEST = 4
LEAST_COUNT = 30
REPORTED = 2000
#: Pairs that reach the first bar, for each phrase to report; grows by the same factor each round.
REACH = 8
#: Entries of the flag tables that tasks receive, one byte each.
MOST_FLAGS = 1 << 25
#: Phrases held by a task before equal ones are folded.
HELD = 1 << 19
COPIED_ROWS = 256

FREQUENT, GROWING, REPORTABLE = 1, 2, 4

#: Marks and line ends close a piece; all are read as line feeds.
_PIECES = LOWER.tobytes().translate(bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9))


# The multipliers of xxHash, and where Spark's xxhash64 starts.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_START = np.uint64(42)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _hashed(value: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """xxHash of one 64-bit value for each seed."""
    x = _turned((seed + _P5 + np.uint64(8)) ^ _turned(value * _P2, 31) * _P1, 27) * _P1 + _P4
    x = (x ^ x >> np.uint64(33)) * _P2
    x = (x ^ x >> np.uint64(29)) * _P3
    return x ^ x >> np.uint64(32)


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases from those without their last and without their first word, as Spark's xxhash64 of both."""
    return _hashed(tail, _hashed(head, _START))


class Phrases:
    """The fingerprints of all phrases in a chunk of texts, by length. A word has another one in each language."""

    def __init__(self, chunk: Chunk, languages: np.ndarray):
        row = chunk.rows()
        lines = np.concatenate([[0], np.cumsum(chunk.data == 10)])
        # Both grow along the chunk, so their sum is the same only within one piece of one text.
        self.piece = lines[chunk.begin] + row
        self.language = languages[row]
        self.chunk = chunk
        words = mix(chunk.hashes ^ self.language.view(np.uint64))
        self.of = {1: words}
        for m in range(2, LONGEST + 1):
            self.of[m] = _joined(self.of[m - 1][:-1], self.of[m - 1][1:])

    def whole(self, m: int) -> np.ndarray:
        """Which runs of ``m`` words lie within one piece."""
        return self.piece[: len(self.of[m])] == self.piece[m - 1 :] if len(self.of[m]) else np.zeros(0, bool)


def _phrases(batch: pa.RecordBatch) -> Iterator[Phrases]:
    """The phrases of a batch of ``language, text``, a few rows at a time, as texts are copied on the way."""
    for first in range(0, len(batch), COPIED_ROWS):
        yield from _phrases_of_rows(batch.slice(first, COPIED_ROWS))


def _phrases_of_rows(batch: pa.RecordBatch) -> Iterator[Phrases]:
    languages = np.asarray(batch.column(0))
    texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]] if len(texts) else b""
    plain = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(bytes(data).translate(_PIECES))])
    for chunk in chunks(plain):
        yield Phrases(chunk, languages[chunk.first : chunk.first + chunk.texts])


def _flagged(flags: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    return flags[phrases & np.uint64(len(flags) - 1)]


def _folded(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """``phrase, head, tail, count`` with equal phrases added up."""
    phrase, head, tail, count = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(phrase, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(phrase[order]) != 0])) if len(phrase) else order
    at = order[first]
    return [phrase[at], head[at], tail[at], np.add.reduceat(count[order], first) if len(first) else count]


def _counted(texts: DataFrame, m: int, wanted, least_count: int = 1) -> DataFrame:
    """``phrase, head, tail, n`` of the phrases of ``m`` words that ``wanted`` picks: head lacks the last word, tail the first.

    A single word has its language as head and itself as tail.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        row = lambda columns: pa.RecordBatch.from_arrays([pa.array(signed(c)) for c in columns[1:]], ["head", "tail", "n"])
        for batch in batches:
            for p in _phrases(batch):
                at = np.flatnonzero(p.whole(m) & wanted(p))
                head, tail = (p.language.view(np.uint64), p.of[1]) if m == 1 else (p.of[m - 1], p.of[m - 1][1:])
                held.append([p.of[m][at], head[at], tail[at], np.ones(len(at), np.int64)])
                size += len(at)
                if size > HELD:
                    held = [_folded(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield row(held[0])
                        held, size = [], 0
        if held:
            yield row(_folded(held))

    # Tasks have added up what they can, so rows are shuffled before Spark adds up the rest.
    rows = texts.mapInArrow(count, "head bigint, tail bigint, n bigint").repartition("head", "tail")
    total = rows.groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    return total.withColumn("phrase", F.col("tail") if m == 1 else F.xxhash64("head", "tail"))


def _flags(marked: DataFrame, spread: int = 8) -> np.ndarray:
    """The flags of ``marked(phrase, flag)`` in a table of ``spread`` places for each phrase, if these are not too many."""
    size = min(MOST_FLAGS, max(1 << 16, 1 << (spread * marked.count()).bit_length()))
    place = F.col("phrase").bitwiseAND(F.lit(size - 1))
    eight = marked.groupBy(F.shiftright(place, 3).alias("at")).agg(F.expr("bit_or(shiftleft(cast(flag as bigint), cast(phrase & 7 as int) * 8))").alias("flags"))
    found = eight.toArrow()
    out = np.zeros(size // 8, np.int64)
    out[np.asarray(found.column("at"))] = np.asarray(found.column("flags"))
    return out.view(np.uint8)


def _score(n: Column | str, left: Column | str, right: Column | str) -> Column:
    """``floor(2000000 * n / (left + right))`` without rounding or overflow."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * whole(n), whole(left) + whole(right))


def _with_parts(counted: DataFrame, shorter: DataFrame, m: int) -> DataFrame:
    """Counts of a phrase's parts and the lowest-scoring cut, from the table of phrases one word shorter.

    Parts that were not counted are null, and so is the score then.
    """
    head = shorter.select(F.col("phrase").alias("head"), "language", "first", F.col("n").alias("n_head"), F.col("n_head").alias("n_head_head"))
    tail = shorter.select(F.col("phrase").alias("tail"), "last", F.col("n").alias("n_tail"), F.col("n_tail").alias("n_tail_tail"))
    cuts = {2: [("n_head", "n_tail")], 3: [("first", "n_tail"), ("n_head", "last")], 4: [("first", "n_tail"), ("n_head_head", "n_tail_tail"), ("n_head", "last")]}[m]
    scored = F.array(*[F.struct(_score("n", a, b).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r")) for k, (a, b) in enumerate(cuts)])
    known = F.col("n_head").isNotNull() & F.col("n_tail").isNotNull()
    joined = counted.join(head, "head", "left").join(tail, "tail", "left")
    return joined.withColumn("cut", F.when(known, F.array_min(scored))).select(
        "phrase", "head", "tail", "language", "n", "first", "last", "n_head", "n_tail", "cut.score", "cut.l", "cut.r"
    )


def _bars(pairs: DataFrame, reach: int) -> DataFrame:
    """``language, bar``: a score that about ``reach`` pairs of the language reach, 0 if it has fewer."""
    bins = pairs.groupBy("language", F.expr("score div 1000").alias("bin")).count()
    best = Window.partitionBy("language").orderBy(F.desc("bin"))
    full = F.when(F.sum("count").over(best) >= reach, F.col("bin") * 1000)
    return bins.withColumn("bar", full).groupBy("language").agg(F.coalesce(F.max("bar"), F.lit(0)).alias("bar"))


def _marked(phrases: DataFrame, bars: DataFrame) -> DataFrame:
    """``phrase, flag``: which phrases to grow at the front's bars, and which could be reported."""
    bound = _score("n", "first", "n")
    flag = F.lit(FREQUENT) + F.when(bound >= F.col("bar"), GROWING).otherwise(0) + F.when(F.col("score") >= F.col("bar"), REPORTABLE).otherwise(0)
    return phrases.join(bars, "language").select("phrase", flag.alias("flag"))


def _grown(texts: DataFrame, m: int, pair_flags: np.ndarray, shorter_flags: np.ndarray, least_count: int) -> DataFrame:
    """Frequent phrases of ``m`` words that begin with a growing phrase or end with a reportable one."""

    def wanted(p: Phrases) -> np.ndarray:
        n = len(p.of[m])
        frequent = _flagged(pair_flags, p.of[2]) & FREQUENT > 0
        part = _flagged(shorter_flags, p.of[m - 1])
        keep = (part[:n] & GROWING > 0) | (part[1 : n + 1] & REPORTABLE > 0)
        for k in range(m - 1):
            keep &= frequent[k : k + n]
        return keep

    return _counted(texts, m, wanted, least_count)


def _search(texts: DataFrame, pairs: DataFrame, bars: DataFrame, least_count: int) -> DataFrame:
    """``phrase, language, n, l, r, score`` of all phrases that reach their language's bar and are in no longer one as common."""
    pair_flags = _flags(cut_lineage(_marked(pairs, bars)))
    triples = cut_lineage(_with_parts(_grown(texts, 3, pair_flags, pair_flags, least_count), pairs, 3))
    fours = cut_lineage(_grown(texts, 4, pair_flags, _flags(cut_lineage(_marked(triples, bars))), least_count))
    scored = cut_lineage(_with_parts(fours, triples, 4))
    # The last three words of a phrase may begin with a pair that was not grown: count them now.
    open_ends = scored.where("n_head is not null and n_tail is null").join(bars, "language").where(_score("n", "first", "n") >= F.col("bar"))
    missing = cut_lineage(open_ends.select(F.col("tail").alias("phrase"), F.lit(FREQUENT).alias("flag")).distinct())
    if not missing.isEmpty():
        flags = _flags(missing, spread=64)
        # As parts of frequent phrases they are frequent themselves.
        ends = _counted(texts, 3, lambda p: _flagged(flags, p.of[3]) > 0, least_count).join(missing.select("phrase"), "phrase")
        scored = cut_lineage(_with_parts(fours, triples.unionByName(_with_parts(ends, pairs, 3)), 4))
    longer = triples.unionByName(scored)
    around = longer.select(F.explode(F.array("head", "tail")).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    short = pairs.unionByName(triples).join(bars, "language").where("score >= bar").join(around, "phrase", "left")
    alone = short.where("around is null or 100 * cast(around as decimal(20,0)) < 80 * cast(n as decimal(20,0))")
    columns = ["phrase", "language", "n", "l", "r", "score"]
    return cut_lineage(alone.select(columns).union(scored.join(bars, "language").where("score >= bar").select(columns)))


def _spelled(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``phrase, words``: the words of the chosen phrases, joined by spaces."""
    flags = _flags(chosen.select("phrase", F.lit(FREQUENT).alias("flag")), spread=1024)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            phrases, words = [], []
            for p in _phrases(batch):
                data, begin, end = p.chunk.data.tobytes(), p.chunk.begin, p.chunk.end
                for m in range(2, LONGEST + 1):
                    at = np.flatnonzero(p.whole(m) & (_flagged(flags, p.of[m]) > 0))
                    values, first = np.unique(p.of[m][at], return_index=True)
                    for value, i in zip(signed(values).tolist(), at[first]):
                        if value not in seen:
                            seen.add(value)
                            phrases.append(value)
                            words.append(b" ".join(data[begin[j] : end[j]] for j in range(i, i + m)).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.int64()), pa.array(words, pa.string())], ["phrase", "words"])

    found = texts.mapInArrow(spell, "phrase bigint, words string")
    return found.join(chosen.select("phrase"), "phrase", "left_semi").groupBy("phrase").agg(F.first("words").alias("words"))


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of two to four words of each language.

    ``docs`` has the columns ``lang`` and ``text``; others are not read. Words are lower-cased from
    A to Z and phrases don't cross marks or line ends. ``a`` counts the phrase, ``l`` and ``r`` the
    two parts of its lowest-scoring cut, ``n`` all words of the language; the score is
    ``floor(2000000 * a / (l + r))``. Phrases with ``a`` below ``least_count`` are left out, and so
    are those that lie in a longer phrase at least 0.8 times as common. Equal scores are ordered
    by ``a``, then by phrase. A null language is ``und``; null and empty texts have no phrases;
    repeated rows count each. A language with fewer phrases gets fewer rows, an empty table none.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(language).alias("language"), F.col("text").cast("string").alias("text"))
    names = docs.select(language.alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    words = cut_lineage(_counted(texts, 1, lambda p: np.ones(len(p.of[1]), bool)))
    totals = words.groupBy(F.col("head").alias("language")).agg(F.sum("n").alias("words"))
    frequent = words.where(F.col("n") >= least_count).select("phrase", F.col("head").alias("language"), "n", F.col("n").alias("first"), F.col("n").alias("last"), *[F.lit(None).cast("bigint").alias(c) for c in ("n_head", "n_tail")])
    word_flags = _flags(frequent.select("phrase", F.lit(FREQUENT).alias("flag")))

    def pair(p: Phrases) -> np.ndarray:
        known = _flagged(word_flags, p.of[1]) > 0
        return known[:-1] & known[1:]

    pairs = cut_lineage(_with_parts(_counted(texts, 2, pair, least_count), frequent, 2))
    reach = REACH * reported
    bars = cut_lineage(_bars(pairs, reach))
    while True:
        found = _search(texts, pairs, bars, least_count)
        enough = found.groupBy("language").count().where(F.col("count") >= reported).select("language", F.lit(True).alias("settled"))
        state = cut_lineage(bars.join(enough, "language", "left").withColumn("settled", F.coalesce("settled", F.col("bar") == 0)))
        if state.where("not settled").isEmpty():
            break
        reach *= REACH
        lower = _bars(pairs, reach).withColumnRenamed("bar", "lower")
        bars = cut_lineage(state.join(lower, "language").select("language", F.when(F.col("settled"), F.col("bar")).otherwise(F.col("lower")).alias("bar")))
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("n"))
    # Ties of the last place stay until their words are known.
    chosen = cut_lineage(found.withColumn("place", F.rank().over(best)).where(F.col("place") <= reported).drop("place"))
    spelled = chosen.join(_spelled(texts, chosen), "phrase").drop("phrase").withColumnRenamed("words", "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("n"), "phrase"))).where(F.col("rank") <= reported)
    return ranked.withColumnRenamed("n", "a").join(names, "language").join(totals.withColumnRenamed("words", "n"), "language").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of the whole ``documents`` table."""
    return collocations(read_table(spark, data_dir, "documents"))
