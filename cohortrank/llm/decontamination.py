"""Benchmark items in documents, also with a few changed characters, by pigeonhole edit matching.

A text that holds an item with at most k edits holds at least one of any k + 1 pieces of it
unchanged. All pieces are searched for at once in every document; around each hit, the edit
distance between item and text is computed bit-parallel after Myers.

An item too short for any edit must also stand between word borders, or `yes no` would be found in
`eyes now`. Items below SHORTEST characters are no evidence of a leak, as any text may hold them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.llm.keys import document_key
from cohortrank.plans.common import read_table

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 20
#: Characters from which an item counts as a sign of the benchmark.
SHORTEST = 12
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length with their places, together the whole item."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any stretch of ``text``, and where the first such stretch ends."""
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for i, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1, right_down << 1
        up, down = (right_down | ~(equal | down | right_up)) & full, right_up & (equal | down) & full
        if distance < best:
            best, end = distance, i
    return best, end


def _within_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch of ``text`` begins or ends inside a word."""
    return any(text[i - 1 : i + 1].isalnum() and i for i in (start, end) if i < len(text))


def _search(items: list[tuple[int | None, str]]):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = [len(item) // CHARACTERS_PER_EDIT for _, item in items]
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, item) in enumerate(items):
            for place, piece in pieces(item, allowed[k]):
                owners[piece].append((k, place + len(piece) - 1))
        automaton = ahocorasick.Automaton()
        for piece, owner in owners.items():
            automaton.add_word(piece, owner)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = plain(text.as_py())
                starts: dict[int, set[int]] = defaultdict(set)
                for last, owner in automaton.iter(text):
                    for k, place in owner:
                        starts[k].add(last - place)
                for k, where in starts.items():
                    (item_id, item), edits, checked, hits = items[k], allowed[k], -1, []
                    for start in sorted(where):
                        if start <= checked or (not edits and _within_words(text, start, start + len(item))):
                            continue
                        checked = start + edits
                        begin = max(0, start - edits)
                        distance, end = closest(item, text[begin : checked + len(item) + edits])
                        if distance <= edits:
                            hits.append((distance, begin + end))
                    if hits:
                        rows.append((doc_id, item_id, len(hits), *min(hits)))
            names = ["doc_id", "item", "places", "distance", "stop"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return found


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, places, distance, stop``: each item that a document holds.

    ``places`` counts the stretches that match, ``distance`` is the least number of edits, and
    ``stop`` the end of the closest stretch in the text with single spaces. Items are read in
    blocks of bounded size, and all documents pass each block. Null and empty texts hold
    nothing, and items with a null, empty or very short text are in nothing; a repeated document gives its
    rows again. Items may share an id or have none: each distinct text of an id is an item of its
    own, and repeated items count once. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, item bigint, places bigint, distance bigint, stop bigint"
    result, block, size, seen = texts.sparkSession.createDataFrame([], schema), [], 0, set()
    for item_id, text in benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct().toLocalIterator():
        if len(item := plain(text)) >= SHORTEST and (item_id, item) not in seen:
            seen.add((item_id, item))
            if size + len(item) > BLOCK_CHARACTERS and block:
                result = result.union(texts.mapInArrow(_search(block), schema))
                block, size = [], 0
            block.append((item_id, item))
            size += len(item)
    if block:
        result = result.union(texts.mapInArrow(_search(block), schema))
    return result.withColumnRenamed("item", "item_id")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    keyed = docs.withColumn("document_key", document_key())
    leaks = leaked_items(keyed.select(F.col("document_key").alias("doc_id"), "text"), benchmark)
    return keyed.join(leaks.select(F.col("doc_id").alias("document_key")).distinct(), "document_key", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
