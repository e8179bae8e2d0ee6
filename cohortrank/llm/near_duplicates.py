"""Near-duplicate documents: groups linked by word-shingle similarity.

A document's set holds its distinct five-word shingles. Two documents are linked when the
intersection of their sets is at least three quarters of the union; a group is everything
that links connect. The steps:

1. Equal sets are folded to one representative, so thousands of exact copies cost one row.
2. Every representative gets a min-hash signature. An LSH forest sorts the signatures in
   several orders, each starting at another position; rows with a long common prefix end up
   side by side. How deep a prefix must be to bring two rows together follows from how
   crowded their region is, so dense regions need no cap and sparse ones no minimum depth.
3. Neighbours whose signatures agree form families, a coarse grouping that is wider than the
   links. Families are cut into parts of bounded size. The members that are most often
   others' nearest neighbour, the hubs, go to every part of their family.
4. Within a part, links are confirmed on the full sets; parts are joined through their hubs.
5. A divided family may hold further links between its parts. Members outside the family's
   largest group visit every other part that holds one of their rarest shingles, and are
   compared there on the full sets. Two linked sets always share such a shingle, so no link
   within a family is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortrank.llm.graph import components
from cohortrank.llm.words import ORDER_VALUES, chunks, constants, mix, signed
from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage, run_folder

SHINGLE_WORDS = 5
SIGNATURE = 96
ORDERS = 16
#: Rows looked at after each row of a sorted order.
REACH = 24
#: Share of equal signature bytes from which neighbours belong to one family. Documents with
#: similarity 0.75 fall below it once in some thousand comparisons.
FAMILY_AGREEMENT = 0.6
PART_DOCUMENTS = 1000
PART_SHINGLES = 1_000_000
HUBS = 64
#: Members whose shingles are counted to tell rare from common ones. Any order of shingles
#: finds all links; a good one saves visits.
COUNTED_DOCUMENTS = 20_000
COUNTERS = 1 << 18
#: Tables of ids and parts up to so many rows are broadcast, so that texts need not be shuffled to find theirs.
BROADCAST_ROWS = 500_000

_MULTIPLIERS = (constants(SIGNATURE, 5) | np.uint64(1)).astype(np.uint32) | np.uint32(1)
_OFFSETS = constants(SIGNATURE, 7).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text. Fewer than five words count as one shingle."""
    for c in chunks(texts, lower=True):
        values, valid = c.sequences(SHINGLE_WORDS)
        for a, b in zip(c.bounds[:-1], c.bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(values[a : b - SHINGLE_WORDS + 1])
            else:
                short = c.hashes[a:b]
                yield mix(np.array([np.sum(short * ORDER_VALUES[: b - a]) + np.uint64(b - a)]))[: b - a]


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 512):
        least = np.minimum(least, ((high[i : i + 512, None] ^ _OFFSETS) * _MULTIPLIERS).min(axis=0))
    return mix(least.astype(np.uint64)).astype(np.uint8).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            keys.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() if len(s) else None)
            signatures.append(_signature(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by (tree, signature): each row's best neighbour on either side, if it is alike."""
    kept = None
    for batch in batches:
        ids = np.asarray(batch.column(1))
        tree = np.asarray(batch.column(0))
        rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), SIGNATURE)
        old = 0
        if kept is not None:
            old = len(kept[0])
            ids, tree, rows = (np.concatenate(x) for x in zip(kept, (ids, tree, rows)))
        after, before = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        best_after, best_before = np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int32)
        for step in range(1, min(REACH + 1, len(ids))):
            same = (rows[step:] == rows[:-step]).sum(axis=1, dtype=np.int32) * (tree[step:] == tree[:-step])
            i = np.flatnonzero(same > best_after[:-step])
            best_after[i], after[i] = same[i], ids[i + step]
            i = np.flatnonzero(same > best_before[step:])
            best_before[i + step], before[i + step] = same[i], ids[i]
        least = FAMILY_AGREEMENT * SIGNATURE
        forward, back = best_after >= least, best_before >= least
        back[:old] = False
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[forward], ids[back]])), pa.array(np.concatenate([after[forward], before[back]]))], ["a", "b"]
        )
        kept = ids[-REACH:], tree[-REACH:], rows[-REACH:]


def _confirm(table: pa.Table) -> pa.Table:
    """Components of one part, from exact similarities of the full sets."""
    ids = np.asarray(table.column("doc_id"))
    sets = list(shingle_sets(table.column("text")))
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders = owner[order]
    start = np.concatenate([[0], np.cumsum(np.bincount(number))])
    edge = np.concatenate([[0], np.cumsum(size)])
    group = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if group[seed] >= 0 or not size[seed]:
            continue
        group[seed], todo = seed, [seed]
        while todo:
            i = todo.pop()
            mine = number[edge[i] : edge[i + 1]]
            length = start[mine + 1] - start[mine]
            at = np.arange(length.sum()) + np.repeat(start[mine] - np.cumsum(length) + length, length)
            shared = np.bincount(holders[at], minlength=len(sets))
            new = np.flatnonzero((100 * shared >= 75 * (size + size[i] - shared)) & (group < 0) & (size > 0))
            group[new] = seed
            todo.extend(new.tolist())
    linked = np.flatnonzero(group >= 0)
    return pa.table({"a": ids[linked], "b": ids[group[linked]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for s in shingle_sets(batch.column(0)):
            np.add.at(total, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def _rarest(common: np.ndarray):
    """The shingles of each set of which a linked set must hold one.

    In a fixed order of all shingles, the first one that two linked sets share is among the
    first quarter of either set, and among the first seventh of the smaller one (``early``).
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, early, rows = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], []
            for s in shingle_sets(batch.column("text")):
                n = len(s) - -(-3 * len(s) // 4) + 1 if len(s) else 0
                found.append(s[np.lexsort((s, common[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:n]])
                early.append(np.arange(n) <= len(s) - -(-6 * len(s) // 7))
                rows.append(n)
            at = pa.array(np.repeat(np.arange(len(rows)), rows))
            columns = [batch.column(c).take(at) for c in ("doc_id", "family", "part", "root")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(signed(np.concatenate(found))), pa.array(np.concatenate(early))], ["doc_id", "family", "part", "root", "shingle", "early"])

    return rarest


def _compare_visitors(table: pa.Table) -> pa.Table:
    """Pairs of groups linked by a visitor and a member of the part, from exact similarities of the full sets."""
    root, visits = np.asarray(table.column("root")), np.asarray(table.column("visits"))
    sets = list(shingle_sets(table.column("text")))
    size = np.array([len(s) for s in sets], np.int64)
    hosts = np.flatnonzero(~visits)
    values, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in hosts)]), return_inverse=True)
    holders = np.repeat(np.arange(len(hosts)), size[hosts])[np.argsort(number, kind="stable")]
    start = np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(values)))])
    pairs = set()
    for i in np.flatnonzero(visits):
        at = np.searchsorted(values, sets[i])
        mine = at[values[np.minimum(at, len(values) - 1)] == sets[i]] if len(values) else at[:0]
        length = start[mine + 1] - start[mine]
        places = np.arange(length.sum()) + np.repeat(start[mine] - np.cumsum(length) + length, length)
        shared = np.bincount(holders[places], minlength=len(hosts))
        linked = (100 * shared >= 75 * (size[hosts] + size[i] - shared)) & (size[hosts] > 0)
        pairs.update((int(root[i]), int(r)) for r in np.unique(root[hosts[linked]]) if r != root[i])
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id in the document's group; that document alone is kept.
    A null text or one without words has an empty set and is linked with nothing. Rows that
    repeat an id are one document. A row without an id is linked only with equal sets and is
    kept when none of them has an id. An empty table gives an empty result. Other columns are
    not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = cut_lineage(docs.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, set_key binary, signature binary"))
    folded = (
        marks.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    )
    folded = cut_lineage(folded)
    step = SIGNATURE // ORDERS
    orders = folded.select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), "first_id", "signature").select(
        "tree", "first_id", F.expr(f"concat(substring(signature, tree * {step} + 1), substring(signature, 1, tree * {step}))").alias("row_order")
    )
    ranged = orders.repartitionByRange("tree", "row_order").sortWithinPartitions("tree", "row_order")
    near = cut_lineage(ranged.mapInArrow(_nearest, "a bigint, b bigint").groupBy("a", "b").count())
    parts = cut_lineage(_parts(components(near), near, folded))
    members = _member_texts(parts, docs)
    texts = _with_texts(parts, members).select("family", "part", "doc_id", "text")
    links = texts.groupBy("family", "part").applyInArrow(_confirm, "a bigint, b bigint")
    roots = _joined_across_parts(components(links), parts, members).withColumnRenamed("node", "first_id")
    groups = folded.select("set_key", "first_id").join(roots, "first_id", "left")
    found = F.coalesce("root", "first_id", "doc_id")
    return marks.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(F.col("doc_id") == found, found.isNull()).alias("kept")
    )


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows``, which hold ids and numbers only, with the texts of their documents."""
    return texts.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, "doc_id")


def _member_texts(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in families, written once as they are read several times."""
    folder = run_folder(docs.sparkSession, "families")
    _with_texts(parts.where("home").select("doc_id"), docs).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema("doc_id bigint, text string").parquet(folder)


def _parts(families: DataFrame, near: DataFrame, folded: DataFrame) -> DataFrame:
    """``doc_id, family, part, parts, home, n_shingles``: each member in its home part, and the hubs of a divided family also in all others."""
    members = cut_lineage(
        families.join(folded.select(F.col("first_id").alias("node"), "n_shingles"), "node").join(
            near.groupBy(F.col("b").alias("node")).agg(F.sum("count").alias("chosen")), "node", "left"
        )
    )
    sizes = members.groupBy("root").agg(_tasks().alias("parts"))
    placed = members.join(sizes, "root").withColumn("own", F.expr("int(pmod(xxhash64(node), parts))"))
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc_nulls_last("chosen"), "node"))
    hubs = placed.where("parts > 1").withColumn("rank", rank).where(F.col("rank") <= HUBS)
    row = lambda part, home: [F.col("node").alias("doc_id"), F.col("root").alias("family"), part.alias("part"), "parts", F.lit(home).alias("home"), "n_shingles"]
    elsewhere = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> own")
    return placed.select(row(F.col("own"), True)).union(elsewhere.select(row(F.col("part"), False)))


def _tasks():
    """Into how many tasks of bounded size a group of documents is cut."""
    return F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")


def _joined_across_parts(roots: DataFrame, parts: DataFrame, docs: DataFrame) -> DataFrame:
    """``roots(node, root)`` after also following the links between different parts of a family.

    Of two linked members in different groups, one at least is outside the family's largest
    group, so only such members are sent to other parts.
    """
    divided = parts.where("home and parts > 1").select("doc_id", "family", "part", "n_shingles")
    if divided.isEmpty():
        return roots
    roots = cut_lineage(roots)
    divided = divided.join(roots.withColumnRenamed("node", "doc_id"), "doc_id")
    largest = divided.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("groups"))
    members = cut_lineage(divided.join(largest.where("groups > 1").drop("groups"), "family"))
    n = members.count()
    if not n:
        return roots
    texts = _with_texts(members, docs)
    common = np.zeros(COUNTERS, np.int64)
    counted = texts.select("text").sample(min(1.0, COUNTED_DOCUMENTS / n), seed=3).mapInArrow(_counted, "counter bigint, n bigint")
    counts = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common[np.asarray(counts.column("counter")).astype(np.int64)] = np.asarray(counts.column("n"))
    schema = "doc_id bigint, family bigint, part int, root bigint, shingle bigint, early boolean"
    rarest = lambda rows: rows.select("doc_id", "family", "part", "root", "text").mapInArrow(_rarest(common), schema)
    held = rarest(texts).groupBy("family", "shingle", F.col("part").alias("host")).agg(
        F.max("early").alias("host_early"), F.min("root").alias("least"), F.max("root").alias("most")
    )
    visits = (
        rarest(texts.where("root <> largest"))
        .join(held, ["family", "shingle"])
        .where("part <> host and (early or host_early) and (least <> root or most <> root)")
        .select("doc_id", "family", F.col("host").alias("part"))
        .distinct()
    )
    visits = cut_lineage(visits.join(members.select("doc_id", "root", "n_shingles"), "doc_id"))
    lots = visits.groupBy("family", "part").agg(_tasks().alias("lots"))
    row = lambda lot, visiting: ["doc_id", "family", "part", "root", lot.alias("lot"), F.lit(visiting).alias("visits")]
    guests = visits.join(lots, ["family", "part"]).select(row(F.expr("int(pmod(xxhash64(doc_id, 1), lots))"), True))
    hosts = members.join(lots, ["family", "part"]).select(row(F.explode(F.sequence(F.lit(0), F.col("lots") - 1)), False))
    met = _with_texts(guests.union(hosts), docs).select("family", "part", "lot", "root", "visits", "text")
    joined = components(met.groupBy("family", "part", "lot").applyInArrow(_compare_visitors, "a bigint, b bigint"))
    return roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("joined")), "root", "left").select("node", F.coalesce("joined", "root").alias("root"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
