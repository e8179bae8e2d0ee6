"""Shuffled shards: an even deal, reproducible whatever the partitions, and computable both ways."""

import numpy as np
import pytest

from cohortrank.llm import sharding
from cohortrank.llm.permutation import Permutation
from tests.llm.rows import documents, table


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000])
def test_permutation_is_one_to_one_and_reversible(size):
    numbers = np.arange(size)
    shuffle = Permutation(size, 7)
    places = shuffle.places(numbers)
    assert sorted(places) == list(range(size))
    assert (shuffle.numbers(places) == numbers).all()
    assert size < 16 or (places != Permutation(size, 8).places(numbers)).any()


def placed(df, **options):
    return sorted(((r["shard"], r["slot"], r["row_number"], tuple(r["row"])) for r in sharding.shuffled_shards(df, **options).collect()), key=repr)


def test_rows_are_dealt_evenly_and_alike_for_any_partitions(spark):
    rows = documents() + [(None, None)] * 9 + [(5, "again")] * 4
    docs = table(spark, rows).withColumnRenamed("anchor", "shard").withColumnRenamed("n_words", "slot")
    got = placed(docs.repartition(5), shards=6)
    assert got == placed(docs.coalesce(1), shards=6)
    assert sorted((r[3][0] is None, r[3][0] or 0, r[3][1] or "") for r in got) == sorted((a is None, a or 0, b or "") for a, b in rows)
    counts = [sum(r[0] == s for r in got) for s in range(6)]
    assert max(counts) - min(counts) <= 1
    for s in range(6):
        assert sorted(r[1] for r in got if r[0] == s) == list(range(counts[s]))
    plan = sharding.ShardPlan(len(rows), 6, sharding.SHUFFLE_KEY)
    assert [r[2] for r in got] == plan.number([r[0] for r in got], [r[1] for r in got]).tolist()


def test_fewer_rows_than_shards_and_none(spark):
    assert len({r[0] for r in placed(table(spark, [(1, "a"), (2, None)]), shards=40)}) == 2
    assert placed(table(spark, []), shards=40) == []


def test_written_shards_hold_every_row_in_slot_order(spark, tmp_path):
    sharding.write_shards(sharding.shuffled_shards(table(spark), shards=3), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(documents())
    for s in range(3):
        slots = [r["slot"] for r in back.where(f"shard = {s}").collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_document_shards_columns(spark, odd):
    got = sharding.document_shards(spark, odd)
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    empty = got.where("size = 16").collect()
    assert empty and all(r["text_crc32"] == 0 for r in empty)
    assert got.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
