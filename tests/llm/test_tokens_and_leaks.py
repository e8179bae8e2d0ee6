"""Packing and training order as exact round trips; benchmark matching against plain edit distance."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortrank.llm import decontamination, packing, training_order
from cohortrank.llm.permutation import Permutation
from tests.llm.rows import documents, sentence, table


def whole(name, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_back_the_tokens(spark, name):
    rows = documents() + [(60, "It's A.B, c.) ÉA. d,e <|endoftext|> 12.5")]
    got = packing.pack(table(spark, rows), os.path.join(os.environ["TOKENIZER_DIR"], name), sequence_tokens=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in rows:
        if i not in (None, 41):
            assert sum((ids for _, ids in sorted(pieces[i])), []) == whole(name, text)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 64 or number == len(sequences) - 1)


def test_training_order_holds_every_token_whatever_the_partitions(spark, tmp_path):
    rows = documents()
    options = {"tokens": 32, "shard_sequences": 16}
    for n in (1, 5):
        training_order.write_training_order(table(spark, rows).repartition(n), str(tmp_path / str(n)), packing.word_tokenizer(), key=5, **options)
    files = sorted((tmp_path / "1" / "shards").glob("*.ids"))
    assert [f.read_bytes() for f in files] == [f.read_bytes() for f in sorted((tmp_path / "5" / "shards").glob("*.ids"))]
    assert all(f.stat().st_size == 16 * 64 for f in files[:-1])
    got = sorted(training_order.read_training_order(spark, str(tmp_path / "5"), **options).collect())
    assert [r["slot"] for r in got] == list(range(len(got))) and all(r["shard"] == r["slot"] // 16 for r in got)
    assert got[21:] == sorted(training_order.read_training_order(spark, str(tmp_path / "5"), first_slot=21, **options).collect())
    # Back in their first order, the sequences are the texts' tokens one after the other.
    numbers = Permutation(len(got), 5).numbers(np.arange(len(got)))
    line = np.concatenate([np.frombuffer(got[i]["ids"], "<u2") for i in np.argsort(numbers)]).tolist()
    tokens = sum(r["n_tokens"] for r in got)
    assert set(line[tokens:]) <= {packing.END_ID} and {i for r in got for i in r["doc_ids"]} == {i for i, _ in rows}
    with_id = sorted((i, t) for i, t in rows if i is not None and i != 41)
    for i, text in with_id:
        ids = whole("word_bpe_49k.json", text)
        assert any(line[a : a + len(ids)] == ids for a in range(tokens)), i
    assert tokens == sum(len(whole("word_bpe_49k.json", t)) for _, t in rows)


def test_texts_are_unpacked_where_they_are_encoded(spark):
    ordered = training_order.tokens_in_order(table(spark, documents()), packing.word_tokenizer())
    after_shuffle = ordered._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert after_shuffle.count("MapInArrow") == 1


def test_shards_are_not_loaded_whole(spark, tmp_path):
    training_order.write_training_order(table(spark, documents()), str(tmp_path), packing.word_tokenizer(), key=5)
    read = training_order.read_training_order(spark, str(tmp_path))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "content" not in plan.split("ReadSchema")[1]


def test_training_order_of_nothing(spark, tmp_path):
    training_order.write_training_order(table(spark, []), str(tmp_path / "none"), packing.word_tokenizer(), key=5)
    assert training_order.read_training_order(spark, str(tmp_path / "none")).count() == 0


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_closest_stretch():
    r = random.Random(4)
    for _ in range(300):
        item, text = ("".join(r.choice("ab c") for _ in range(r.randint(a, 15))) for a in (1, 0))
        assert decontamination.closest(item, text)[0] == distance(item, text)


def test_items_with_a_shared_or_missing_id(spark):
    items = [(1, sentence(80, 20)), (1, sentence(81, 20)), (1, sentence(81, 20).upper()), (None, sentence(82, 20))]
    rows = [(i, f"before {text} after") for i, (_, text) in enumerate(items)] + [(9, sentence(83, 50))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.leaked_items(table(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"] or 0) for r in got) == [(0, 1), (1, 1), (2, 1), (3, 0)]


def test_short_items_are_whole_words_or_nothing(spark):
    rows = [(1, "eyes now see 42"), (2, "he said: Yes now see 4!"), (3, "yes now see 4"), (4, "yes"), (5, "yes now see"), (6, "eyes now see 4, yes now see 4")]
    benchmark = spark.createDataFrame([(1, "yes now see 4"), (2, "yes")], "item_id bigint, text string")
    got = decontamination.leaked_items(table(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(2, 1), (3, 1), (6, 1)]


def test_leaks_with_edits(spark):
    item = sentence(77, 30)
    changed = item[:20] + "?" + item[21:60] + item[63:]
    far = "".join(c if i % 9 else "?" for i, c in enumerate(item))
    rows = documents() + [(70, f"before {item.upper()} after"), (71, f"a  {changed}\nb"), (72, far), (73, item[: len(item) // 2])]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, ""), (3, None), (4, sentence(78, 20))], "item_id bigint, text string")
    got = {r["doc_id"]: (r["item_id"], r["places"], r["distance"]) for r in decontamination.leaked_items(table(spark, rows), benchmark).collect()}
    assert got == {70: (1, 1, 0), 71: (1, 1, 4)}
    clean = decontamination.clean_documents(table(spark, rows), benchmark)
    assert clean.count() == len(rows) - 2 and clean.columns == table(spark).columns
    assert decontamination.leaked_items(table(spark), benchmark.limit(0)).count() == 0
