"""Training sequences in a shuffled order, as binary shards for sequential reading.

All documents, in the order of their ids, form one line of tokens that is cut into sequences of
equal length. A keyed permutation gives each sequence its slot in the training order: the same
documents and key give the same order again, however the input is split into files. Shards are
plain files of token ids. Every sequence has the same length in bytes, so a training run that
stopped at a slot knows the file and the byte to go on from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.llm.packing import END_ID, TOKEN_TABLE, encoded, unpacked, with_offsets, word_tokenizer
from cohortrank.llm.permutation import Permutation
from cohortrank.plans.common import read_table
from cohortrank.session import run_folder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
#: Sequences that a task reads from a shard at once.
READ_SEQUENCES = 256
#: Ids take 16 bits, so the tokenizer may have at most 65,536.
ID = np.dtype("<u2")
#: What is kept of each slot beside its ids.
SLOT_NAMES, SLOT_TYPES = ["n_tokens", "doc_ids"], [pa.int64(), pa.list_(pa.int64())]


def _pressed(data: bytes) -> bytes:
    """``data`` compressed for a shuffle, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _whole(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _pressed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (x.as_py() for x in batch.column(1))
        pressed = pa.array([None if t is None else _pressed(t.encode()) for t in texts], pa.binary())
        yield batch.set_column(1, "text", pressed)


def _whole_texts(pressed: pa.Array) -> pa.Array:
    return pa.array([None if x is None else _whole(x).decode() for x in pressed.to_pylist()], pa.string())


def _pieces(tokens: int, shuffle: Permutation):
    """Each document's share of each sequence that it reaches into, with the sequence's slot."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, offset, ids in zip(*(x.to_pylist() for x in batch.columns)):
                ids = unpacked(ids)
                if ids.max() > np.iinfo(ID).max:
                    raise ValueError("the tokenizer has ids beyond 16 bits")
                cuts = [0, *range(tokens - offset % tokens, n, tokens), n]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rows.append((*divmod(offset + a, tokens), doc_id, _pressed(ids[a:b].astype(ID).tobytes())))
            sequence, *others = zip(*rows) if rows else [[]] * 4
            slot = pa.array(shuffle.places(np.array(sequence, np.int64)))
            columns = [pa.array(x, t) for x, t in zip(others, [pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([slot, *columns], ["slot", "place", "doc_id", "ids"])

    return cut


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _writer(folder: str, tokens: int, shard_sequences: int):
    """Writes pieces sorted by slot and place into a file of ids and one of documents for each shard, and lists the shards."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        out = name = shard = None
        slot, filled, docs = -1, 0, []
        listed, written = [], []

        def end_slot() -> None:
            nonlocal filled, docs
            if slot >= 0 and docs:
                out.write(np.full(tokens - filled // ID.itemsize, END_ID, ID).tobytes())
                listed.append((filled // ID.itemsize, docs))
            filled, docs = 0, []

        def end_shard() -> None:
            if out is not None:
                out.close()
                columns = [pa.array(x, t) for x, t in zip(zip(*listed), SLOT_TYPES)]
                with storage.open_output_stream(f"{name}.docs") as docs_out, pa.ipc.new_file(docs_out, pa.schema(zip(SLOT_NAMES, SLOT_TYPES))) as slots:
                    slots.write(pa.RecordBatch.from_arrays(columns, SLOT_NAMES))
                # A task that runs again replaces the files by equal ones; the ids come last.
                storage.move(f"{name}.docs", f"{root}/{shard:08d}.docs")
                storage.move(name, f"{root}/{shard:08d}.ids")
                written.append((shard, len(listed)))
                listed.clear()

        for batch in batches:
            for here, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("slot", "doc_id", "ids"))):
                if here != slot:
                    end_slot()
                    if here // shard_sequences != shard:
                        end_shard()
                        shard = here // shard_sequences
                        name = f"{root}/_{shard:08d}-{uuid.uuid4().hex}"
                        out = storage.open_output_stream(name)
                    slot = here
                ids = _whole(ids)
                out.write(ids)
                filled += len(ids)
                docs.append(doc_id)
        end_slot()
        end_shard()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*written) if written else ([], []))], ["shard", "sequences"])

    return write


def tokens_in_order(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """:func:`encoded` over ``docs(doc_id, text)`` in the order of their ids.

    Texts are as large as the input, so they are compressed for the shuffle. The process that
    encodes them also unpacks them: a second one beside it would take as much memory again.
    """
    line = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("order"))
    pressed = line.mapInArrow(_pressed_texts, "doc_id bigint, text binary, order bigint")
    moved = pressed.repartitionByRange("doc_id", "order")
    return encoded(moved.sortWithinPartitions("doc_id", "order"), tokenizer_file, texts_of=_whole_texts)


def write_training_order(docs: DataFrame, folder: str, tokenizer_file: str, key: int, tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> None:
    """Write ``docs(doc_id, text)`` as shuffled sequences below ``folder``.

    ``shards/<number>.ids`` holds ``shard_sequences`` sequences (the last file the rest) of
    ``tokens`` 16-bit little-endian ids each, and the Arrow file ``<number>.docs`` the documents in each
    of its slots; ``index`` is a Parquet table of the shards. Slots run from 0 without gaps. Each text is followed by the end id, which also fills up
    the one short sequence. A null or empty text is its end id alone, repeated rows are kept, and an
    empty table gives no shards. Other columns are not read.
    """
    tokens_in_order(docs, tokenizer_file).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    placed = with_offsets(docs.sparkSession.read.schema(TOKEN_TABLE).parquet(f"{folder}/tokens"))
    total = placed.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    shuffle = Permutation(-(-total // tokens), key)
    pieces = placed.select("doc_id", "n_tokens", "offset", "ids").mapInArrow(_pieces(tokens, shuffle), "slot bigint, place bigint, doc_id bigint, ids binary")
    storage, root = _storage(f"{folder}/shards")
    storage.create_dir(root, recursive=True)
    shards = max(1, -(-shuffle.size // shard_sequences))
    # A task for each shard, known without looking at the pieces first.
    dealt = pieces.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
    ordered = dealt.sortWithinPartitions("slot", "place")
    written = ordered.select("slot", "doc_id", "ids").mapInArrow(_writer(f"{folder}/shards", tokens, shard_sequences), "shard bigint, sequences bigint")
    written.write.parquet(f"{folder}/index")
    storage.delete_dir(f"{root.removesuffix('/shards')}/tokens")


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot, shard, n_tokens, doc_ids, ids`` from the shard files, from ``first_slot`` on. Files before it are not read."""
    stride = tokens * ID.itemsize

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(f"{folder}/shards")
        for shard in (x for batch in batches for x in batch.column(0).to_pylist()):
            first = shard * shard_sequences
            with storage.open_input_file(f"{root}/{shard:08d}.docs") as f:
                about = pa.ipc.open_file(f).get_batch(0)
            with storage.open_input_file(f"{root}/{shard:08d}.ids") as f:
                for begin in range(max(0, first_slot - first), len(about), READ_SEQUENCES):
                    lot = about.slice(begin, READ_SEQUENCES)
                    content = f.read_at(len(lot) * stride, begin * stride)
                    slots = pa.array(range(first + begin, first + begin + len(lot)), pa.int64())
                    ids = pa.array([content[i : i + stride] for i in range(0, len(content), stride)], pa.binary())
                    yield pa.RecordBatch.from_arrays([slots, pa.array([shard] * len(lot), pa.int64()), *lot.columns, ids], ["slot", "shard", *SLOT_NAMES, "ids"])

    # Spark lists the files and deals them to tasks by their length. The tasks read them in small lots.
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").option("pathGlobFilter", "*.ids").load(f"{folder}/shards")
    number = F.regexp_extract("path", r"(\d+)\.ids$", 1).cast("bigint")
    wanted = files.select(number.alias("shard")).where(F.col("shard") >= first_slot // shard_sequences)
    return wanted.mapInArrow(split, "slot bigint, shard bigint, n_tokens bigint, doc_ids array<bigint>, ids binary")


def document_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as shuffled training sequences, read back from their shards."""
    folder = run_folder(spark, "training_order")
    write_training_order(read_table(spark, data_dir, "documents"), folder, word_tokenizer(), key=2027)
    return read_training_order(spark, folder)
