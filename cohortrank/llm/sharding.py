"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their id and content. A keyed permutation gives each number
its place in the shuffled order, and places are dealt to the shards in turn. The same rows and
key give the same shards again, however the input is split into files, and the shard and slot
of any row follow from its number alone, as its number does from shard and slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from cohortrank.llm.permutation import Permutation
from cohortrank.plans.common import read_table
from cohortrank.session import cut_lineage

SHARDS = 40
SHUFFLE_KEY = 2027


@dataclass(frozen=True)
class ShardPlan:
    """Shard and slot of every row number of a table with ``rows`` rows."""

    rows: int
    shards: int
    key: int

    def place(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``shard, slot`` of each row number."""
        places = Permutation(self.rows, self.key).places(numbers)
        return places % self.shards, places // self.shards

    def number(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The row number at each slot of a shard."""
        return Permutation(self.rows, self.key).numbers(np.asarray(slots) * self.shards + np.asarray(shards))


def numbered_rows(table: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, int]:
    """``row_number, row`` for every row, numbered from 0 by id and content, and the number of rows.

    ``row`` holds the given columns, so that none can clash. Rows are range-partitioned and only
    counted per partition to find where a partition's numbers begin. Rows that are equal in all
    columns may swap numbers, which changes nothing; they are spread over partitions like others.
    """
    plain = [c for c, t in zip(table.columns, table.schema) if not isinstance(t.dataType, (ArrayType, MapType, StructType, VariantType))]
    rows = table.select(
        F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"),
        F.col(f"`{id_column}`").alias("id"),
        F.xxhash64(*[F.col(f"`{c}`") for c in plain]).alias("content"),
        F.monotonically_increasing_id().alias("position"),
    )
    order = ["id", "content", "position"]
    # The low 33 bits of the increasing id count the rows of a partition.
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.select(F.spark_partition_id().alias("part"), within.alias("within"), "row"))
    counts = placed.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # One row per shuffle partition.
    numbered = placed.join(F.broadcast(starts), "part").select((F.col("start") + F.col("within")).alias("row_number"), "row")
    return numbered, total


def shuffled_shards(table: DataFrame, shards: int = SHARDS, key: int = SHUFFLE_KEY, id_column: str = "doc_id") -> DataFrame:
    """``row_number, shard, slot, row`` for every row of ``table``; ``row`` holds its columns.

    Shards hold equally many rows, give or take one, and the slots of a shard run from 0 without
    gaps. Nulls in any column, null ids included, very long values and repeated rows are rows like
    others. With fewer rows than shards, some shards stay empty; an empty table gives no rows.
    """
    numbered, total = numbered_rows(table, id_column)
    plan = ShardPlan(total, shards, key)

    @F.pandas_udf("shard int, slot bigint")
    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = plan.place(numbers.to_numpy())
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return numbered.withColumn("place", place("row_number")).select("row_number", "place.shard", "place.slot", "row")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write ``slot, row`` as Parquet, one folder for each shard, for reading in slot order.

    A shard is cut into several files if it is large; their names follow the slots.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "slot", "row").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 16).cast("bigint")
    docs = read_table(spark, data_dir, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
