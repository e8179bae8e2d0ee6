"""The most similar portfolios: for each owner, the others whose holdings overlap most with its own.

Common items, such as a government bond that every fund holds, would pair all owners with each
other. The owners of a scope are therefore dealt into large blocks and, again, into lots of visitors.
A task gets one block and one lot, looks up each visitor's items among the holdings of the block and
keeps its ``k`` best peers there. Pairs exist only inside a task, and a portfolio travels once for
each lot and block of its scope: a single time up to tens of thousands of owners.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortrank.session import cut_lineage, ship_with_tasks

#: Owners in a block.
BLOCK = 65536
#: Visitors that one task compares with a block.
VISITORS = 32768
#: Holdings in a block or a lot of visitors, so that large portfolios make smaller ones.
HOLDINGS = 1 << 21
PLACES = 9


def rounded(values: np.ndarray, places: int = PLACES) -> np.ndarray:
    """Rounded half away from zero."""
    scale = 10.0**places
    return np.copysign(np.floor(np.abs(values) * scale + 0.5) / scale, values) + 0.0


def _best_peers(k: int):
    def best(table: pa.Table) -> pa.Table:
        """The ``k`` best hosts of each visitor in ``scope, owner, items, weights, visits, hosts``."""
        table = table.take(pc.sort_indices(table.column("owner"))).combine_chunks()
        items, weights = table.column("items").combine_chunks(), table.column("weights").combine_chunks()
        size = np.asarray(items.value_lengths())
        item = np.asarray(items.flatten().dictionary_encode().indices, np.int64)
        weight = np.asarray(weights.flatten())
        edge = np.concatenate([[0], np.cumsum(size)])
        owner = np.repeat(np.arange(len(table)), size)
        held = np.flatnonzero(np.asarray(table.column("hosts"))[owner])
        held = held[np.argsort(item[held], kind="stable")]
        start = np.concatenate([[0], np.cumsum(np.bincount(item[held], minlength=item.max(initial=-1) + 1))])
        host, share = owner[held], weight[held]
        found = []
        for i in np.flatnonzero(np.asarray(table.column("visits"))):
            mine = item[edge[i] : edge[i + 1]]
            first, last = start[mine], start[mine + 1]
            spans = [slice(a, b) for a, b in zip(first.tolist(), last.tolist())]
            at = np.concatenate([host[x] for x in spans])
            least = np.minimum(np.concatenate([share[x] for x in spans]), np.repeat(weight[edge[i] : edge[i + 1]], last - first))
            shared = np.bincount(at, minlength=len(table))
            shared[i] = 0
            overlap = np.bincount(at, weights=least, minlength=len(table))
            peers = np.flatnonzero(shared)
            if len(peers) > k:
                # Rounding may still lift a peer that is just below the last place.
                distance = -overlap[peers]
                peers = peers[~(distance > np.partition(distance, k - 1)[k - 1] + 10.0**-PLACES * 2)]
            near = rounded(overlap[peers])
            # Owners are sorted, so equal overlaps stay in the order of their ids.
            for n in np.argsort(-near, kind="stable")[:k]:
                found.append((i, peers[n], near[n], shared[peers[n]]))
        i, j, overlap, shared = zip(*found) if found else ((),) * 4
        rows = pa.array(i, pa.int64())
        columns = [table.column("scope").take(rows), table.column("owner").take(rows), table.column("owner").take(pa.array(j, pa.int64())), pa.array(overlap, pa.float64()), pa.array(shared, pa.int64())]
        return pa.table(columns, ["scope", "owner", "peer", "overlap", "shared"])

    return best


PEERS = "scope string, owner string, peer string, overlap double, shared bigint"


def met(portfolios: DataFrame) -> DataFrame:
    """``portfolios(scope, owner, items, weights)`` once for each ``block`` and ``lot`` where an owner visits or hosts.

    Every two owners of a scope meet once in each direction.
    """

    def parts(owners: int) -> Column:
        return F.ceil(F.greatest(F.count("*") / owners, F.sum(F.size("items")) / HOLDINGS)).cast("int")

    # One row for each scope.
    grid = F.broadcast(portfolios.groupBy("scope").agg(parts(BLOCK).alias("blocks"), parts(VISITORS).alias("lots")))
    own = {"block": F.pmod(F.xxhash64("owner"), "blocks").cast("int"), "lot": F.pmod(F.xxhash64("owner", F.lit(1)), "lots").cast("int")}
    cells = F.expr(
        """concat(
            transform(sequence(0, lots - 1), x -> struct(block, x as lot, x = lot as visits, true as hosts)),
            transform(filter(sequence(0, blocks - 1), x -> x <> block), x -> struct(x as block, lot, true as visits, false as hosts)))"""
    )
    columns = ["scope", "owner", "items", "weights"]
    return portfolios.join(grid, "scope").withColumns(own).select(*columns, F.explode(cells).alias("cell")).select(*columns, "cell.*")


def top_overlaps(holdings: DataFrame, k: int = 5) -> DataFrame:
    """``scope, owner, place, peer, overlap, shared`` from ``holdings(scope, owner, item, value)``, all text but the value.

    An item's weight is its value over the owner's total in the scope; the overlap of two owners is
    the sum of the smaller weights over the items both hold, rounded to nine places. Each owner
    gets its ``k`` best peers of the same scope, equal ones by id; peers without a common item
    never appear. Values must be positive and the rows unique by scope, owner and item.
    """
    ship_with_tasks(sys.modules[__name__])
    folded = holdings.groupBy("scope", "owner").agg(F.sort_array(F.collect_list(F.struct("item", "value"))).alias("held"))
    # Added in the order of the items, so that a portfolio always gets the same bits.
    folded = folded.withColumn("total", F.aggregate("held", F.lit(0.0), lambda a, h: a + h["value"]))
    folded = cut_lineage(folded.select("scope", "owner", F.col("held.item").alias("items"), F.transform("held", lambda h: h["value"] / F.col("total")).alias("weights")))
    near = met(folded).groupBy("scope", "block", "lot").applyInArrow(_best_peers(k), PEERS)

    best = Window.partitionBy("scope", "owner").orderBy(F.desc("overlap"), "peer")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select(
        "scope", "owner", F.col("place").cast("bigint").alias("place"), "peer", "overlap", "shared"
    )
