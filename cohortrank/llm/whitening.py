"""Whitening of embedding vectors by a shifted Cholesky QR factorisation.

The vectors, less their mean, form a tall matrix whose rows are spread over the cluster. Each
pass sums the products of its columns (the Gram matrix), factorises that small matrix and
divides the rows by the factor, which leaves columns closer to orthonormal. A small shift keeps
the factorisation possible when columns depend on each other. The factors multiplied together
are the triangular matrix R of the whole table; its singular vectors are the principal
components and its singular values their spread. Only sums as large as R leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortrank.plans.common import read_table

COMPONENTS = 32
#: Entries are rounded down to multiples of 1 / SCALE and counted from -OFFSET.
SCALE = 64
OFFSET = 1_000_000
#: Vectors with an entry of this size or more are not usable, as sums over them leave 64 bits.
LARGEST = 2.0**30
PASSES = 6
#: Largest distance of a Gram matrix from the identity that ends the passes.
ORTHOGONAL = 1e-10
#: Rows worked on at a time.
BLOCK_ROWS = 4096


def whole_steps(vector: Column) -> Column:
    """``floor(64 * c) + 1000000`` for each entry; null unless all entries are present and below ``LARGEST``."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + OFFSET))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer rows of batches of ``id, steps``."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part.column(0), np.asarray(part.column(1).flatten(), np.int64).reshape(len(part), width)


@dataclass
class Whitener:
    """A fitted whitening: ``count`` vectors with per-dimension ``sums``, and the factors of their matrix."""

    count: int
    sums: np.ndarray
    factors: list[np.ndarray]
    components: np.ndarray | None = None
    variances: np.ndarray | None = None

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. The difference is exact before its one division."""
        return (rows * self.count - self.sums) / self.count

    def orthogonal(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows divided by all factors found so far."""
        out = self.centred(rows)
        for factor in self.factors:
            out = _divided(out, factor)
        return out

    def finish(self) -> None:
        """Components and variances from the singular vectors and values of all factors multiplied."""
        r = np.eye(len(self.sums))
        for factor in self.factors:
            r = factor @ r
        _, spread, self.components = np.linalg.svd(r)
        noise = spread.max(initial=0.0) * len(spread) * 1e-14
        self.variances = np.where(spread > noise, spread, 0.0) ** 2 / self.count

    def whitened(self, rows: np.ndarray, k: int) -> np.ndarray:
        """Projections on the first ``k`` components over their standard deviation, NaN where that is 0."""
        deviation = np.sqrt(self.variances[:k])
        return self.centred(rows) @ self.components[:k].T / np.where(deviation > 0, deviation, np.nan)


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solves ``x @ factor = rows`` for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(steps: DataFrame, width: int, columns) -> np.ndarray:
    """The Gram matrix of the rows that ``columns`` makes of the integer rows: one sum for each pair of columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, rows in _blocks(batches, width):
            made = columns(rows)
            total = total + made.T @ made
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])

    # As many rows as the matrix has cells, whatever the number of vectors.
    cells = steps.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (np.asarray(c) for c in cells.columns)
    out = np.zeros((i.max(initial=-1) + 1,) * 2)
    out[i, j] = out[j, i] = total
    return out


def _sums(steps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors of the most common width, the wider one of equals, and their exact sums per dimension."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            widths = np.asarray(batch.column(1).value_lengths())
            for width in np.unique(widths[widths > 0]):
                part = batch.filter(pa.array(widths == width))
                for _, rows in _blocks([part], int(width)):
                    n, total = found.get(width, (0, 0))
                    found[width] = n + len(rows), total + rows.sum(axis=0)
        for width, (n, total) in found.items():
            columns = [np.full(width, width), np.arange(width), np.full(width, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["width", "place", "n", "total"])

    rows = steps.mapInArrow(totals, "width bigint, place bigint, n bigint, total bigint").groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = rows.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("width")).first()
    return (best["n"], np.array([s["total"] for s in best["sums"]])) if best else (0, np.zeros(0, np.int64))


def fit(steps: DataFrame) -> Whitener:
    """The whitening of all integer vectors in ``steps(id, steps)``."""
    count, sums = _sums(steps)
    model = Whitener(count, sums, [])
    width = len(sums)
    rows = steps.where(F.size("steps") == width)
    for _ in range(PASSES if count else 0):
        gram = _gram(rows, width, model.orthogonal)
        done = np.abs(gram - np.eye(width)).max() < ORTHOGONAL
        # Largest rounding error of the sums behind the Gram matrix.
        shift = 0.0 if done else 11 * width * (width + 1) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
        model.factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        if done:
            break
    model.finish()
    return model


def exact_squares(rows: np.ndarray) -> list[int]:
    """The sum of squares of each row of 64-bit integers, as Python integers of any size."""
    if not rows.size or float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0**62:
        return (rows * rows).sum(axis=1).tolist()
    high, low = rows >> 28, rows & ((1 << 28) - 1)
    parts = [(x * y).astype(object).sum(axis=1) for x, y in ((high, high), (high, low), (low, low))]
    return [int(a << 56) + int(b << 29) + int(c) for a, b, c in zip(*parts)]


def whitened_vectors(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``, a row for each vector and component.

    All usable vectors are fitted: those without a null, non-finite or enormous entry,
    and of the most common length if lengths differ. Others give no rows. ``deviation`` is the exact sum of
    ``(n * x - S) ** 2``. A component in which the vectors don't vary has a null ``whitened``
    value and explains 0; it is left out of ``identity_error``. Repeated rows and rows without an
    id count like others, and an empty table gives no rows. Other columns are not read.
    """
    steps = vectors.select(F.col(f"`{id_column}`").alias("id"), whole_steps(F.col(f"`{vector_column}`")).alias("steps")).where("steps is not null")
    model = fit(steps)
    width = len(model.sums)
    k = min(components, width)
    rows = steps.where(F.size("steps") == width) if width else steps.where(F.lit(False))
    varying = int((model.variances[:k] > 0).sum())
    error = None
    if varying:
        # A column of ones adds each component's sum to the products.
        gram = _gram(rows, width, lambda x: np.column_stack([model.whitened(x, varying), np.ones(len(x))])) / model.count
        mean = gram[-1, :-1]
        error = float(np.abs(gram[:-1, :-1] - np.outer(mean, mean) - np.eye(varying)).max())
    explained = model.variances[:k] / (model.variances.sum() or 1.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches, width):
            n = len(x)
            values = model.whitened(x, k).ravel()
            squares = pa.array(exact_squares(x * model.count - model.sums), pa.decimal128(38, 0))
            repeated = np.repeat(np.arange(n), k)
            columns = [
                ids.take(pa.array(repeated)), pa.array(np.tile(np.arange(1, k + 1), n), pa.int32()), pa.array(np.full(n * k, model.count), pa.int64()),
                squares.take(pa.array(repeated)), pa.array(values, from_pandas=True), pa.array(np.tile(explained, n)), pa.array([error] * (n * k), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = steps.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        describe, f"id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened. A deviation beyond 64 bits is null here."""
    found = whitened_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained", "identity_error")
