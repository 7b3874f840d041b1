"""Whitening of embeddings: directions of large variance no longer outweigh
the others when vectors are compared.

Entries are put on a fixed grid of integers first, so that counts, sums and
distances from the mean are exact and don't depend on the order of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.eigen import leading_pairs
from feedlake.llm.rows import named, stored
from feedlake.session import ship_package

#: Steps of the grid in one unit, and where its zero lies.
STEPS, ZERO = 64, 1_000_000
#: Entries from here on have no place on the grid of long integers.
FAR = 5e16
#: Directions with less than this share of all variance have none to speak of.
FLAT = 1e-12


def on_grid(vector: Column) -> Column:
    """Grid places of the entries of ``vector``; null if the vector or an
    entry is null, not finite or too far out."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < FAR, F.lit(False)) & ~F.isnan(c))
    places = F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS) + ZERO).cast("long"))
    return F.when(usable, places)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrix that ``of`` makes of a batch. Each
    task adds up its own part; the result is as large as one matrix."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = of(_matrix(batch.column(0), size))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["i", "row"])

    parts = vectors.mapInArrow(part, f"i long, row array<{kind}>").select("i", F.posexplode("row").alias("j", "v"))
    exact = F.col("v").cast("decimal(38,0)") if kind == "long" else F.col("v")
    cells = parts.groupBy("i", "j").agg(F.sum(exact).alias("v")).orderBy("i", "j").toPandas()
    height = int(cells["i"].max()) + 1
    return cells["v"].to_numpy().reshape(height, -1)


def _squares(distances: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row."""
    if np.abs(distances.astype(np.float64)).max(initial=0) ** 2 * max(1, distances.shape[1]) < 2**62:
        return pa.array((distances.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    with localcontext() as context:
        context.prec = 60
        sums = [sum(int(x) ** 2 for x in row) for row in distances]
        return pa.array([Decimal(s) if s < 10**38 else None for s in sums], type=pa.decimal128(38, 0))


@dataclass
class Whitening:
    """What ``fit`` learned: the number of different vectors, their sums by
    dimension, variances (falling) and directions of the components, the
    variance of all dimensions together, and how far the covariance of the
    whitened vectors is from the identity."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float

    def transform(self, vector: Column) -> Column:
        """``deviation`` and ``whitened`` of a vector column. The deviation
        is the squared distance from the mean times the square of ``n``, null
        beyond 38 digits; ``whitened`` has an entry for each component. Null for
        vectors that can't be placed or have another length."""
        n, sums, size = self.n, np.array(self.sums, dtype=object), len(self.sums)
        mean, rest = (np.array(x, dtype=np.int64) for x in zip(*(divmod(s, n) for s in self.sums)))
        project = (self.directions / np.sqrt(self.variances)[:, None]).T
        small = all(abs(s) < 2**61 for s in self.sums)

        @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                usable = batch.is_valid()
                places = _matrix(batch.drop_null(), size)
                near = places - mean
                fits = small and np.abs(near).max(initial=0) < 2**61 // n
                far = near * n - rest if fits else places.astype(object) * n - sums
                values = (near - rest / n) @ project
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                found = pa.StructArray.from_arrays(
                    [_squares(far), pa.ListArray.from_arrays(offsets, values.ravel())], names=["deviation", "whitened"])
                at = np.cumsum(usable.to_numpy(zero_copy_only=False)) - 1
                yield found.take(pa.array(at, mask=~usable.to_numpy(zero_copy_only=False)))

        placed = on_grid(vector)
        return both(F.when(F.size(placed) == size, placed))


def fit(rows: DataFrame, vector_col: str, components: int = 16) -> Whitening | None:
    """Learn a whitening from the different vectors of ``rows``; each counts
    once, however often it occurs.

    Vectors that are null, empty or hold null or non-finite entries teach
    nothing. If lengths differ, the one that most vectors have counts, the
    larger of two equally common. Directions without variance aren't
    components. None if there is no vector."""
    ship_package(rows.sparkSession)
    vectors = stored(rows.select(on_grid(named(vector_col)).alias("x")).where(F.size("x") > 0).distinct(), "vectors")
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common["size"], common["count"]
    vectors = vectors.where(F.size("x") == size)
    # Two halves of each place are summed apart, so no sum overflows.
    high, low = _summed(vectors, size, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "long")
    sums = [(int(h) << 32) + int(l) for h, l in zip(high, low)]
    mean, rest = np.array([s // n for s in sums], dtype=np.int64), np.array([s % n / n for s in sums])

    def products(x: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
        centred = (x - mean) - rest
        centred = centred if onto is None else centred @ onto
        return centred.T @ centred

    covariance = _summed(vectors, size, products, "double").astype(np.float64) / n
    total = float(np.trace(covariance))
    variances, directions = leading_pairs(covariance, components)
    variances, directions = (x[variances > FLAT * total] for x in (variances, directions))
    error = 0.0
    if len(variances):
        onto = (directions / np.sqrt(variances)[:, None]).T
        white = _summed(vectors, size, lambda x: products(x, onto), "double").astype(np.float64) / n
        error = float(np.abs(white - np.eye(len(variances))).max())
    return Whitening(n, sums, variances, directions, total, error)
