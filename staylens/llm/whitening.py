"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Blocks of centred rows are reduced to triangular factors by QR, and the factors to one,
so that only a matrix as wide as a vector ever leaves the tasks. Its singular values and
vectors are those of all rows. No product of two columns is summed up, which
would lose half of the digits of weak components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import slices
from staylens.llm.singular import right_singular_vectors

MERGED_AT_ONCE = 16
FOLDED = "size int, part binary"


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, vectors)`` per slice of a batch and vector length: places in the slice, one vector a row."""
    for part in slices(batches, 1_000):
        sizes = np.diff(part[column].offsets.to_numpy())
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            yield part.take(pa.array(rows)), part[column].take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


def _folded(vectors: DataFrame, step: Callable, merge: Callable, dtype: type) -> dict[int, np.ndarray]:
    """For each vector length, ``step`` of all blocks of vectors, put together by ``merge``.

    Each task returns one small matrix per length. They are merged some at a time
    in further tasks until few are left for the driver.
    """
    def rows(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array(
            [m.tobytes() for m in held.values()], pa.binary())], ["size", "part"])

    def together(parts: Iterator[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
        held: dict[int, np.ndarray] = {}
        for size, part in parts:
            held[size] = merge(held[size], part) if size in held else part
        return held

    def read(sizes: list[int], parts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        return ((s, np.frombuffer(p, dtype)) for s, p in zip(sizes, parts))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(together((x.shape[1], step(x)) for _, x in _blocks(batches, 1)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(together(x for b in batches for x in read(b[0].to_pylist(), b[1].to_pylist())))

    tasks, parts = vectors.rdd.getNumPartitions(), vectors.mapInArrow(fold, FOLDED)
    while tasks > MERGED_AT_ONCE:
        tasks = -(-tasks // MERGED_AT_ONCE)
        parts = parts.repartition(tasks).mapInArrow(join, FOLDED)
    left = parts.collect()
    return together(read([r["size"] for r in left], [bytes(r["part"]) for r in left]))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact: whole numbers of 64 bits where they suffice, else of any size."""
    middle = sums // n
    near, rest = x - middle, sums - n * middle
    if n * (int(np.abs(near).max()) + 1) >= 1 << 62:
        near = near.astype(object)
    return near * n - rest


def _squares(d: np.ndarray) -> pa.Array:
    most = int(np.abs(d).max())
    if most * most * d.shape[1] < 1 << 63:
        return pa.array((d * d).sum(axis=1).astype(np.int64)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in d.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each vector of whole numbers on up to ``components`` axes without correlation and of variance one.

    Returns one row per vector:

    - vec_id, and n, the number of vectors that the axes were fitted to;
    - deviation: sum over dimensions of ``(n * x - sum of x) ** 2``, exact;
    - whitened: its components, by falling variance, and explained: each one's share of the whole variance;
    - identity_error: largest distance of the components' covariance, measured over all rows, from the identity.

    All vectors count, repeated ones too. Vectors of different lengths have no
    dimensions in common, so each length is fitted by itself. Axes without variance are
    left out: fewer vectors than dimensions, constant or repeated dimensions give fewer
    components, a single vector none. Null vectors, empty ones and those with null entries
    are left out. Fractions must be scaled to whole numbers first.
    """
    name = f"`{vector}`"
    given = (vectors.filter(F.col(name).isNotNull() & (F.size(name) > 0) & F.forall(name, lambda v: v.isNotNull()))
             .select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(name).cast("array<long>").alias("vector")))
    sums = _folded(given, lambda x: np.r_[len(x), x.sum(axis=0)], np.add, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        n, *total = sums[x.shape[1]].tolist()
        return _deviations(x, n, np.array(total)).astype(float) / n

    def triangle(x: np.ndarray) -> np.ndarray:
        r = np.linalg.qr(np.vstack([x, np.zeros((max(0, x.shape[1] - len(x)), x.shape[1]))]), mode="r")
        return r.ravel()

    def stacked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wide = round(len(a) ** 0.5)
        return triangle(np.vstack([a.reshape(wide, wide), b.reshape(wide, wide)]))

    factors = _folded(given, lambda x: triangle(centred(x)), stacked, float)
    axes, explained = {}, {}
    for size, factor in factors.items():
        squares, directions = right_singular_vectors(factor.reshape(size, size), components)
        found = squares[:directions.shape[1]]
        axes[size] = directions / np.sqrt(found / int(sums[size][0]))
        explained[size] = (found / squares.sum()).tolist() if len(found) else []

    def products(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ axes[x.shape[1]]
        return np.vstack([w.sum(axis=0), w.T @ w]).ravel()

    errors = {}
    for size, total in _folded(given, products, np.add, float).items():
        k, n = len(explained[size]), int(sums[size][0])
        mean, squares = np.split(total.reshape(k + 1, k) / n, [1])
        errors[size] = float(np.abs(squares - mean.T @ mean - np.eye(k)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, 1):
            size, rows = x.shape[1], len(x)
            n, *total = sums[size].tolist()
            d = _deviations(x, n, np.array(total))
            w = (d.astype(float) / n) @ axes[size]
            ends = pa.array(np.arange(rows + 1, dtype=np.int32) * w.shape[1])
            shares = np.tile(np.array(explained[size], float), rows)
            yield pa.RecordBatch.from_arrays(
                [part[0], pa.array(np.full(rows, n)), _squares(d), pa.ListArray.from_arrays(ends, pa.array(w.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(shares)), pa.array(np.full(rows, errors[size]))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = given.schema["vec_id"].dataType.simpleString()
    return given.mapInArrow(project, f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, "
                                     "explained array<double>, identity_error double")
