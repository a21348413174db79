"""Whitening of embeddings by QDWH spectral divide and conquer.

Whitened vectors have the identity as their covariance: no direction outweighs another. The
covariance comes from the distinct vectors, so copies don't shape it; Spark sums it in tasks, and
only matrices of the vectors' dimension reach the driver. There, the polar factor of the shifted
covariance tells the eigenvectors above the shift from those below it. Its two projectors split the
space into invariant subspaces, which are split again until single components are left. Tasks
then get the components by broadcast and project all rows on them.

Vectors are compared and fitted on a grid of whole numbers, so their sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import stored
from feedmart.sources.tables import read_table

#: A vector entry c lies on the grid at floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 64, 1_000_000
FARTHEST = float(2**50)
COMPONENTS = 16
#: Components whose share of the variance is smaller have none but for rounding, and are left out.
LEAST_SHARE = 1e-12
#: Tasks that add up the sums of all other tasks.
SUM_TASKS = 16
_EPS = np.finfo(float).eps
_LARGEST = float(2**62)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues replaced by their signs.

    Dynamically weighted Halley steps push all singular values to one, in six steps or so from the
    rounding error up. The early ones use a QR decomposition, which stays stable for tiny values.
    """
    size, low = len(a), _EPS
    x = a / max(np.linalg.norm(a), 1e-300)
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0.0))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            tall, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
            moved = q / r * x + (p - q / r) / np.sqrt(r) * tall[:size] @ tall[size:].T
        else:
            moved = q / r * x + (p - q / r) * np.linalg.solve(np.eye(size) + r * x @ x.T, x)
        moved = (moved + moved.T) / 2
        change, x = np.linalg.norm(moved - x), moved
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        if change < 1e-9:
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns; the first ``rank`` span what the projector keeps, the rest what it drops."""
    # Columns with the largest remaining part, one after the other, span the range safely.
    left, picked = projector.copy(), []
    for _ in range(rank):
        column = left[:, np.argmax((left * left).sum(axis=0))]
        column = column / np.linalg.norm(column)
        picked.append(column)
        left -= np.outer(column, column @ left)
    kept = projector @ np.stack(picked, axis=1)
    return np.linalg.qr(kept, mode="complete")[0]


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix."""
    a = (a + a.T) / 2
    scale = np.linalg.norm(a)

    def split(block: np.ndarray, basis: np.ndarray) -> list[tuple[float, np.ndarray]]:
        size = len(block)
        off = np.linalg.norm(block - np.diag(np.diag(block)))
        if size == 1 or off <= 4 * _EPS * scale:
            return list(zip(np.diag(block), basis.T))
        spread = np.sort(np.diag(block))
        for shift in (np.median(spread), block.trace() / size, spread[0], spread[-1]):
            # A shift that meets an eigenvalue leaves a direction without a side; the next one won't.
            sides = (polar_factor(block - shift * np.eye(size)) + np.eye(size)) / 2
            rank = int(round(sides.trace()))
            if 0 < rank < size and np.linalg.norm(sides @ sides - sides) < 1e-8:
                turn = _basis(sides, rank)
                inner = turn.T @ block @ turn
                if np.linalg.norm(inner[:rank, rank:]) <= 1e-10 * scale:
                    return (split(_symmetric(inner[:rank, :rank]), basis @ turn[:, :rank])
                            + split(_symmetric(inner[rank:, rank:]), basis @ turn[:, rank:]))
        angle = _largest_rotation(block)
        return split(_symmetric(angle.T @ block @ angle), basis @ angle)

    found = sorted(split(a, np.eye(len(a))), key=lambda x: -x[0])
    vectors = _refined(a, np.stack([v for _, v in found], axis=1))
    return np.einsum("ij,ij->j", vectors, a @ vectors), vectors


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def _largest_rotation(block: np.ndarray) -> np.ndarray:
    """The plane rotation that clears the largest entry off the diagonal."""
    off = np.abs(np.triu(block, 1))
    i, j = np.unravel_index(np.argmax(off), off.shape)
    angle = 0.5 * np.arctan2(2 * block[i, j], block[i, i] - block[j, j])
    turn = np.eye(len(block))
    turn[[i, j], [i, j]] = np.cos(angle)
    turn[i, j], turn[j, i] = -np.sin(angle), np.sin(angle)
    return turn


def _refined(a: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One correction of first order, which takes out the rounding errors of the splits."""
    inner = vectors.T @ a @ vectors
    values = np.diag(inner)
    gaps = values[None, :] - values[:, None]
    clear = np.abs(gaps) > 1e-8 * max(np.abs(values).max(), 1e-300)
    turn = np.where(clear, inner / np.where(clear, gaps, 1), 0)
    np.fill_diagonal(turn, 0)
    out = vectors + vectors @ turn
    return out @ (1.5 * np.eye(len(a)) - 0.5 * out.T @ out)


@dataclass
class Whitening:
    """Count and sums of the distinct grid vectors, and what whitens them."""

    n: int
    sums: list[int]
    values: np.ndarray  # variances along the components kept
    vectors: np.ndarray  # one column for each
    total: float  # variance of all components

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean. Its whole part goes first, so that nothing is rounded."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return (grid - whole) - part

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.vectors / np.sqrt(self.values)

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sums of squares of n x - S, exactly; None where one exceeds 64 bits."""
        rough = (self.centred(grid) ** 2).sum(axis=1) * float(self.n) ** 2
        if not len(rough) or max(rough.max(), *map(abs, self.sums)) < _LARGEST:
            far = self.n * grid - np.array(self.sums, dtype=np.int64)
            return (far * far).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums)) for row in grid.tolist()]
        return [d if d < 2**63 else None for d in exact]


def grid_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with whole finite vectors, and ``grid``: the vector in whole numbers.

    Vectors that are null or empty, or hold a null or an entry that isn't finite, are left out, and
    so are those whose length isn't the most frequent one (of equally frequent ones, the longest).
    Entries beyond FARTHEST count as that.
    """
    c = F.col(column)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.where(c.isNotNull() & (F.size(c) > 0) & F.coalesce(finite, F.lit(False)))
    sizes = whole.groupBy(F.size(c).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(c) == (sizes["size"] if sizes else 0)).withColumn(
        "grid", F.transform(c, lambda x: F.floor(GRID * F.greatest(F.least(
            x.cast("double"), F.lit(FARTHEST)), F.lit(-FARTHEST))).cast("bigint") + ORIGIN))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _summed(rows: DataFrame, moments: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all grid vectors of what ``moments`` gives for a block of them."""
    def total(values: Callable[[pa.RecordBatch], np.ndarray]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                if batch.num_rows:
                    held = values(batch) + (0 if held is None else held)
            if held is not None:
                yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], ["sums"])
        return run

    def unpack(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(x.as_py()) for x in batch.column("sums"))

    parts = rows.select("grid").mapInArrow(total(lambda b: moments(_matrix(b.column("grid")))), "sums binary")
    parts = parts.repartition(SUM_TASKS).mapInArrow(total(unpack), "sums binary").collect()
    return sum(np.frombuffer(p["sums"]) for p in parts) if parts else None


def fit_whitening(grid: DataFrame, limit: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """Fit on the distinct ``grid`` vectors, each counted once; None without any.

    Returns the model, with ``limit`` components at most, and its error: the largest entry by which the
    covariance of the whitened vectors differs from the identity.
    """
    distinct = stored(grid.select("grid").distinct(), "grid-vectors")
    size = distinct.select(F.size("grid").alias("size")).first()
    if size is None:
        return None
    columns = [F.sum(F.col("grid")[i].cast("decimal(20,0)")) for i in range(size["size"])]
    n, *sums = distinct.agg(F.count("*"), *columns).first()
    model = Whitening(n, [int(s) for s in sums], np.ones(0), np.zeros((size["size"], 0)), 0.0)

    def spread(block: np.ndarray) -> np.ndarray:
        far = model.centred(block)
        return (far.T @ far).ravel()

    covariance = _summed(distinct, spread).reshape(size["size"], -1) / n
    values, vectors = components(covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * max(values.sum(), 1e-300))[:limit]
    fitted = Whitening(n, model.sums, values[kept], vectors[:, kept], float(covariance.trace()))

    def white(block: np.ndarray) -> np.ndarray:
        own = fitted.apply(block)
        return np.vstack([own.sum(axis=0)[None, :], own.T @ own]).ravel()

    if not len(kept):
        return fitted, 0.0
    sums = _summed(distinct, white).reshape(-1, len(kept)) / n
    error = sums[1:] - np.outer(sums[0], sums[0]) - np.eye(len(kept))
    return fitted, float(np.abs(error).max())


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", limit: int = COMPONENTS) -> DataFrame:
    """Whitened vectors of all rows with a whole finite vector, a row for each component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (sum of (n x - S) squared over the grid vector x; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error``. Equal rows give equal results;
    directions without variance give none, so a table of equal vectors has no result rows.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    grid = grid_vectors(vectors.select(key, column), column).select(key, "grid")
    found = fit_whitening(grid, limit)
    if found is None or not len(found[0].values):
        return vectors.sparkSession.createDataFrame([], schema)
    held = vectors.sparkSession.sparkContext.broadcast(found)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, error = held.value
        width = len(model.values)
        for batch in batches:
            rows = _matrix(batch.column("grid"))
            each = np.repeat(np.arange(batch.num_rows), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(len(each), model.n)), pa.array(model.deviations(rows), pa.int64()).take(pa.array(each)),
                 pa.array(model.apply(rows).ravel()), pa.array(np.tile(model.values / model.total, batch.num_rows)),
                 pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return grid.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on up to 16 whitened components."""
    return whiten(read_table(spark, folder, "embeddings"))
