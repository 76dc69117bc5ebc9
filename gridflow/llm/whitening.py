"""Whiten vectors: centre them, and scale their leading principal components to
variance one.

The components come from Chebyshev-filtered subspace iteration. A pass over the
data multiplies the covariance by a thin block of directions; the covariance
itself is never formed. A three-term recurrence of such passes applies a
polynomial that stays below one on the unwanted part of the spectrum and grows
fast above it. After each such sweep, a QR step and a Rayleigh-Ritz step turn
the block into approximate eigenvectors, whose residuals are known without
another pass. Sweeps go on until the residuals of all wanted components are
certified to be rounding errors.

The lower end of the unwanted spectrum comes from a Lanczos run that rides
along as one more column of the first sweep.

Entries are scaled and rounded down to whole numbers, so sums are exact and
centring loses nothing. Vectors are packed once into a table in the shared
folder, and each pass reads that. What a task sends on is as large as the
block, and is added up in a tree of tasks.

Defined cases: vectors that are null or hold null or non-finite entries take no
part; shorter vectors count as filled up with zeros; scaled entries count as
2**31 at most, either side of zero; repeated rows count each time. Components
without variance can't be scaled and are left out, so equal vectors, a single
one or an empty table give none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import new_run_folder
from gridflow.llm.vectors import matrix, usable

#: Passes in a sweep, directions beside the wanted ones, and the most sweeps.
DEGREE, GUARD, SWEEPS = 12, 16, 100
#: Residuals that count as rounding errors, as a share of the largest eigenvalue.
TOLERANCE = 3e-15
#: Eigenvalues below this share of the largest one count as none.
NO_VARIANCE = 1e-12
#: Partial sums that one task adds up.
FAN_IN = 64

_BLOCK_ROWS = 4096
_LARGEST = float(2**31)


class Whitening(NamedTuple):
    """``components`` has a unit vector per column, by falling ``variances``;
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _matrix(column: pa.Array, dims: int, scale: float) -> np.ndarray:
    """Whole numbers floor(scale * x), a row per vector."""
    return np.clip(np.floor(matrix(column, dims) * scale), -_LARGEST, _LARGEST).astype(np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n; whole parts are subtracted as whole numbers."""
    whole, rest = sums // n, sums % n
    return (x - whole.astype(np.int64)).astype(np.float64) - (rest / n).astype(np.float64)


def _row(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["part"])


def _added(parts: DataFrame, tasks: int, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The sum of arrays, one from each of at most ``tasks`` tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for x in batch.column("part"):
                total += np.frombuffer(x.as_buffer(), kind).reshape(shape)
        yield _row(total)

    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(add, "part binary")
    return sum((np.frombuffer(r.part, kind).reshape(shape) for r in parts.collect()), np.zeros(shape, kind))


def _ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, vectors x and V x from an orthonormal block q and V q."""
    h = q.T @ vq
    values, turn = np.linalg.eigh((h + h.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], q @ turn, vq @ turn


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit vectors of a symmetric, positive
    semidefinite matrix that is known by its products with blocks of vectors."""
    rng = np.random.default_rng(0)
    width = min(dims, wanted + GUARD)
    q = np.linalg.qr(rng.standard_normal((dims, width)))[0]
    lanczos = np.zeros((dims, DEGREE + 1))
    lanczos[:, 0] = np.linalg.qr(rng.standard_normal((dims, 1)))[0][:, 0]
    alpha, beta = np.zeros(DEGREE), np.zeros(DEGREE)

    def with_lanczos(block: np.ndarray, step: int) -> np.ndarray:
        """A pass for the block and the next Lanczos vector."""
        both = times(np.column_stack([block, lanczos[:, step]]))
        w = both[:, -1]
        alpha[step] = lanczos[:, step] @ w
        for _ in range(2):
            w = w - lanczos[:, : step + 1] @ (lanczos[:, : step + 1].T @ w)
        beta[step] = np.linalg.norm(w)
        lanczos[:, step + 1] = w / beta[step] if beta[step] > 0 else 0
        return both[:, :-1]

    least, best, stalled = 0.0, np.inf, 0
    values, x, vx = _ritz(q, with_lanczos(q, 0))
    for sweep in range(SWEEPS):
        size = max(values[0], np.finfo(float).tiny)
        worst = np.linalg.norm(vx[:, :wanted] - x[:, :wanted] * values[:wanted], axis=0).max() / size
        stalled = 0 if worst < best / 2 else stalled + 1
        best = min(best, worst)
        # a block of all directions is exact; residuals that no longer fall are rounding errors
        if width == dims or worst < TOLERANCE * np.sqrt(dims) or stalled > 1 and worst < 1e3 * TOLERANCE:
            return values[:wanted], x[:, :wanted]
        # Chebyshev recurrence, scaled so that the wanted end stays near one
        top, middle, half = values[0], (values[-1] + least) / 2, (values[-1] - least) / 2
        half = max(half, size * 1e-9)
        sigma = first = half / (top - middle)
        before, now = x, (vx - middle * x) * (sigma / half)
        for step in range(1, DEGREE):
            product = with_lanczos(now, step) if sweep == 0 else times(now)
            after = 1 / (2 / first - sigma)
            before, now = now, 2 * (after / half) * (product - middle * now) - sigma * after * before
            sigma = after
        if sweep == 0:
            steps = int(np.argmax(beta <= size * 1e-12)) + 1 if (beta <= size * 1e-12).any() else DEGREE
            small, vectors = np.linalg.eigh(np.diag(alpha[:steps]) + np.diag(beta[: steps - 1], 1) + np.diag(beta[: steps - 1], -1))
            least = max(0.0, small[0] - beta[steps - 1] * abs(vectors[-1, 0]))
        q = np.linalg.qr(now)[0]
        values, x, vx = _ritz(q, times(q))
    raise RuntimeError(f"residuals are still {worst:.1e} of the largest eigenvalue after {SWEEPS} sweeps")


def fit_whitening(vectors: DataFrame, k: int = 32, column: str = "embedding", scale: float = 64.0) -> Whitening:
    """The mean and up to ``k`` leading principal components of scaled vectors."""
    rows = usable(vectors, column).select(F.col(column).alias("vector"))
    n, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not dims:
        return Whitening(n, np.zeros(0, object), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                x = _matrix(batch.column("vector").slice(at, _BLOCK_ROWS), dims, scale)
                packed = [x.astype(np.int32).tobytes() if np.abs(x).max(initial=0) < 2**31 else x.tobytes()]
                sums = [x.sum(axis=0).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array(packed, pa.binary()), pa.array(sums, pa.binary())], names=["n", "x", "sums"])

    spark = vectors.sparkSession
    folder = new_run_folder(spark, "whitening")
    rows.mapInArrow(pack, "n long, x binary, sums binary").write.parquet(folder)
    tasks = spark.sparkContext.defaultParallelism
    blocks = spark.read.schema("n long, x binary, sums binary").parquet(folder).coalesce(tasks)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows_in, x in zip(batch.column("n").to_pylist(), batch.column("x"), strict=True):
                data = x.as_buffer()
                yield np.frombuffer(data, np.int32 if data.size == 4 * rows_in * dims else np.int64).reshape(rows_in, dims)

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # in two halves, so that no sum of any number of rows leaves 64 bits
        total = np.zeros((2, dims), np.int64)
        for batch in batches:
            for x in batch.column("sums"):
                part = np.frombuffer(x.as_buffer(), np.int64)
                total += np.stack([part >> 31, part & (2**31 - 1)])
        yield _row(total)

    high, low = _added(blocks.select("sums").mapInArrow(add_sums, "part binary"), tasks, (2, dims), np.int64)
    sums = high.astype(object) * 2**31 + low.astype(object)

    def times(q: np.ndarray) -> np.ndarray:
        """Covariance times q, in one pass."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(q.shape)
            for x in unpacked(batches):
                c = _centred(x, n, sums)
                total += c.T @ (c @ q)
            yield _row(total)

        return _added(blocks.select("n", "x").mapInArrow(multiply, "part binary"), tasks, q.shape, np.float64) / n

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(np.array([sum(float((_centred(x, n, sums) ** 2).sum()) for x in unpacked(batches))]))

    total_variance = float(_added(blocks.select("n", "x").mapInArrow(squares, "part binary"), tasks, (1,), np.float64)[0]) / n
    values, components = leading_components(times, dims, min(k, dims))
    there = values > NO_VARIANCE * max(values[0], total_variance / dims)
    values, components = values[there], components[:, there]
    if not len(values):
        return Whitening(n, sums, values, components, total_variance, 0.0)
    scaled = components / np.sqrt(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, values, components, total_variance, error)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding", scale: float = 64.0) -> DataFrame:
    """(row, whitened, deviation) for every usable row: ``whitened`` has an entry
    per component; ``deviation`` is the squared distance from the mean times
    n squared, exact, or null where that is beyond 64 bits."""
    rows = usable(vectors, column).select(F.struct(*vectors.columns).alias("row"), F.col(column).alias("vector"))
    dims, n, sums = len(fitted.sums), fitted.n, fitted.sums
    out = "whitened array<double>, deviation long"
    if not len(fitted.variances):
        return rows.select("row", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation"))
    scaled = fitted.components / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), dims, scale)
            c = fitted.centred(x)
            wrapped = np.array([int(s) % 2**64 for s in sums], np.uint64).view(np.int64)
            exact = ((np.int64(n) * x - wrapped) ** 2).sum(axis=1)  # right whenever the sum fits, as overflows wrap
            fits = (c**2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            whitened = c @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, pa.array(exact, mask=~fits)], names=["row", "whitened", "deviation"])

    return rows.mapInArrow(project, f"row {rows.schema['row'].dataType.simpleString()}, {out}")
