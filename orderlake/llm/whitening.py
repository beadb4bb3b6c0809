"""Embeddings turned into uncorrelated components of equal spread.

Entries are put on an integer grid, so that equal vectors are found and sums are exact.  Executors add up
the covariance of the distinct vectors; a matrix of the vectors' length squared reaches the driver.  There
its eigenvectors come from splitting the space again and again: the polar factor of the covariance less a
shift has eigenvalue 1 above the shift and -1 below, which gives projectors on both parts.  Polar factors
come from QDWH, the dynamically weighted Halley iteration, which needs QR decompositions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import stored

#: An entry c becomes the whole number floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues' signs in place of them."""
    k = len(a)
    x, low = a / np.linalg.norm(a), _EPS / k  # low: bound below the singular values of x
    while low < 1 - 8 * _EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(k)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:k] @ basis[k:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def leading_eigenpairs(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors (columns)."""
    values, vectors, basis = [], [], np.eye(len(a))
    while most > len(values) and len(a):
        upper, lower = _split(a)
        if upper is None:  # all eigenvalues are equal
            values += np.diag(a).tolist()
            vectors.append(basis)
            break
        e, v = leading_eigenpairs(upper.T @ a @ upper, most - len(values))
        values += e.tolist()
        vectors.append(basis @ upper @ v)
        a, basis = lower.T @ a @ lower, basis @ lower
    found = np.hstack(vectors) if vectors else basis[:, :0]
    order = np.argsort(-np.array(values), kind="stable")[:most]
    return np.array(values)[order], found[:, order]


def _split(a: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Orthonormal bases of the eigenspaces above and below a shift between the eigenvalues."""
    k = len(a)
    mean = np.trace(a) / k
    spread = np.linalg.norm(a - mean * np.eye(k))
    if spread <= 4 * k * _EPS * abs(mean) or not spread:
        return None, None
    random = np.random.default_rng(k)
    for nudge in (0, 1, -1, 2, -2, 3, -3):  # away from an eigenvalue that the shift hits
        shift = mean + nudge * spread / (16 * k)
        projector = (polar_factor(a - shift * np.eye(k)) + np.eye(k)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < k and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
    else:
        return None, None
    basis = np.linalg.qr(projector @ random.normal(size=(k, rank)))[0]
    basis = np.linalg.qr(projector @ basis, mode="complete")[0]
    return basis[:, :rank], basis[:, rank:]


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: number of distinct vectors and sums of their entries; per component its
    eigenvalue and share of all variance; the projection; and how far results are from uncorrelated."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    projection: np.ndarray
    error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """count times the distance of each entry from its mean, exact."""
        return self.count * (x - OFFSET) - (self.sums - self.count * OFFSET)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The components of vectors on the grid."""
        return self.deviations(x) / self.count @ self.projection


def on_grid(rows: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole numbers, of all rows with a complete, finite vector.

    Where vectors differ in length, those of the most frequent length count (of equals, the longest).
    """
    fine = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    rows = (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
            .filter(F.col("x").isNotNull() & (F.size("x") > 0) & fine))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.filter(F.size("x") == (length["size"] if length else 0))
            .withColumn("x", F.transform("x", lambda c: F.floor(c * STEPS).cast("long") + OFFSET)))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy().reshape(len(x), -1)


def _covariance(vectors: DataFrame, count: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of what `centred` makes of the vectors; executors add up its rows."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                c = centred(_vectors(batch))
                total = c.T @ c if total is None else total + c.T @ c
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "part": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("i").to_pylist(), batch.column("part")):
                sums[i] = sums.get(i, 0) + part.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         names=["i", "part"])

    schema = "i int, part array<double>"
    rows = vectors.mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema).toArrow()
    return np.array(rows.sort_by("i").column("part").to_pylist()) / count


def learn_whitening(gridded: DataFrame, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors in column x; None without any.

    Directions in which the vectors do not vary have no component, so there may be fewer than asked for.
    """
    fit = stored(gridded.select("x").distinct(), "vectors")
    some = fit.first()
    if some is None:
        return None
    count, *sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[k]) for k in range(len(some.x)))).first()
    plain = Whitening(count, np.array(sums, np.int64), np.ones(0), np.ones(0), np.ones((0, 0)))
    covariance = _covariance(fit, count, lambda x: plain.deviations(x) / count)
    values, vectors = leading_eigenpairs(covariance, components)
    kept = values > len(covariance) * _EPS * max(np.trace(covariance), 0)
    values, vectors = values[kept], vectors[:, kept]
    found = replace(plain, values=values, explained=values / np.trace(covariance) if len(values) else values,
                    projection=vectors / np.sqrt(values))
    if not len(values):
        return found
    white = _covariance(fit, count, found.whitened)
    return replace(found, error=float(np.abs(white - np.eye(len(values))).max()))


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of embeddings (vec_id, embedding), learned from each distinct vector once.

    Returns vec_id; n, the number of distinct vectors; deviation, the squared distance from the mean in
    units of 1/n grid steps (null beyond 64 bits); whitened, up to `components` numbers with the largest
    variance first; explained, the share of variance of each; and identity_error, the largest entry by
    which the whitened vectors' covariance departs from the identity.  Rows whose vector is null,
    empty or holds a null or non-finite entry are left out.  Without variance `whitened` is empty.
    """
    gridded = on_grid(rows)
    model = learn_whitening(gridded, components)
    kind = dict(rows.dtypes)["vec_id"]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch)
            away = model.deviations(x)
            total = (away * away).sum(axis=1)
            fits = (away.astype(float)**2).sum(axis=1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(len(x), model.count)), pa.array(total, mask=~fits),
                 pa.array(list(model.whitened(x)), pa.list_(pa.float64())),
                 pa.array([model.explained] * len(x), pa.list_(pa.float64())), pa.array(np.full(len(x), model.error))],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return gridded.mapInArrow(project, f"vec_id {kind}, n long, deviation long, whitened array<double>, "
                                       "explained array<double>, identity_error double")


def component_rows(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1, of the result of `whiten`."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return whitened.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("of.whitened").alias("whitened"),
        F.col("of.explained").alias("explained"), "identity_error")
