"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method.  The matrix itself is never built: all that the method
needs are its products with a few directions, and one Spark job gives such a
product for all directions at once, from centred vectors.  Around these jobs only
matrices of the embeddings' width live on the driver:

* Rayleigh-Ritz picks the best approximations within the directions tried so far.
* For each component not yet exact, a few steps of MINRES solve the correction
  equation, projected away from the components already found.
* A component whose residual reaches double precision is locked.

Vectors are held in fixed point, so that their sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise

COMPONENTS = 8
#: An entry ``c`` is held as the whole number ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Entries from here on don't fit in fixed point.
LARGEST = 2.0**40
#: Numbers in one stored block of vectors.
BLOCK_NUMBERS = 1_000_000
#: MINRES steps for each correction.
INNER_STEPS = 4
#: Directions tried before the search restarts from the best of them.
MAX_DIRECTIONS = 96
#: Residual, relative to the greatest eigenvalue, at which a component counts as exact.
TOLERANCE = 100 * np.finfo(float).eps
MAX_CORRECTIONS = 500

WHITENED = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("deviation", pa.int64()),
                      ("whitened", pa.float64())])


@dataclass(frozen=True)
class Whitening:
    """What a fit finds.  ``directions`` holds a unit eigenvector in each column."""

    rows: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        return centred(points, self.rows, self.sums)

    def project(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.directions / np.sqrt(self.variances)


def centred(points: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean; only the mean's fraction is rounded."""
    return (points - sums // rows) - (sums % rows) / rows


def fixed_point_blocks(vectors: DataFrame) -> DataFrame:
    """Write the usable vectors as blocks of whole numbers: ``ids`` and ``points``, row by row."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    size = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("points", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(BLOCK_NUMBERS // size, 1)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                points = np.floor(SCALE * part.column(1).flatten().to_numpy()).astype("<i8") + OFFSET
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0)], schema[0].type), pa.array([points.tobytes()])], schema=schema)

    return materialise(vectors.where((F.size("embedding") == size) & (F.size("embedding") > 0))
                       .mapInArrow(pack, "ids array<long>, points binary"), "whitening-blocks")


def total_of(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the numbers that ``part`` makes of a block's points.

    Tasks add up their own blocks and Spark the rest, so that the driver gets each
    number once, however many tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    sums = (blocks.select("points").mapInArrow(run, f"total array<{kind}>").select(F.posexplode("total"))
            .groupBy("pos").agg(F.sum("col").alias("total")).collect())
    return np.array([row.total for row in sorted(sums)])


def orthonormal(new: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit directions that span what ``new`` adds to the orthonormal ``against``."""
    kept = np.zeros((len(new), 0))
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(2):  # the second pass removes what rounding left
            column = column - against @ (against.T @ column)
            column = column - kept @ (kept.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * length:
            kept = np.column_stack([kept, column / rest])
    return kept


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, column by column.

    The columns are separate systems of one symmetric operator each, but every
    step asks for the products of all of them at once.
    """
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    beta = np.linalg.norm(right, axis=0)
    now, before = over(right, beta), np.zeros_like(right)
    turn, last_turn = np.zeros_like(right), np.zeros_like(right)
    cosine, last_cosine, sine, last_sine = (np.full(len(beta), x) for x in (1.0, 1.0, 0.0, 0.0))
    found, left = np.zeros_like(right), beta.copy()
    for _ in range(steps):
        ahead = product(now) - beta * before
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - alpha * now
        next_beta = np.linalg.norm(ahead, axis=0)
        diagonal = cosine * alpha - last_cosine * sine * beta
        length = np.hypot(diagonal, next_beta)
        direction = over(now - last_sine * beta * last_turn - (sine * alpha + last_cosine * cosine * beta) * turn,
                         length)
        last_cosine, last_sine = cosine, sine
        cosine, sine = over(diagonal, length), over(next_beta, length)
        found += cosine * left * direction
        left = -sine * left
        last_turn, turn = turn, direction
        before, now, beta = now, over(ahead, next_beta), next_beta
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric operator and their unit eigenvectors, by Jacobi-Davidson."""
    count = min(count, size)
    values, locked = np.zeros(0), np.zeros((size, 0))
    basis = orthonormal(np.random.default_rng(11).normal(size=(size, min(size, 2 * count))), locked)
    images = product(basis)
    for _ in range(MAX_CORRECTIONS):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = count - len(values)
        residuals = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        greatest = values[0] if len(values) else ritz[0]
        exact = np.linalg.norm(residuals, axis=0) <= TOLERANCE * max(greatest, 0)
        if basis.shape[1] + len(values) == size:
            exact[:] = True  # nothing is left that could improve them
        # Only in order, so that no component is passed over.
        ready = len(exact) if exact.all() else int(np.argmin(exact))
        values, locked = np.append(values, ritz[:ready]), np.column_stack([locked, basis[:, :ready]])
        basis, images, ritz, residuals = basis[:, ready:], images[:, ready:], ritz[ready:], residuals[:, ready:]
        wanted -= ready
        if not wanted:
            return values, locked
        if basis.shape[1] + wanted > MAX_DIRECTIONS:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        found = np.column_stack([locked, basis[:, :wanted]])

        def outside(x: np.ndarray) -> np.ndarray:
            return x - found @ (found.T @ x)

        shifts = ritz[:wanted]
        steps = minres(lambda x: outside(product(outside(x)) - shifts * x), -outside(residuals), INNER_STEPS)
        new = orthonormal(steps, np.column_stack([locked, basis]))
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(basis.shape[1]).normal(size=(size, wanted)),
                              np.column_stack([locked, basis]))
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise RuntimeError(f"{wanted} components are not exact after {MAX_CORRECTIONS} corrections")


def fit(blocks: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all stored vectors; ``None`` if there are none or they don't vary."""
    first = blocks.select(F.octet_length("points") / 8 / F.size("ids")).first()
    if first is None:
        return None
    size, rows = int(first[0]), blocks.agg(F.sum(F.size("ids"))).first()[0]
    sums = total_of(blocks, size, lambda points: points.sum(axis=0), "long")
    trace = total_of(blocks, size, lambda points: (centred(points, rows, sums)**2).sum(axis=0), "double").sum() / rows
    if not trace:
        return None

    def product(directions: np.ndarray) -> np.ndarray:
        def part(points: np.ndarray) -> np.ndarray:
            own = centred(points, rows, sums)
            return own.T @ (own @ directions)
        return total_of(blocks, size, part, "double").reshape(size, -1) / rows

    variances, directions = leading_eigenpairs(product, size, components)
    real = variances > 1e-12 * variances[0]
    return Whitening(rows, sums, float(trace), variances[real], directions[:, real])


def identity_error(blocks: DataFrame, fitted: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity."""
    size, width = len(fitted.sums), len(fitted.variances)
    mean = total_of(blocks, size, lambda points: fitted.project(points).sum(axis=0), "double") / fitted.rows

    def part(points: np.ndarray) -> np.ndarray:
        own = fitted.project(points) - mean
        return own.T @ own

    covariance = total_of(blocks, size, part, "double").reshape(width, width) / fitted.rows
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the leading components, each scaled to variance one.

    Returns a row for each vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted to), ``deviation`` (the squared distance of ``n``
    times the vector from the vectors' sum, exact; null beyond a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Vectors that are null, or hold a null, non-finite or huge entry (``LARGEST``) take no
    part, nor do those of another length than most.  Repeated rows all count.  There are
    fewer components where the vectors vary in fewer directions, and no rows at all for
    an empty table or one vector over and over.  Other columns are ignored.
    """
    blocks = fixed_point_blocks(vectors)
    fitted = fit(blocks, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(fitted.variances)
        for batch in batches:
            for ids, block in zip(*batch.columns):
                points = np.frombuffer(block.as_buffer(), "<i8").reshape(len(ids), -1)
                apart = fitted.rows * points - fitted.sums
                too_far = (apart.astype(float)**2).sum(axis=1) >= 2.0**63
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.values.take(np.repeat(np.arange(len(ids)), width))),
                     pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(ids))),
                     pa.array(np.repeat((apart * apart).sum(axis=1), width), mask=np.repeat(too_far, width)),
                     pa.array(fitted.project(points).ravel())], schema=WHITENED)

    shares = F.element_at(F.array(*map(F.lit, (fitted.variances / fitted.trace).tolist())), F.col("component"))
    return (blocks.mapInArrow(run, "vec_id long, component int, deviation long, whitened double")
            .select("vec_id", "component", F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
                    shares.alias("explained"), F.lit(identity_error(blocks, fitted)).alias("identity_error")))
