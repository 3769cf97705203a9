"""Whitening of embeddings along the directions in which they vary most.

The directions are eigenvectors of the vectors' covariance, which is never formed.  Jacobi-Davidson
only needs its product with a few directions at a time, and Spark computes that as a sum over
centred vectors.  The space that is searched, a few columns as long as a vector, stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import stored
from tablewright.sources.tables import read_table

#: Vectors are put on a grid of whole numbers, floor(SCALE * x) + SHIFT, so that sums are exact.
SCALE, SHIFT = 1024, 100_000
#: Parts beyond this size don't fit the grid.
LARGEST = float(1 << 31)
#: Steps for each correction, and directions kept, as a multiple of those wanted, when the space is
#: cut back after growing to SPACE times as many.
STEPS, KEPT, SPACE = 3, 2, 10
#: Turns after which the search gives up.
TURNS = 500
#: Numbers that a task handles at once.
CELLS = 1 << 21

Product = Callable[[np.ndarray], np.ndarray]


def grid_blocks(lists: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a list column on the grid, a limited number of rows at a time."""
    width = len(lists[0]) if len(lists) else 1
    for start in range(0, len(lists), max(1, CELLS // width)):
        part = lists.slice(start, max(1, CELLS // width))
        rows = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield np.floor(SCALE * rows.reshape(len(part), -1)).astype(np.int64) + SHIFT


def sum_of_blocks(vectors: DataFrame, width: int, make: Callable[[np.ndarray], np.ndarray],
                  columns: int, kind: str) -> np.ndarray:
    """The sum of ``make(block)``, ``width`` rows by ``columns``, over all blocks of vectors."""
    names = [f"c{k}" for k in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(make(block) for batch in batches for block in grid_blocks(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width)), *map(pa.array, total.T)], names=["place", *names])

    schema = ", ".join(["place long", *(f"{name} {kind}" for name in names)])
    rows = (vectors.select("embedding").mapInArrow(add, schema)
            .groupBy("place").agg(*(F.sum(name).alias(name) for name in names)).collect())
    return np.array([row[1:] for row in sorted(rows)])


def solve_corrections(times: Product, values: np.ndarray, residuals: np.ndarray,
                      known: np.ndarray) -> np.ndarray:
    """What to add to each approximate eigenvector, by a few steps of MINRES outside ``known``.

    All corrections take their steps together, so that one pass over the vectors serves them all.
    """
    def outside(block: np.ndarray) -> np.ndarray:
        return block - known @ (known.T @ block)

    def shifted(block: np.ndarray) -> np.ndarray:
        return outside(times(block) - block * values)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b != 0)

    left = -outside(residuals)
    found = np.zeros_like(left)
    step, image = left.copy(), shifted(left)
    left_image, bend = image.copy(), (left * image).sum(axis=0)
    for turn in range(STEPS):
        length = ratio(bend, (image * image).sum(axis=0))
        found += length * step
        left -= length * image
        if turn < STEPS - 1:
            left_image = shifted(left)
            bend, before = (left * left_image).sum(axis=0), bend
            step = left + ratio(bend, before) * step
            image = left_image + ratio(bend, before) * image
    return found


def leading_eigenvectors(times: Product, width: int, count: int,
                         seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors.

    ``times`` multiplies the matrix with a block of columns.  A pair whose residual has reached
    double precision is locked: it stays in the space and is corrected no more.
    """
    count = min(count, width)
    start = np.random.default_rng(seed).standard_normal((width, min(width, KEPT * count)))
    space = np.linalg.qr(start)[0]
    images = times(space)
    for _ in range(TURNS):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = images[:, :count] - space[:, :count] * values[:count]
        precision = width * np.finfo(float).eps * abs(values[0])
        unlocked = np.flatnonzero(np.linalg.norm(residuals, axis=0) > precision)
        if not len(unlocked):
            return values[:count], space[:, :count]
        if space.shape[1] + len(unlocked) > SPACE * count:
            space, images = space[:, :KEPT * count], images[:, :KEPT * count]
        more = solve_corrections(times, values[unlocked], residuals[:, unlocked],
                                 space[:, :count])
        more = more[:, :width - space.shape[1]]
        for _ in range(2):  # once leaves rounding errors
            more = np.linalg.qr(more - space @ (space.T @ more))[0]
        if more.shape[1]:
            space, images = np.hstack([space, more]), np.hstack([images, times(more)])
        else:
            images = times(space)
    raise ArithmeticError(f"eigenvectors did not reach double precision in {TURNS} turns")


def whiten_vectors(vectors: DataFrame, components: int = 8, seed: int = 0) -> DataFrame:
    """Each vector of ``vectors`` (``vec_id``, ``embedding``) along the leading components.

    Returns one row for each vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors used), ``deviation`` (squared distance from the mean, times n squared,
    exact), ``whitened`` (the place along the component, in standard deviations), ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most).

    Left out are vectors that are null or empty or hold nulls, values that aren't finite or parts
    of 2**31 and more, and vectors of another length than most.  Components along which nothing
    varies have no rows, so neither have equal vectors, a single one or an empty table.  Repeated
    rows count each on their own; other columns are ignored.
    """
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < LARGEST, F.lit(False)))
    sound_rows = vectors.filter(sound).select("vec_id", "embedding")
    widths = sound_rows.groupBy(F.size("embedding").alias("width")).count()
    most = widths.orderBy(F.desc("count"), "width").first()
    width, n = (most["width"], most["count"]) if most else (1, 0)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    used = sound_rows.filter(F.size("embedding") == width)
    sums = sum_of_blocks(used, width, lambda block: block.sum(axis=0)[:, None], 1, "long")
    totals = [int(total) for total in sums.ravel()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array(totals, object)
        for batch in batches:
            # Python's integers, as squares of n times a distance outgrow 64 bits.
            far = [value for block in grid_blocks(batch.column(1))
                   for value in ((block.astype(object) * n - mean) ** 2).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(far, pa.decimal128(38, 0))],
                names=["vec_id", "embedding", "deviation"])

    held = stored(used.mapInArrow(measure, f"vec_id {kind}, embedding "
                                  f"{vectors.schema['embedding'].dataType.simpleString()}, "
                                  "deviation decimal(38,0)"), "measured")
    whole = np.array([total // n for total in totals], np.int64)
    part = np.array([total % n / n for total in totals])

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def add(rows: np.ndarray) -> np.ndarray:
            centred = (rows - whole) - part
            return centred.T @ (centred @ block)

        return sum_of_blocks(held, width, add, block.shape[1], "double") / n

    if n:
        spread = float(held.agg(F.sum("deviation")).first()[0]) / n ** 3
        values, directions = leading_eigenvectors(covariance_times, width, components, seed)
        varies = values > width * np.finfo(float).eps * max(spread, values[0])
        values, directions = values[varies], directions[:, varies]
    else:
        spread, values, directions = 0.0, np.empty(0), np.empty((width, 0))
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max()
                  ) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in grid_blocks(batch.column(1)):
                places = ((rows - whole) - part) @ scaled
                each = np.repeat(np.arange(at, at + len(rows)), len(values))
                at += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(each)),
                     pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(rows))),
                     batch.column(2).take(pa.array(each)), pa.array(places.ravel()),
                     pa.array(np.tile(values / spread if spread else values, len(rows)))],
                    names=["vec_id", "component", "deviation", "whitened", "explained"])

    return held.mapInArrow(project, f"vec_id {kind}, component int, deviation decimal(38,0), "
                                    "whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten_vectors(read_table(spark, root, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("bigint"))
