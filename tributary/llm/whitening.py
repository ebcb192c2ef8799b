"""Embedding whitening: vectors projected on the principal axes of their
covariance and scaled to unit variance.

Entries are rounded to a grid of integers, so counts, sums and products are
exact and the same however the rows are split.  Tasks reduce their rows to one
matrix of products each; only the summed matrix reaches the driver.  There the
leading eigenvalues are isolated by *spectrum slicing*: the signs of the pivots
of LDL' for a shifted covariance tell how many eigenvalues lie above the shift.
Rayleigh quotient iteration then converges inside each interval, and the counts
on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

COMPONENTS = 8
# Steps of the grid in a unit.  Where the grid begins makes no difference.
SCALE = 1024

# Rows whose products are added in one go.  Entries below the bound then have
# sums of products below 2**53, which floating point adds exactly.
CHUNK_ROWS, SMALL = 8192, 1 << 20
_LOW = (1 << 32) - 1


def grid_rows(vectors: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The row numbers of usable vectors in order, and per vector length its
    rows as ``floor(SCALE * entry)``.  Vectors that are null or empty, or have
    an entry that is null, not finite or beyond the grid, are left out."""
    lengths = np.where(np.asarray(vectors.is_null()), 0, np.asarray(vectors.value_lengths().fill_null(0)))
    entries = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(np.nan), np.float64)
    starts = np.cumsum(lengths) - lengths
    kept, by_length = [], {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        scaled = np.floor(SCALE * entries[starts[rows][:, None] + np.arange(length)])
        good = (np.abs(scaled) < 2.0**62).all(axis=1)
        if good.any():
            kept.append(rows[good])
            by_length[length] = scaled[good].astype(np.int64)
    return (np.concatenate(kept) if kept else np.zeros(0, np.int64)), by_length


def products(rows: np.ndarray) -> np.ndarray:
    """The exact matrix of summed products of the columns of ``rows``."""
    small = np.abs(rows).max(axis=1) < SMALL
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), CHUNK_ROWS):
        chunk = rows[start : start + CHUNK_ROWS][small[start : start + CHUNK_ROWS]].astype(np.float64)
        total += (chunk.T @ chunk).astype(np.int64)
    large = rows[~small].astype(object)
    return total + large.T @ large if len(large) else total


def moments(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per vector length the number of rows, their exact sums and the exact
    sums of products, on the grid.  Each task sends one number for each pair of
    dimensions, in two halves that cannot overflow when added."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, rows in grid_rows(batch.column("vector"))[1].items():
                # A column of ones gives the sums and the number of rows as products.
                found[length] = found.get(length, 0) + products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        for length, total in found.items():
            i, j = np.triu_indices(length + 1)
            values = total[i, j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), length)), pa.array(i), pa.array(j),
                 pa.array((values >> 32).astype(np.int64)), pa.array((values & _LOW).astype(np.int64))],
                ["length", "i", "j", "high", "low"])

    names = "length bigint, i bigint, j bigint, high bigint, low bigint"
    sums = vectors.select("vector").mapInArrow(run, names).groupBy("length", "i", "j").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")).toPandas()
    out = {}
    for length, part in sums.groupby("length"):
        total = np.zeros((length + 1,) * 2, object)
        for i, j, high, low in zip(*(part[c].tolist() for c in ("i", "j", "high", "low")), strict=True):
            total[i, j] = total[j, i] = (high << 32) + low
        out[length] = (total[0, 0], total[0, 1:], total[1:, 1:])
    return out


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``: as
    many as LDL' of the shifted matrix has positive pivots.  Pivots are the
    largest entries left, single or in pairs, which keeps the signs right."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        single = int(np.abs(a.diagonal()).argmax())
        beside = np.abs(np.triu(a, 1))
        pair = np.unravel_index(int(beside.argmax()), a.shape)
        if abs(a[single, single]) >= 0.64 * beside[pair]:
            if a[single, single] == 0:
                break
            above += int(a[single, single] > 0)
            chosen = [single]
        else:
            above += 1  # such a pair has one pivot of either sign
            chosen = list(pair)
        rest = np.delete(np.arange(len(a)), chosen)
        border = a[np.ix_(rest, chosen)]
        a = a[np.ix_(rest, rest)] - border @ np.linalg.solve(a[np.ix_(chosen, chosen)], border.T)
    return above


def leading_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and
    their unit eigenvectors as columns; fewer if the others are zero.  Equal
    eigenvalues get orthogonal vectors."""
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    least = top * size * np.finfo(float).eps  # what rounding leaves of a zero
    if top == 0:
        return np.zeros(0), np.zeros((size, 0))
    counts = {top * 1.001: 0, least: count_above(matrix, least)}

    def halve(low: float, high: float) -> None:
        middle = (low + high) / 2
        counts[middle] = count_above(matrix, middle)

    values, axes = [], np.zeros((size, 0))
    for number in range(1, min(most, counts[least]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            narrow = high - low <= 4 * least
            if narrow or (counts[low] == number and counts[high] == number - 1):
                value, axis = refined(matrix, (low + high) / 2, axes)
                if low - least <= value <= high + least and certified(matrix, value, number, least):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} does not converge")
            halve(low, high)
        values.append(value)
        axes = np.column_stack([axes, axis])
    return np.array(values), axes


def certified(matrix: np.ndarray, value: float, number: int, margin: float) -> bool:
    """Whether ``value`` is the eigenvalue of this number, within ``margin``."""
    return count_above(matrix, value + 2 * margin) < number <= count_above(matrix, value - 2 * margin)


def refined(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from two steps of inverse iteration at
    ``shift``, orthogonal to the ``known`` eigenvectors."""
    axis = np.random.default_rng(len(known.T)).standard_normal(len(matrix))
    scale = np.abs(matrix).max()
    value = shift
    for step in range(30):
        axis -= known @ (known.T @ axis)
        axis /= np.linalg.norm(axis)
        if step > 2:
            value = float(axis @ matrix @ axis)
            if np.linalg.norm(matrix @ axis - value * axis) <= 8 * np.finfo(float).eps * scale * len(matrix) ** 0.5:
                break
        shifted = matrix - value * np.eye(len(matrix))
        try:
            axis = np.linalg.solve(shifted, axis)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            axis = np.linalg.solve(shifted + scale * np.finfo(float).eps * np.eye(len(matrix)), axis)
    return value, axis


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances of ``n`` times each row from ``sums``; null where
    64 bits can't hold one."""
    bound = len(sums) * (float(np.abs(rows).max(initial=0)) * n + float(np.abs(sums).max())) ** 2
    if bound < 2.0**62:
        return pa.array(((n * rows - sums.astype(np.int64)) ** 2).sum(axis=1), pa.int64())
    exact = ((n * rows.astype(object) - sums) ** 2).sum(axis=1)
    return pa.array([int(x) if x < 1 << 63 else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``vector``) and
    component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (usable rows), ``deviation`` (exact squared distance of ``n`` times the
    vector from the sum of all, on the grid), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``: how far the
    covariance of all whitened rows is from the identity, at most.

    Vectors that are null or empty, or hold a null or an entry that is not
    finite, are left out, as are those of another length than most have (the
    longer one if two are as frequent).  Repeated rows count as often as they
    come.  There are fewer components where the vectors span fewer dimensions,
    and no rows if all vectors are equal or the table is empty.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    names = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {names}"
    found = moments(vectors)
    if not found:
        return spark.createDataFrame([], schema)
    length = max(found, key=lambda size: (found[size][0], size))
    n, sums, squares = found[length]
    # Exact up to the division, so nothing is lost by centring the sums instead of the rows.
    covariance = ((n * squares - np.outer(sums, sums)) / n**2).astype(np.float64)
    values, axes = leading_axes(covariance, most)
    if not len(values):
        return spark.createDataFrame([], schema)
    mean, scaled = (sums / n).astype(np.float64), axes / np.sqrt(values)
    explained = values / np.trace(covariance)

    def whitened(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kept, by_length = grid_rows(vectors)
        before = sum(len(rows) for size, rows in by_length.items() if size < length)
        rows = by_length.get(length, np.zeros((0, length), np.int64))
        return kept[before : before + len(rows)], rows, (rows - mean) @ scaled

    def second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(values) + 1
        centred = (whitened(batch.column("vector"))[2] for batch in batches)
        with_ones = (np.column_stack([np.ones(len(w)), w]) for w in centred)
        total = reduce(np.add, (w.T @ w for w in with_ones), np.zeros((size, size)))
        i, j = np.indices((size, size)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])

    sums_of = vectors.select("vector").mapInArrow(second_moments, "i bigint, j bigint, value double")
    total = np.zeros((len(values) + 1,) * 2)
    for i, j, value in sums_of.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value / n
    error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows, white = whitened(batch.column("vector"))
            each = np.repeat(np.arange(len(kept)), len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(kept[each])),
                 pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(kept))),
                 pa.array(np.full(len(each), n, np.int64)), deviations(rows, n, sums).take(pa.array(each)),
                 pa.array(white.ravel()), pa.array(np.tile(explained, len(kept))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading axes."""
    return whiten(read_table(spark, tables_dir, "embeddings", "vec_id", F.col("embedding").alias("vector")))
