"""Whiten embeddings: rotate and scale them so that their components are uncorrelated and of variance one.

Entries become whole numbers, so the covariance is exact however many rows
there are and in whatever order they are added.  Cross-products are counted
bit by bit: for a block of rows, each bit of each dimension is packed into
words, and the ones that two such bit rows share, weighted by the bits' values,
add up to the product of the dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from marquee.session import materialize

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Sums of products of larger entries could outgrow Spark's decimals.
LARGEST = 2.0**40
# Directions with less than this part of the largest variance count as having none.
LEAST_VARIANCE = 1e-11
_ROWS = 1 << 14


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors as whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            entries = part.column("vector").flatten().to_numpy().reshape(-1, width)
            yield part, np.floor(SCALE * entries).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and exact sums of products of the columns of ``x``, as Python integers, by counting shared bits."""
    low = x.min(0)
    y = (x - low).astype(np.uint64)
    bits = max(1, int(y.max()).bit_length())
    rows, width = y.shape
    packed = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        plane = np.packbits((y >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1)
        packed[:, bit, : plane.shape[1]] = plane
    planes = packed.reshape(width * bits, -1).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(1)
    values = np.array([1 << bit for bit in range(bits)], object if bits > 24 else np.int64)
    weighted = (shared.reshape(width, bits, width, bits) * values[:, None, None] * values).sum((1, 3)).astype(object)
    sums = (shared.diagonal().reshape(width, bits) * values).sum(1).astype(object)
    low = low.astype(object)
    products = weighted + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


@dataclass(frozen=True)
class Whitening:
    """``rows`` and exact ``sums`` of the fitted vectors; ``axes`` (dimension, component) by falling ``variances``."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """(id, vector) of the rows with whole finite vectors of the commonest length, and that length."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    # NaN counts as larger than any number.
    rows = rows.filter(F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < LARGEST)) & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    return rows.filter(F.size("vector") == width), width


def _fit(rows: DataFrame, width: int, components: int) -> Whitening:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for _, x in _matrices(batches, width):
            more, crossed = cross_products(x)
            count, sums, products = count + len(x), sums + more, products + crossed
        i, j = np.triu_indices(width)
        totals = [count, *sums, *products[i, j]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(totals)), pa.int32()), pa.array(map(str, totals), pa.string())], ["place", "total"]
        )

    # One row for each pair of dimensions reaches the driver.
    totals = rows.select("vector").mapInArrow(add, "place int, total string").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r["place"]: int(r["total"]) for r in totals.collect()}
    count, sums = found.get(0, 0), [found.get(1 + d, 0) for d in range(width)]
    if not count:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    covariance = np.zeros((width, width))
    for place, (i, j) in enumerate(zip(*np.triu_indices(width)), 1 + width):
        covariance[i, j] = covariance[j, i] = (count * found[place] - sums[i] * sums[j]) / (count * count)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = min(components, int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum()))
    explained = variances[:kept] / max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(count, sums, axes[:, :kept], variances[:kept], explained)


def _apply(rows: DataFrame, width: int, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) of each row."""
    whole = np.array([s // fitted.rows for s in fitted.sums], np.int64)
    rest = np.array([s % fitted.rows for s in fitted.sums], np.int64)
    squares = sum(int(r) ** 2 for r in rest)
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, width):
            x = x - whole
            largest = int(np.abs(x).max(initial=0))
            exact = x if width * largest * max(largest, fitted.rows) < 1 << 62 else x.astype(object)
            # The square of rows * x - rest, multiplied out, needs large numbers only once for each row.
            near, far = (exact * exact).sum(1).astype(object), (exact * rest).sum(1).astype(object)
            deviation = fitted.rows * fitted.rows * near - 2 * fitted.rows * far + squares
            whitened = (x - rest / fitted.rows) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([d if d < 10**38 else None for d in deviation.tolist()], pa.decimal128(38, 0)),
                    pa.FixedSizeListArray.from_arrays(pa.array(whitened.reshape(-1)), whitened.shape[1]).cast(pa.list_(pa.float64())),
                ],
                ["id", "deviation", "whitened"],
            )

    schema = StructType([rows.schema["id"], StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))])
    return rows.mapInArrow(each, schema)


def _identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the whitened rows and the identity matrix."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            w = batch.column("whitened").flatten().to_numpy().reshape(-1, components)
            w = np.column_stack([np.ones(len(w)), w])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.reshape(-1))], ["place", "total"])

    sums = whitened.select("whitened").mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((components + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["total"]
    moments = total.reshape(components + 1, -1) / total[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(components)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whiten every usable vector by the covariance of all of them.

    Returns the rows (id, deviation, whitened), the fitted axes and how far
    the covariance of the whitened rows is from the identity.  ``deviation`` is
    the exact sum of squares of (rows * x - sum of x) over the dimensions, null
    beyond 38 digits.  Vectors that are null, empty, of another length than most
    or that hold a null, infinite or huge entry are left out; repeated rows
    count each time.  Directions in which the vectors do not vary have no
    component, so equal vectors, or a single one, give rows without components.
    """
    rows, width = usable(vectors, id_col, vector_col)
    fitted = _fit(rows, width, components)
    if not len(fitted.variances):
        nothing = [F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")]
        return rows.select("id", *nothing), fitted, 0.0
    whitened = materialize(_apply(rows, width, fitted))
    return whitened, fitted, _identity_error(whitened, len(fitted.variances))
