"""Whiten embeddings: their strongest components, uncorrelated and with variance one.

Entries are first put on a grid of whole numbers, so that the mean is exact whatever the partitioning. Every
task then reduces its centred rows to one small triangular factor, block by block (QR), and factors are
stacked and reduced again until few are left. The squared singular values of the last factor are the
variances of the data, its right singular vectors the components. No covariance matrix is formed, which
would lose half of the digits.

Defined results: rows whose vector is null, or holds null or non-finite entries, are dropped, as are those
whose vector has another length than most (of equally common lengths the longest counts); there are as many
components as the vectors have entries, if those are fewer; a component without variance has null `whitened`;
a `deviation` beyond the range of long is null; an empty table gives an empty result. Repeated rows count
each time. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.singular_vectors import right_singular_vectors
from tidewater.llm.storage import stored

#: Grid of the entries: whole steps of 1/1024, counted from -100000.
STEPS, SHIFT = 1024, 100_000
#: Factors reduced to one at a time.
FAN = 32

CELLS = pa.schema({"row": pa.int32(), "column": pa.int32(), "total": pa.float64()})
WHITENED = pa.schema({
    "vec_id": pa.int64(), "component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(),
    "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64(),
})


@dataclass
class Whitening:
    """What whitening needs to know of the data; `axes` has one column per component, scaled to variance one."""

    n: int
    sums: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return centred(grid, self.n, self.sums) @ self.axes


def on_grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch without nulls as rows of whole numbers."""
    values = batch.column("embedding").flatten().to_numpy().astype(float)
    return np.floor(STEPS * values).astype(np.int64).reshape(batch.num_rows, -1) + SHIFT


def centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * grid - sums) / n


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """The rows that can be whitened, and how many there are."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes.size if sizes else 0)), sizes["count"] if sizes else 0


def column_sums(rows: DataFrame) -> np.ndarray:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = on_grid(batch).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"position": np.arange(len(sums)), "total": sums})

    parts = rows.mapInArrow(add_up, "position bigint, total bigint")
    totals = parts.groupBy("position").agg(F.sum("total").alias("total")).orderBy("position")
    return np.array([r.total for r in totals.collect()], np.int64)


def triangular_factor(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The R of a QR decomposition of all centred rows."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.empty((0, len(sums)))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_pydict({"factor": [factor.tobytes()]})

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centred(on_grid(b), n, sums) for b in batches if b.num_rows)

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(as_matrix(x.as_py()) for b in batches for x in b.column("factor"))

    def as_matrix(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(-1, len(sums))

    factors = stored(rows.mapInArrow(reduce_rows, "factor binary"))
    count = factors.count()
    while count > FAN:
        count = math.ceil(count / FAN)
        factors = factors.repartition(count).mapInArrow(reduce_factors, "factor binary")
    last = np.linalg.qr(np.vstack([as_matrix(r.factor) for r in factors.collect()]), mode="r")
    return np.vstack([last, np.zeros((len(sums) - len(last), len(sums)))])


def fit_whitening(rows: DataFrame, n: int, components: int) -> Whitening:
    sums = column_sums(rows)
    factor = triangular_factor(rows, n, sums)
    squares, axes = right_singular_vectors(factor, components)
    variances, total = squares / n, (factor**2).sum() / n
    flat = variances <= 1e-24 * total if total else np.ones(len(variances), bool)
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, variances)))
    return Whitening(n, sums, variances / (total or 1.0), axes / scale)


def distance_to_identity(rows: DataFrame, fit: Whitening) -> float | None:
    """The largest absolute entry of the whitened rows' covariance minus the identity; None without variance."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = fit.apply(on_grid(batch))
                products = white.T @ white
                row, column = np.indices(products.shape, np.int32).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, column, products.ravel())], schema=CELLS)

    cells = rows.mapInArrow(multiply, from_arrow_schema(CELLS)).groupBy("row", "column").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / fit.n - (F.col("row") == F.col("column")).cast("double"))
    return cells.where(~F.isnan("total")).agg(F.max(off)).first()[0]


def whiten_embeddings(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and component: its whitened value and what the component explains.

    `deviation` is the exact squared distance from the mean on the grid, times n squared.
    """
    rows, n = usable_vectors(embeddings)
    if not n:
        return embeddings.sparkSession.createDataFrame([], from_arrow_schema(WHITENED))
    fit = fit_whitening(rows, n, components)
    error = distance_to_identity(rows, fit)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = on_grid(batch)
            off = fit.n * grid - fit.sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = fit.apply(grid)
            k = white.shape[1]
            columns = [
                pa.array(np.repeat(batch.column("vec_id").to_numpy(), k)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(k * len(grid), fit.n)),
                pa.array(np.repeat((off**2).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                pa.array(np.tile(fit.explained, len(grid))),
                pa.array([error] * (k * len(grid)), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=WHITENED)

    return rows.mapInArrow(convert, from_arrow_schema(WHITENED))
