"""Vectors turned into uncorrelated components of equal variance.

Every covariance comes from variances alone: the variance of the sum of two
dimensions, less their own variances, is twice their covariance. Tasks add up
squares of whole numbers, so the covariance matrix is exact. Only this matrix,
whose size depends on the dimensions and not on the rows, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import renamed, schema_of, written
from indicia.llm.vectors import finite_rows, stacked
from indicia.sources.tables import read_table

#: Entries become whole numbers of 1/STEPS, raised by SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this count as it, so that sums of squares stay within 38 digits.
LARGEST = 2.0**34
#: Rows whose squares are made at once.
ROWS_AT_ONCE = 2048
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12


def whole_numbers(vectors: list[np.ndarray], size: int) -> np.ndarray:
    """The vectors as rows of whole numbers; entries that a shorter one lacks are read as 0."""
    out = np.zeros((len(vectors), size))
    given = stacked(vectors)
    out[:, : given.shape[1]] = given
    return np.floor(STEPS * out.clip(-LARGEST, LARGEST)).astype(np.int64) + SHIFT


def roomy(x: np.ndarray, largest: int) -> np.ndarray:
    """``x``, as Python's own whole numbers if results up to ``largest`` don't fit 64 bits."""
    return x if largest < 2**63 else x.astype(object)


def pair_squares(x: np.ndarray) -> np.ndarray:
    """Of each two dimensions i <= j, the squares of their sum added up over the rows, in the order of the upper triangle."""
    x = roomy(x, 4 * int(abs(x).max(initial=0)) ** 2 * len(x))
    return np.concatenate([((x[:, i : i + 1] + x[:, i:]) ** 2).sum(0) for i in range(x.shape[1])])


def column_sums(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> list:
    """The numbers that ``of`` gives for a matrix of rows, added up over all rows of ``fit``.

    A task adds up its own rows and hands on one row per number; Spark adds these up by position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            for at in range(0, len(x), ROWS_AT_ONCE):
                part = of(x[at : at + ROWS_AT_ONCE]).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(str, total), pa.string())], ["place", "part"])

    parts = fit.select("x").mapInArrow(run, "place int, part string")
    totals = parts.groupBy("place").agg(F.sum(F.col("part").cast(kind)).alias("total"))
    return [r.total if kind == "double" else int(r.total) for r in totals.orderBy("place").collect()]


class Whitening:
    """What the rows of ``fit`` (each distinct vector once, as whole numbers ``x``) say about all.

    n rows; a whole number ``middle`` close to each dimension's mean, and the
    sums of what remains beside it (``rest``); the variances (``values``) of
    the largest components, their share of all variance, and the matrix
    ``projection`` that gives them unit variance.
    """

    def __init__(self, fit: DataFrame, components: int):
        self.n = fit.count()
        sums = column_sums(fit, lambda x: x.sum(0))
        self.middle = middle = np.array([round(s / self.n) for s in sums], np.int64)
        self.rest = [s - self.n * int(m) for s, m in zip(sums, middle)]
        squares = column_sums(fit, lambda x: pair_squares(x - middle))
        # Spread of each sum of two dimensions around its mean, n * n times its variance. On the diagonal stand doubled dimensions.
        i, j = np.triu_indices(len(sums))
        spread = np.zeros((len(sums), len(sums)), object)
        for a, b, square in zip(i, j, squares):
            spread[a, b] = spread[b, a] = self.n * square - (self.rest[a] + self.rest[b]) ** 2
        own = spread.diagonal()
        covariance = ((4 * spread - own[:, None] - own[None, :]) / (8 * self.n * self.n)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        largest = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * covariance.trace()]
        self.values, self.share = values[largest], values[largest] / covariance.trace()
        self.projection = vectors[:, largest] / np.sqrt(self.values)
        products = column_sums(fit, lambda x: (self.apply(x).T @ self.apply(x)).ravel(), "double")
        self.identity_error = float(abs(np.reshape(products, (len(largest), -1)) / self.n - np.eye(len(largest))).max()) if largest else 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.middle - np.array([r / self.n for r in self.rest])) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of each row from the mean, times n * n; None if it doesn't fit 64 bits."""
        x = x - self.middle
        x = roomy(x, x.shape[1] * (self.n * (int(abs(x).max(initial=0)) + 1)) ** 2)
        return [int(d) if d < 2**63 else None for d in ((self.n * x - np.array(self.rest, x.dtype)) ** 2).sum(1)]


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row and component (from 1, by falling variance): id, component, n, deviation, whitened, explained and identity_error.

    Means and covariances are those of the distinct vectors, so that copies
    have no weight. ``explained`` is the component's share of all variance;
    ``identity_error`` tells how far the covariance of the results, measured
    over the distinct vectors, is from the identity. Vectors that are null,
    empty or hold a null or non-finite entry give no rows. Repeated rows and
    null ids each give their own. Shorter vectors are filled up with zeros.
    There are fewer components if the vectors vary in fewer directions, and
    no rows if they don't vary at all or the table is empty.
    """
    rows = renamed(vectors, id=id_col, vector=vector_col)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = finite_rows(batch.column("vector"))
            kept = [k for k, v in enumerate(given) if v is not None]
            if kept:
                x = whole_numbers([given[k] for k in kept], size)
                lists = pa.ListArray.from_arrays(pa.array(range(0, x.size + 1, size), pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept)), lists], ["id", "x"])

    whole = rows.mapInArrow(numbered, schema_of(rows, ["id"], "x array<long>"))
    fit = written(whole.select("x").distinct(), "distinct-vectors")
    schema = schema_of(rows, ["id"], "component int, n long, deviation long, whitened double, explained double, identity_error double")
    if fit.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    model = Whitening(fit, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            each, all_of = np.repeat(np.arange(len(x)), k), lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), all_of(np.arange(1, k + 1, dtype=np.int32)), pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(each)), pa.array(model.apply(x).ravel()), all_of(model.share),
                pa.array(np.full(len(each), model.identity_error))], schema.names)

    return whole.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest uncorrelated components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
