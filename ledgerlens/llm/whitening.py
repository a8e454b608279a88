"""Whitening of embeddings: uncorrelated components of unit variance.

The components come from a shifted Cholesky QR factorization of the centred
vectors.  Each pass over the vectors adds up their Gram matrix, whose Cholesky
factor then orthogonalises them further by a triangular solve.  The shift keeps
the first factorization stable however alike the columns are; two further passes
make up for it.  The factors multiplied are R of the vectors' QR factorization,
and the singular value decomposition of R gives the components.  Only sums and
matrices of one dimension squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Components weaker than this share of the strongest (as deviations) are rounding.
LEAST_DEVIATION = 1e-10
_LARGEST = float(2**63 - 1024)


class Whitening(NamedTuple):
    """``components`` holds one direction in each row, strongest first, and
    ``variances`` their variances; ``n`` vectors with these ``sums`` were fitted."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, codes: np.ndarray) -> np.ndarray:
        """Codes less their mean, without rounding the large common part."""
        whole, rest = np.divmod(self.sums, self.n)
        return (codes - whole) - rest / self.n

    def deviations(self, codes: np.ndarray) -> pa.Array:
        """Exact sums over the dimensions of (n * code - sum) squared; NULL where
        a bigint can't hold one."""
        whole, rest = np.divmod(self.sums, self.n)
        rough = np.square(self.n * (codes - whole).astype(float) - rest).sum(axis=1)
        exact = np.square(self.n * (codes - whole) - rest).sum(axis=1)
        return pa.array(exact, mask=rough >= _LARGEST)

    def whitened(self, codes: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` components of each vector, with unit variance."""
        return self.centred(codes) @ (self.components / np.sqrt(self.variances)[:, None])[:count].T


def encode(embeddings: DataFrame, steps: int, offset: int) -> DataFrame:
    """``vec_id`` and ``codes``, the entries in whole steps of 1/``steps`` from
    ``-offset`` on, of vectors without NULL, infinite or not-a-number entries."""
    entries = F.transform("embedding", lambda entry: entry.cast("double"))
    limit = F.lit(float("inf"))
    finite = F.forall(
        entries, lambda entry: F.coalesce((entry < limit) & (entry > -limit), F.lit(False))
    )
    codes = F.transform(entries, lambda entry: F.floor(entry * steps) + offset)
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", codes.alias("codes"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    codes = batch.column(batch.schema.get_field_index("codes"))
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``part`` makes of each batch of vectors, flat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.ravel()])})

    sums = (
        vectors.select("codes")
        .mapInArrow(run, f"part array<{kind}>")
        .select(F.posexplode("part").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("at")
    )
    return sums["value"].to_numpy()


def _gram(vectors: DataFrame, changed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def part(codes: np.ndarray) -> np.ndarray:
        rows = changed(codes)
        return rows.T @ rows

    flat = _added_up(vectors, part, "double")
    size = int(np.sqrt(len(flat)))
    return flat.reshape(size, size)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, with a shift if asked or needed."""
    eye = np.eye(len(gram))
    while True:
        try:
            return np.linalg.cholesky(gram + shift * eye).T
        except np.linalg.LinAlgError:  # columns that depend on others
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)


def _root(gram: np.ndarray) -> np.ndarray:
    """A matrix whose Gram matrix is ``gram``, of any rank."""
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of all rows of ``vectors`` (``codes``, of one length); None
    without rows.  Vectors that don't vary have no components."""
    n = vectors.count()
    if not n:
        return None
    sums = _added_up(vectors, lambda codes: codes.sum(axis=0), "bigint")
    start = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(codes: np.ndarray) -> np.ndarray:
        rows = start.centred(codes).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    gram = _gram(vectors, orthogonalised)
    size = len(gram)
    total = float(np.trace(gram))
    if not total:
        return start
    unit = np.finfo(float).eps / 2
    factors.append(_factor(gram, 11 * (n * size + size * (size + 1)) * unit * np.linalg.norm(gram, 2)))
    factors.append(_factor(_gram(vectors, orthogonalised), 0.0))
    r = _root(_gram(vectors, orthogonalised)) @ factors[1] @ factors[0]
    _, deviations, components = np.linalg.svd(r)
    kept = deviations > LEAST_DEVIATION * deviations[0]
    return Whitening(n, sums, components[kept], deviations[kept] ** 2 / n, total / n)


def whiten(coded: DataFrame, count: int) -> DataFrame:
    """``vec_id``, ``component`` (from 1, at most ``count``), ``whitened`` and
    measures of the fit for every row of ``coded`` (``vec_id``, ``codes``).

    Each different vector is fitted once, however often it occurs.
    ``explained`` is the component's share of the variance, ``identity_error``
    the largest deviation of the components' covariance from the identity, and
    ``deviation`` the row's squared distance from the mean times n squared.
    Where vectors differ in length, the most frequent length counts (of several,
    the longest) and the others give no rows.  There are only as many components
    as the vectors vary in; an empty table gives no rows.
    """
    distinct = stored(coded.select("codes").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("codes").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    alike = F.size("codes") == (length.length if length else 0)
    vectors = distinct.where(alike)
    model = fit(vectors) if length and length.length else None
    found = len(model.components[:count]) if model else 0
    error = 0.0
    if found:
        covariance = _gram(vectors, lambda codes: model.whitened(codes, count)) / model.n
        error = float(np.abs(covariance - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows or not found:
                continue
            codes = _matrix(batch)
            each = np.repeat(np.arange(rows), found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                    pa.array(np.full(len(each), model.n)),
                    model.deviations(codes).take(pa.array(each)),
                    pa.array(model.whitened(codes, count).ravel()),
                    pa.array(np.tile(model.variances[:found] / model.total_variance, rows)),
                    pa.array(np.full(len(each), error)),
                ],
                names,
            )

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return coded.where(alike).select(F.col("vec_id").cast("bigint"), "codes").mapInArrow(
        run,
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double",
    )
