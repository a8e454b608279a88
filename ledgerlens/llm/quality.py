"""Text quality from a regularised quadratic discriminant.

Each document is described by a few statistics of its characters, words and
lines.  Each class (good, poor) is a normal distribution of them with its own
covariance, drawn towards a multiple of the identity.  The score compares the
two densities at a document.  Spark sums the moments of all labelled
documents, so fitting moves a few numbers only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of
from ledgerlens.session import stored

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "marks",
    "different_words",
    "repeated_neighbours",
    "repeated_lines",
    "line_length",
)
# Share of each covariance that is replaced by its mean variance.
SHRINKAGE = 0.01
_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL = range(6)


def _kinds() -> np.ndarray:
    """The kind of each byte; bytes above ASCII count as letters."""
    kinds = np.full(256, _SYMBOL)
    kinds[128:] = _LOWER
    for kind, chars in (
        (_LOWER, b"abcdefghijklmnopqrstuvwxyz"),
        (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (_DIGIT, b"0123456789"),
        (_SPACE, b" \t\n\r\x0b\x0c"),
        (_MARK, b".,;:?'\"()-"),
    ):
        kinds[list(chars)] = kind
    return kinds


_KINDS = _kinds()


def statistics(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block.  Shares are taken as
    square roots and lengths as logarithms, which spreads them evenly; an
    empty text has zeros."""
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    counts = np.bincount(owner * 6 + _KINDS[data], minlength=texts * 6).reshape(texts, 6)
    words = np.zeros((texts, 5))
    for i, text in enumerate(texts_of(data, ends)):
        found, lines = text.split(), text.split(b"\n")
        words[i] = (
            len(found), len(set(found)), sum(map(eq, found, found[1:])), len(lines), len(set(lines))
        )
    size = np.maximum(np.diff(ends), 1)
    many = np.maximum(words[:, 0], 1)
    letters = np.maximum(counts[:, _LOWER] + counts[:, _UPPER], 1)
    return np.stack(
        [
            np.log1p(np.diff(ends)),
            np.log1p((np.diff(ends) - counts[:, _SPACE]) / many),
            np.sqrt(counts[:, _UPPER] / letters),
            np.sqrt(counts[:, _DIGIT] / size),
            np.sqrt(counts[:, _SYMBOL] / size),
            np.sqrt(counts[:, _MARK] / size),
            np.log1p(words[:, 1]) / np.log1p(many),
            np.sqrt(words[:, 2] / many),
            np.sqrt(1 - words[:, 4] / words[:, 3]),
            np.log1p(many / words[:, 3]),
        ],
        axis=1,
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` of every whole text (NULL: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            values = statistics(data, ends)
            columns = [pa.array(np.ascontiguousarray(column)) for column in values.T]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{name} double" for name in STATISTICS)
    )


@dataclass
class Normal:
    """A class: its mean, the inverse Cholesky factor of its covariance, and the
    logarithm of its share and scale."""

    mean: np.ndarray
    whiten: np.ndarray
    level: float

    def log_density(self, values: np.ndarray) -> np.ndarray:
        return self.level - ((values - self.mean) @ self.whiten.T) ** 2 @ np.full(
            values.shape[1], 0.5
        )


def normal(count: float, sums: np.ndarray, products: np.ndarray) -> Normal:
    """A class from the number, sum and summed products of its documents; a
    class without documents is a wide distribution around zero."""
    count = max(count, 1)
    mean = sums / count
    covariance = products / count - np.outer(mean, mean)
    width = len(mean)
    flat = np.trace(covariance) / width + 1e-6
    covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.eye(width) * flat
    factor = np.linalg.cholesky(covariance)
    return Normal(
        mean, np.linalg.inv(factor), float(np.log(count) - np.log(np.diag(factor)).sum())
    )


def fit(described: DataFrame, labels: DataFrame, may_train: Column) -> tuple[Normal, Normal]:
    """The classes of label 0 and 1, from all documents whose label
    (``doc_id``, ``label``) is known and meets ``may_train``."""
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    known = labels.where(may_train & F.col("label").isNotNull()).select(
        F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label")
    )
    moments = (
        described.join(known, F.col("doc_id") == F.col("id"))
        .groupBy("label")
        .agg(
            F.count("*"),
            *[F.sum(name) for name in STATISTICS],
            *[F.sum(F.col(a) * F.col(b)) for a, b in pairs],
        )
    )
    found = {row[0]: np.array(row[1:], float) for row in moments.collect()}
    width = len(STATISTICS)
    classes = []
    for label in (0, 1):
        sums = found.get(label, np.zeros(1 + width + len(pairs)))
        products = np.zeros((width, width))
        products[np.triu_indices(width)] = sums[1 + width :]
        products = products + products.T - np.diag(np.diag(products))
        classes.append(normal(sums[0], sums[1 : 1 + width], products))
    return classes[0], classes[1]


def score_quality(docs: DataFrame, labels: DataFrame, may_train: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the probability from 0 to 1
    that it is of the class labelled 1."""
    described = stored(document_statistics(docs), "document-statistics")
    poor, good = fit(described, labels, may_train)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1)
            apart = good.log_density(values) - poor.log_density(values)
            scores = pa.array(1 / (1 + np.exp(-np.clip(apart, -700, 700))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(run, f"doc_id {kind}, score double")
