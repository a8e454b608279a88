"""Toxicity scores from a factorization machine over hashed terms.

A term is the hash of a word, or of a longer word's first letters.  The model
adds up a weight for each known term in a text and, for each pair of them, the
product of the terms' factors, so words that are harmless alone can count
together.  It is fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of
from ledgerlens.session import stored

# Most labelled documents that a model is fitted on, chosen by hash.
TRAINING_DOCUMENTS = 20_000
# Most terms that the model knows: those that tell the classes apart best.
TERMS = 4096
FACTORS = 4
PREFIX = 5
EPOCHS = 30
BATCH = 256
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: bytes) -> set[int]:
    """Hashes of the different words, in lower case, and of their first letters."""
    words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
    terms = {crc32(word.encode()) for word in words}
    terms.update([crc32(b"^" + word[:PREFIX].encode()) for word in words if len(word) > PREFIX])
    return terms


@dataclass
class FactorizationMachine:
    """Term hashes in ascending order, and what the model learnt of each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes) -> float:
        """From 0 to 1: the probability of the label, the bias's for a text
        without known terms."""
        found = np.fromiter(terms_of(text), np.int64)
        at = np.minimum(np.searchsorted(self.terms, found), max(len(self.terms) - 1, 0))
        known = np.unique(at[self.terms[at] == found]) if len(self.terms) else at[:0]
        own = self.factors[known]
        pairs = (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-(self.bias + self.weights[known].sum() + pairs))))


def telling_terms(documents: DataFrame) -> np.ndarray:
    """The up to ``TERMS`` terms whose share of documents differs most between
    the classes, measured in standard errors; rare terms tell nothing."""
    count, toxic = documents.agg(F.count("*"), F.sum("label")).first()
    share = (toxic or 0) / max(count, 1)
    seen, expected = F.count("*"), F.count("*") * share
    found = (
        documents.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            seen.alias("seen"),
            (F.abs(F.sum("label") - expected) / F.sqrt(expected * (1 - share) + 1)).alias("apart"),
        )
        .where("seen >= 4 AND apart > 3")
        .orderBy(F.desc("apart"), "term")
        .limit(TERMS)
    )
    return np.array(sorted(row["term"] for row in found.collect()), np.int64)


def fit(
    known: np.ndarray, at: np.ndarray, ends: np.ndarray, labels: np.ndarray
) -> FactorizationMachine:
    """Fit on documents with labels 0 or 1, by gradient steps of adaptive size on
    shuffled batches.

    ``at`` has the places in ``known`` of the terms of one document after
    another, ``ends`` where each document's end, after a 0.  Without two
    classes or known terms the model gives every text the label's share.
    """
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(share / (1 - share))
    if not len(known) or not 0 < labels.sum() < len(labels):
        return FactorizationMachine(
            np.zeros(0, np.int64), float(bias), np.zeros(0), np.zeros((0, FACTORS))
        )
    rng = np.random.RandomState(1)
    parts = [np.array([bias]), np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS))]
    means = [np.zeros_like(part) for part in parts]
    squares = [np.zeros_like(part) for part in parts]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for start in range(0, len(labels), BATCH):
            chosen = order[start : start + BATCH]
            x = np.zeros((len(chosen), len(known)), np.float32)
            for i, row in enumerate(chosen):
                x[i, at[ends[row] : ends[row + 1]]] = 1
            b, w, v = parts
            sums = x @ v
            raw = b + x @ w + ((sums**2) - x @ (v**2)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-raw)) - labels[chosen]) / len(chosen)
            back = x.T @ error
            slopes = [
                np.array([error.sum()]),
                back + 1e-4 * w,
                x.T @ (error[:, None] * sums) - back[:, None] * v + 1e-3 * v,
            ]
            step += 1
            for part, mean, square, slope in zip(parts, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                part -= (
                    0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                )
    return FactorizationMachine(known, float(parts[0][0]), parts[1], parts[2])


def train(docs: DataFrame, labels: DataFrame, may_train: Column) -> FactorizationMachine:
    """Fit a model on documents whose label (``doc_id``, ``label``) is known.

    ``may_train`` is a condition on ``doc_id``.  At most
    ``TRAINING_DOCUMENTS`` labels are used, those with the lowest hashes.  A NULL
    text counts as empty.  Without documents, or labels of both kinds, the model
    gives every text the same score.
    """
    sample = (
        labels.where(may_train & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(TRAINING_DOCUMENTS)
        .select(F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            terms = pa.array([sorted(terms_of(t)) for t in texts_of(data, ends)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(1), terms], ["label", "terms"])

    documents = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
        .select("text", "label")
        .mapInArrow(run, "label int, terms array<bigint>"),
        "training-terms",
    )
    known = telling_terms(documents)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                np.flatnonzero(np.isin(known, terms, assume_unique=True))
                for terms in batch.column("terms").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "places"]
            )

    # A few places for each of the sampled documents.
    found = documents.mapInArrow(places, "label int, places array<int>").toPandas()
    ends = np.cumsum([0, *map(len, found["places"])])
    at = np.concatenate([np.zeros(0, np.int64), *found["places"]]).astype(np.int64)
    return fit(known, at, ends, found["label"].to_numpy())


def score_documents(docs: DataFrame, score: Callable[[bytes], float]) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            scores = pa.array([score(text) for text in texts_of(data, ends)], pa.float64())
            yield pa.RecordBatch.from_arrays([rows.column(0), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(
    docs: DataFrame, score: Callable[[bytes], float], threshold: float = 0.5
) -> DataFrame:
    """The documents, all columns, that score below the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            yield rows.filter(pa.array([score(text) < threshold for text in texts_of(data, ends)]))

    return docs.mapInArrow(run, docs.schema)
