"""Finding benchmark items in documents.

Stretches of a document as long as a benchmark item are candidates if enough of
their word shingles occur in the benchmark: a similar stretch has at least the
share ``SIMILARITY`` of the item's shingles.  Each candidate gets a SimHash, as
each item has, and is compared with every item of its length.  The 64 bits are
cut into eight blocks; two fingerprints at most ``RADIUS`` bits apart differ in
at most two bits of some block, so pairs without such a block are left out
before all bits are counted.  What is found is checked by the exact similarity
of the shingles with their counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of

WORDS = 5
SIMILARITY = 0.8
# Bits that fingerprints of similar texts may differ in.  At a similarity of
# 0.8 about ten do; more than 23 is over four standard deviations away.
RADIUS = 23
# Items that a task holds at once; a larger benchmark is searched in parts.
ITEMS_AT_ONCE = 10_000
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEAR_BYTES = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= 2


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words (letters, digits, underscores) in lower case."""
    words = _WORD.findall(text.decode("utf-8", "replace").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : i + count]) * _BASE
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _window_simhashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash bytes of every run of ``size`` shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=votes[1:])
    return np.packbits((votes[size:] - votes[:-size]) * 2 > size, axis=1)


class Benchmark:
    """An index of benchmark texts, each known by its place in ``texts``.

    Items shorter than a shingle match their exact words only; items without
    words match nothing.
    """

    def __init__(self, texts: list[bytes]):
        self.counts: dict[int, Counter] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        by_size: dict[int, list[int]] = {}
        prints = {}
        for item, text in enumerate(texts):
            words = word_hashes(text)
            if 0 < len(words) < WORDS:
                whole = int(shingles(words, len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(whole, []).append(item)
            elif len(words):
                hashes = shingles(words)
                self.counts[item] = Counter(hashes.tolist())
                prints[item] = _window_simhashes(hashes, len(hashes))[0]
                by_size.setdefault(len(hashes), []).append(item)
        self.sizes = {
            size: (np.array(items), np.stack([prints[item] for item in items]))
            for size, items in by_size.items()
        }
        self.known = np.array(sorted(set().union(*self.counts.values())), np.uint64)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True

    def _shared(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the shingles that some item has."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        if not len(at):
            return at
        place = np.searchsorted(self.known, hashes[at]).clip(max=len(self.known) - 1)
        return at[self.known[place] == hashes[at]]

    def find(self, text: bytes) -> dict[int, float]:
        """The items in a text, with the similarity of their best stretch."""
        words = word_hashes(text)
        found = {}
        for size, items in self.short.items():
            for whole in set(shingles(words, size).tolist()) & items.keys():
                found.update(dict.fromkeys(items[whole], 1.0))
        hashes = shingles(words)
        shared = self._shared(hashes)
        if not len(shared):
            return found
        touched = np.zeros(len(hashes) + 1, np.int64)
        touched[shared + 1] = 1
        touched = np.cumsum(touched)
        for size, (items, prints) in self.sizes.items():
            # A text shorter than the item is one stretch.
            width = min(size, len(hashes))
            # A similar stretch shares that part of the item's shingles at least.
            starts = np.flatnonzero(touched[width:] - touched[:-width] >= SIMILARITY * size)
            if not len(starts):
                continue
            low, high = starts[0], starts[-1] + width
            windows = _window_simhashes(hashes[low:high], width)[starts - low]
            for item, own in zip(items.tolist(), prints):
                block = _NEAR_BYTES[windows, own].any(axis=1)
                near = np.bitwise_count(windows[block] ^ own).sum(axis=1) <= RADIUS
                for start in starts[block][near].tolist():
                    likeness = similarity(
                        Counter(hashes[start : start + width].tolist()), self.counts[item]
                    )
                    if likeness >= SIMILARITY and likeness > found.get(item, 0):
                        found[item] = likeness
        return found


def similarity(a: Counter, b: Counter) -> float:
    """Shingles in common as a share of all, counting repeats."""
    return (a & b).total() / (a | b).total()


def _parts(benchmark: DataFrame) -> Iterator[tuple[list, Benchmark]]:
    """Item ids and index of ``ITEMS_AT_ONCE`` items at a time."""
    ids, texts = [], []
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append((text or "").encode())
        if len(ids) == ITEMS_AT_ONCE:
            yield ids, Benchmark(texts)
            ids, texts = [], []
    yield ids, Benchmark(texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of every benchmark item that a
    document holds.  NULL texts count as empty and match nothing."""
    found = None
    for ids, index in _parts(benchmark):

        def run(batches, ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for rows, data, ends in text_blocks(batches):
                hits = [
                    (row, ids[item], likeness)
                    for row, text in enumerate(texts_of(data, ends))
                    for item, likeness in sorted(index.find(text).items())
                ]
                at, items, likenesses = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(at, pa.int64())),
                        pa.array(items, pa.int64()),
                        pa.array(likenesses, pa.float64()),
                    ],
                    ["doc_id", "item_id", "similarity"],
                )

        kind = docs.schema["doc_id"].dataType.simpleString()
        part = docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kind}, item_id bigint, similarity double"
        )
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    for _, index in _parts(benchmark):

        def run(batches, index=index) -> Iterator[pa.RecordBatch]:
            for rows, data, ends in text_blocks(batches):
                yield rows.filter(pa.array([not index.find(t) for t in texts_of(data, ends)]))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
