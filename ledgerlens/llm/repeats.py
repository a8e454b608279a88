"""Removing long passages that occur more than once in a corpus.

A passage is repeated where a string of ``length`` bytes also starts anywhere
else.  Such strings are found without comparing every place with every other:

1. Each string of ``length`` bytes picks one short run of its bytes, the one
   with the smallest hash, as its anchor.  Equal strings pick equal anchors,
   and neighbouring strings mostly share one, so an anchor stands for a
   stretch of some hundred strings.
2. Anchors with equal stretches around them repeat as a whole.  They are
   counted by hash, so that passages copied many times cost one row a task.
3. Where an anchor has stretches that differ, their strings of ``length`` bytes
   are put in order.  Equal ones stand side by side there and are repeated; how
   far a match goes on beyond ``length`` is not worked out.

Stretches never cross documents.  Where an anchor has very many different
stretches, they are taken for texts and searched in the same way with longer
anchors, which fewer of them share.  An anchor as long as a string stands for
that string alone, so this ends there at the latest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks
from ledgerlens.session import stored

LENGTH = 400
# Bytes of one anchor's stretches that a task puts in suffix order; those of
# anchors with more are searched with longer anchors.
SORTED_BYTES = 1_500_000
# Stretches that a task counts before it sends them on.
COUNTED_ROWS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(
    data: np.ndarray, ends: np.ndarray, length: int, run: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors, of ``run`` bytes, of all strings of ``length`` bytes inside the
    texts of a block.

    Returns each anchor's hash, its place, and the first and last place where a
    string starts that picked it.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty, empty
    hashed = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < run:
        step = min(span, run - span)
        hashed = hashed[:-step] * _MIX ^ (hashed[step:] + np.uint64(step))
        hashed ^= hashed >> np.uint64(31)
        hashed *= _MIX
        span += step
    # The place in the low bits tells which run won, the first if several tie.
    ranked = hashed & _HIGH | np.arange(len(hashed), dtype=np.uint64)
    picked = (_smallest(ranked, length - run + 1) & ~_HIGH).astype(np.int64)
    text_end = np.repeat(ends[1:], np.diff(ends))[: len(picked)]
    picked[np.arange(len(picked)) + length > text_end] = -1
    # A text's first string never goes on with the anchor of the text before.
    change = np.diff(picked, prepend=-2) != 0
    change[ends[:-1][ends[:-1] < len(picked)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(picked)) - 1
    real = picked[first] >= 0
    place = picked[first][real]
    return hashed[place], place, first[real], last[real]


_ROWS = {
    "anchor": pa.int64(),
    "around": pa.int64(),
    "doc_id": pa.int64(),
    "text_id": pa.int64(),
    "start": pa.int32(),
    "strings": pa.int32(),
}
_ROW_SCHEMA = "anchor bigint, around bigint, doc_id bigint, text_id bigint, start int, strings int"


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], length: int, run: int
) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_blocks(batches, max_bytes=1 << 20):
        key, place, first, last = anchors(data, ends, length, run)
        whole = memoryview(data)
        around = [
            xxhash.xxh3_64_intdigest(whole[a : b + length], at - a)
            for at, a, b in zip(place.tolist(), first.tolist(), last.tolist())
        ]
        owner = np.searchsorted(ends, first, "right") - 1
        columns = [
            pa.array(key.view(np.int64)),
            pa.array(np.array(around, np.uint64).view(np.int64)),
            rows.column(0).take(pa.array(owner)),
            rows.column(1).take(pa.array(owner)),
            pa.array((first - ends[owner]).astype(np.int32)),
            pa.array((last - first + 1).astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, list(_ROWS))


def _anchor_rows(docs: DataFrame, length: int, run: int) -> DataFrame:
    """``anchor`` and ``around`` (hashes of the run and of the stretch),
    ``doc_id``, ``text_id``, and the stretch's ``start`` and number of strings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _anchor_batches(batches, length, run)

    return docs.select("doc_id", "text_id", "text").mapInArrow(find, _ROW_SCHEMA)


def _anchor_kinds(docs: DataFrame, length: int, run: int) -> DataFrame:
    """The different stretches of each anchor, with their ``copies`` and ``one``
    of them: that of the smallest document id.

    Equal stretches are counted within each task first, so one passage in very
    many documents sends few rows to its anchor's task.
    """

    def count(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held, pa.schema(list(_ROWS.items())))
        anchor, around, doc_id = (table[i].to_numpy() for i in range(3))
        order = np.lexsort((np.nan_to_num(doc_id), around, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(around[order]) != 0)
        first = np.flatnonzero(new)
        copies = pa.array(np.diff(np.append(first, len(order))))
        one = table.take(pa.array(order[first])).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*[column.combine_chunks() for column in one.columns], copies], [*_ROWS, "copies"]
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in _anchor_batches(batches, length, run):
            held.append(batch)
            rows += len(batch)
            if rows > COUNTED_ROWS:
                yield count(held)
                held, rows = [], 0
        if rows:
            yield count(held)

    return (
        docs.select("doc_id", "text_id", "text")
        .mapInArrow(find, f"{_ROW_SCHEMA}, copies bigint")
        .repartition("anchor")
        .groupBy("anchor", "around")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("doc_id", "text_id", "start", "strings")).alias("one"),
        )
    )


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different keys, from 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def repeated_strings(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings of ``length`` bytes start at
    another place too.

    Suffixes are ranked by their first 8 bytes, then by three times as many
    each round, as far as the length asks.  Equal strings then stand side by
    side.  There must be less than two million bytes.
    """
    sizes = np.array([len(stretch) for stretch in stretches])
    ends = np.cumsum(sizes)
    count = int(ends[-1])
    data = np.frombuffer(b"".join(stretches) + bytes(8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[:count]
    # Beyond the last byte every rank is 0.
    rank = np.zeros(count + length, np.int64)
    rank[:count] = _ranks(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64))
    span = 8
    while span * 3 <= length:
        key = rank[:count] * (count + 1) + rank[span : count + span]
        rank[:count] = _ranks(key * (count + 1) + rank[2 * span : count + 2 * span])
        span *= 3
    starts = np.flatnonzero(np.arange(count) + length <= np.repeat(ends, sizes))
    middle = min(span, length - span)
    key = rank[starts] * (count + 1) + rank[starts + middle]
    key = key * (count + 1) + rank[starts + length - span]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(count, bool)
    repeated[starts[order[1:][same]]] = True
    repeated[starts[order[:-1][same]]] = True
    return [
        repeated[end - size : end - length + 1] for size, end in zip(sizes.tolist(), ends.tolist())
    ]


def runs_of(flags: np.ndarray) -> np.ndarray:
    """The first and one past the last place of every run of true values."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


_SPANS = "text_id bigint, start int, stop int"


def _sorted_spans(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated spans of stretches that differ, by suffix order of each anchor's."""

    def spans(held: dict) -> pa.RecordBatch:
        out = []
        flags = repeated_strings([row[3] for row in held.values()], length)
        for (copies, text_id, start, _), own in zip(held.values(), flags):
            if copies == 1:
                out += [(text_id, start + a, start + b - 1 + length) for a, b in runs_of(own).tolist()]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.int32()) for c in columns[1:]]],
            ["text_id", "start", "stop"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = {}, 0, None
        for batch in batches:
            for anchor, around, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != last and size > SORTED_BYTES // 8:
                    yield spans(held)
                    held, size = {}, 0
                last = anchor
                # Rows of the table that are equal bring the same stretch twice.
                if (anchor, around) not in held:
                    held[anchor, around] = row
                    size += len(row[3])
        if held:
            yield spans(held)

    return (
        stretches.select("anchor", "around", "copies", "text_id", "start", "stretch")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "text_id", "start")
        .mapInArrow(run, _SPANS)
    )


def _crowded_spans(stretches: DataFrame, length: int, run: int) -> DataFrame:
    """The same for anchors with very many stretches: each stretch is a text in
    which anchors of ``run`` bytes are looked for."""
    parts = stored(
        stretches.select(
            F.monotonically_increasing_id().alias("part"),
            F.col("text_id").alias("of_text"),
            F.col("start").alias("offset"),
            "stretch",
        ),
        "crowded-stretches",
    )
    texts = parts.select(
        F.col("part").alias("doc_id"), F.col("part").alias("text_id"), F.col("stretch").alias("text")
    )
    return (
        repeated_spans(texts, length, run)
        .join(parts.drop("stretch"), F.col("text_id") == F.col("part"))
        .select(
            F.col("of_text").alias("text_id"),
            (F.col("start") + F.col("offset")).alias("start"),
            (F.col("stop") + F.col("offset")).alias("stop"),
        )
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, run: int | None = None) -> DataFrame:
    """``text_id``, ``start`` and ``stop`` of stretches of bytes that together
    cover every repeated string.  ``docs`` has ``doc_id``, ``text_id`` and
    ``text``; texts with one id are equal.  Anchors have ``run`` bytes, at first a
    sixth of a string: few texts share so many by chance."""
    run = run or length // 6 + 1
    anchor = Window.partitionBy("anchor")
    kinds = (
        _anchor_kinds(docs, length, run)
        .withColumn("kinds", F.count("*").over(anchor))
        .withColumn("fewest", F.min("copies").over(anchor))
    )
    # Stretches that repeat as a whole, or that differ from others of their anchor.
    kinds = stored(kinds.where("copies > 1 OR kinds > 1"), "stretches")
    copied = kinds.where("copies > 1").select(
        F.col("anchor").alias("of_anchor"), F.col("around").alias("of_around")
    )
    whole = (
        _anchor_rows(docs, length, run)
        .join(copied, (F.col("anchor") == F.col("of_anchor")) & (F.col("around") == F.col("of_around")))
        .select("text_id", "start", (F.col("start") + F.col("strings") - 1 + length).alias("stop"))
        .distinct()
    )
    mixed = kinds.where("kinds > 1 AND fewest = 1")
    # A stretch has less than twice the length.
    crowded = (F.col("kinds") > SORTED_BYTES // (2 * length)) & F.lit(run < length)
    few, many = mixed.where(~crowded), mixed.where(crowded)
    spans = whole.union(_sorted_spans(_cut(docs, few, length), length))
    if not many.isEmpty():
        longer = length - (length - run) // 4
        spans = spans.union(_crowded_spans(_cut(docs, many, length), length, longer))
    return spans


def _cut(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch, taken from the text of ``one``."""
    wanted = kinds.groupBy(F.col("one.text_id").alias("of_text")).agg(
        F.min("one.doc_id").alias("of_doc"),
        F.collect_list(F.struct("anchor", "around", "copies", "one.start", "one.strings")).alias(
            "wanted"
        ),
    )
    return (
        docs.join(wanted, F.col("text_id") == F.col("of_text"))
        .select(
            "text_id",
            F.col("text").cast("binary").alias("bytes"),
            # Of equal texts one is cut.  Only text_id joins, as in
            # remove_repeats(), so that both share one shuffle of the texts.
            F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("of_doc")), F.col("wanted"))).alias("at"),
        )
        .select(
            "text_id",
            "at.*",
            F.substring("bytes", F.col("at.start") + 1, F.col("at.strings") - 1 + length).alias("stretch"),
        )
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (start and end of each removed run of
    bytes) and ``kept`` (the bytes that stay) of every document.

    Every copy of a repeated passage goes, the first too.  Texts count as UTF-8
    bytes, a NULL text as empty.
    """
    known = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    spans = (
        repeated_spans(known, length)
        .groupBy(F.col("text_id").alias("of"))
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            removed, kept = [], []
            columns = (rows.column(i).to_pylist() for i in (1, 2))
            for a, b, starts, stops in zip(ends[:-1], ends[1:], *columns):
                text, found = data[a:b], np.zeros((0, 2), int)
                if starts:
                    depth = np.zeros(len(text) + 1, np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, stops, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    found, text = runs_of(gone), text[~gone]
                removed.append([{"start": s, "stop": e} for s, e in found.tolist()])
                kept.append(text.tobytes())
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(np.diff(ends)),
                    pa.array(removed, span),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return (
        known.join(spans, F.col("text_id") == F.col("of"), "left")
        .select("doc_id", "starts", "stops", "text")
        .mapInArrow(
            run,
            "doc_id bigint, n_bytes bigint, spans array<struct<start:int,stop:int>>, kept binary",
        )
    )
