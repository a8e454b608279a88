"""Whole CSV files from a landing folder, bound by each file's own header.

Files may hold line breaks inside quotes, so each is split into records as a
whole; a task holds one file at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.ledger import RAW_TEXT_COLUMNS

# The header name of each ledger column, compared in lower case.
COLUMN_NAMES = {
    "txn_date": "date",
    "domain": "domain",
    "location": "location",
    "value": "value",
    "txn_count": "transaction_count",
}

# A field, in double quotes or not, and what ends it.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^,\n]*?))(,|\r?\n|\Z)')


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """``src_file`` and ``content`` of every file under ``path``, where each
    upload lies in a folder ``src_file=<name>``."""
    return (
        spark.read.schema("content string, src_file string")
        .text(path, wholetext=True)
        .select("src_file", "content")
    )


def records(content: str) -> Iterator[list[str]]:
    """The fields of each record, without enclosing quotes.

    Empty lines are no records.  A quote that is never closed, or is followed by
    more text, is part of an unquoted field.
    """
    fields, blank = [], True
    for found in _FIELD.finditer(content.removeprefix("\ufeff")):
        quoted, plain, end = found.groups()
        blank = blank and quoted is None and not plain and end != ","
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            if not blank:
                yield fields
            fields, blank = [], True


def landed_lines(files: DataFrame) -> DataFrame:
    """One row per data record of every file, texts as written.

    ``files`` has ``src_file``, ``landed_at`` and ``content``.  ``line_no`` is
    the record's position in its file, the header being 1.  Empty fields, fields
    that a short record lacks and columns that the header lacks are NULL; of
    columns with the same name the first counts.  Files without records, or with
    NULL content, give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content in enumerate(batch.column("content")):
                header, *lines = [*records(content.as_py() or "")] or [[]]
                names = [name.strip().lower() for name in header]
                columns = [
                    names.index(name) if name in names else len(names)
                    for name in COLUMN_NAMES.values()
                ]
                same = pa.array([row] * len(lines), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("src_file").take(same),
                        pa.array(range(2, len(lines) + 2), pa.int64()),
                        batch.column("landed_at").take(same),
                        *[
                            pa.array(
                                [line[at] or None if at < min(len(line), len(names)) else None for line in lines],
                                pa.string(),
                            )
                            for at in columns
                        ],
                    ],
                    ["src_file", "line_no", "landed_at", *COLUMN_NAMES],
                )

    texts = ", ".join(f"{name} string" for name in RAW_TEXT_COLUMNS)
    return files.select("src_file", "landed_at", "content").mapInArrow(
        run, f"src_file string, line_no bigint, landed_at timestamp_ntz, {texts}"
    )
