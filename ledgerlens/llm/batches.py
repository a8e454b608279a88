"""Arrow batches of texts as byte blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once inside a task; a longer text is a block alone.
BLOCK_BYTES = 2 << 20


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text.

    Yields the rows, their texts' UTF-8 bytes back to back, and the offsets
    of the texts in them (one more than rows).  A NULL text has no bytes.
    """
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        array = batch.column(batch.schema.get_field_index(column))
        wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
        _, offsets, data = array.buffers()
        ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
        ends = ends[array.offset : array.offset + rows + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < rows:
            stop = int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1
            stop = min(max(stop, row + 1), rows)
            yield (
                batch.slice(row, stop - row),
                data[ends[row] : ends[stop]],
                ends[row : stop + 1] - ends[row],
            )
            row = stop


def texts_of(data: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The texts of a block as bytes, one after another."""
    whole = data.tobytes()
    bounds = ends.tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield whole[start:end]
