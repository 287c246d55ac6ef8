"""Helpers for Arrow functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices holding about ``size`` bytes of ``column`` each, so memory follows
    the text and not the row count; a longer row makes a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array of ``values``."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def binaries(data: pa.Buffer | np.ndarray | None, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary value for each stretch of ``data`` between neighbouring ``bounds``."""
    data = pa.py_buffer(b"" if data is None else data)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data])
