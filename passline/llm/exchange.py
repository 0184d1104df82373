"""Columns packed into single values, for shuffles in which a row for each word would take far more space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(columns: dict) -> bytes:
    """Columns as one compressed Arrow stream."""
    table, out = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def planes(numbers: np.ndarray) -> bytes:
    """Whole numbers with bytes of equal weight side by side, as they compress far better than whole numbers."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def steps(numbers: np.ndarray) -> bytes:
    """Numbers in ascending order, as the steps between them."""
    return planes(np.diff(numbers, prepend=numbers.dtype.type(0)))


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)
