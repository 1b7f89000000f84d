"""Compressed serialization of named arrays, for data too fine-grained to shuffle as rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays of any lengths to compressed Arrow IPC, downcasting signed integers."""
    columns = {
        name: pa.LargeListArray.from_arrays(
            [0, len(values)], _downcast_integers(values)
        )
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(parcel: pa.BinaryScalar) -> Arrays:
    """Deserialize the output of `serialize_arrays`, upcasting signed integers to int64."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(parcel.as_buffer(), options=options).read_next_batch()
    arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
    return {
        name: values.astype(np.int64) if values.dtype.kind == "i" else values
        for name, values in arrays.items()
    }


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i" or not len(values):
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max())))
    )
