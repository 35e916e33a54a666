"""Pack many small records into a single row to reduce shuffle overhead.

Shuffling a Spark row costs about twenty bytes and a microsecond, too much for one row per word of
a corpus. A parcel is a binary value holding all of a batch's records for one destination.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from creaseline.llm.arrays import run_offsets, stable_argsort
from creaseline.llm.batches import Columns

PARCEL_SCHEMA = "route long, parcel binary"

_LONG_PLANE_THRESHOLD = 256


def to_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of dtype `kind` from equal-length columns and scalars."""
    records = np.empty(np.broadcast(*fields.values()).shape, kind)
    for name in kind.names:
        records[name] = fields[name]
    return records


def pack(routes: np.ndarray, records: np.ndarray) -> Columns:
    """Serialize records into one `PARCEL_SCHEMA` row per route, preserving their order."""
    order = stable_argsort(routes)
    routes = routes[order]
    # Transpose into byte planes: bytes at the same record offset are similar and compress well.
    planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T.copy()
    compressor = zstandard.ZstdCompressor(level=1)
    offsets = run_offsets(routes)
    parcels = [
        _compress(compressor, planes[:, start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return {"route": routes[offsets[:-1]].astype(np.int64), "parcel": parcels}


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress to one zstd frame, with an entropy table per plane if long enough to amortize it."""
    if planes.shape[1] < _LONG_PLANE_THRESHOLD:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [stream.compress(plane) + stream.flush(flush_mode) for plane in planes]
    return b"".join([*blocks, stream.flush()])


def unpack(parcel: pa.Scalar, kind: np.dtype) -> np.ndarray:
    """Deserialize one parcel into an array of records."""
    planes = np.frombuffer(zstandard.decompress(parcel.as_buffer()), np.uint8)
    return planes.reshape(kind.itemsize, -1).T.copy().view(kind).ravel()


def unpack_all(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """Deserialize every parcel in the table and concatenate the records."""
    return np.concatenate(
        [np.empty(0, kind), *(unpack(parcel, kind) for parcel in table["parcel"])]
    )
