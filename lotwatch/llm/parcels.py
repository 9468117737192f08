"""Pack small records with the same shuffle destination into a single compressed row (a parcel).

Each shuffled row adds about twenty bytes of overhead, which exceeds the size of a typical word or position.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer arrays. Bytes of the same significance are stored together to improve compression."""
    lengths = np.array([len(column) for column in columns], "<u8")
    size = lengths.nbytes + sum(column.nbytes for column in columns)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size)
    chunks = [stream.compress(lengths.tobytes())]
    for column in columns:
        byte_planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        chunks += [
            stream.compress(byte_planes.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def unpack(payload: bytes, dtypes: Sequence[type]) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into arrays of the given dtypes."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    columns, offset = [], 8 * len(dtypes)
    for length, dtype in zip(data[:offset].view("<u8").tolist(), map(np.dtype, dtypes)):
        byte_planes = data[offset : offset + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        columns.append(byte_planes.T.ravel().view(dtype))
        offset += byte_planes.size
    return columns
