"""Array arithmetic for the inside of a task: ragged ranges, hashes, and batches of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of this size, which keeps the arrays derived from them in the processor's cache.
SLICE_BYTES = 512 * 1024
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """The hash function numbered ``seed`` of a family."""
    return mix64(values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every piece, laid end to end."""
    edges = lengths_to_offsets(lengths)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and for the first."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the values that are in a sorted table, and their places in the table."""
    places = np.searchsorted(table, values)
    inside = np.flatnonzero(places < len(table))
    found = inside[table[places[inside]] == values[inside]]
    return found, places[found]


def to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the length of each."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def from_buffers(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The byte strings that ``to_buffers`` took apart."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each place in the data, the eight bytes from there on as one number."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    eights = sliding_uint64(data)
    hashes = (
        mix64(eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    step = 8 * concat_ranges(1, further)
    pieces = (
        eights[starts[span] + step]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - step, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(pieces) + step.astype(np.uint64)))
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the place of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive groups of rows, each above the limit by one row at most."""
    return runs(lengths_to_offsets(sizes + 1)[:-1] // limit)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The bytes in each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in slices of about ``limit`` bytes. No text is cut."""
    return (texts[start:end] for start, end in cuts(byte_lengths(texts), limit))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows in slices with about ``limit`` bytes of ``text``."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in cuts(byte_lengths(batch["text"]), limit)
    )


def iter_blocks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Small batches as tables of about ``limit`` bytes. Nothing is copied, or held here once it is handed out."""
    batches = iter(batches)

    def next_block() -> pa.Table | None:
        waiting, size = [], 0
        while size < limit and (batch := next(batches, None)) is not None:
            waiting.append(batch)
            size += batch.nbytes
        return pa.Table.from_batches(waiting) if waiting else None

    return iter(next_block, None)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Small batches put together to batches of about ``limit`` bytes."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= limit:
            waiting, size = [pa.concat_batches(waiting)], 0
            yield waiting.pop()
    if waiting:
        waiting = [pa.concat_batches(waiting)]
        yield waiting.pop()


def iter_tuples(
    batches: Iterable[pa.RecordBatch], *columns: str, at_once: int = 256
) -> Iterator[tuple]:
    """The named columns of a task's rows as Python values, converted a few rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(
                    batch[column][start : start + at_once].to_pylist()
                    for column in columns
                )
            )
