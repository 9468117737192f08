"""Build the suffix array of a single shard using bucket-pointer refinement.

Suffixes are first bucketed by their leading bytes, and each gets a pointer that identifies its bucket. A bucket with
multiple suffixes is sorted by the pointers at later offsets, which encode all the bytes compared so far. Each pass
reuses the updated pointers, so the compared prefix length multiplies without rereading any bytes. A suffix in a
singleton bucket is final. See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction".
"""

import numpy as np

from lotwatch.llm import arrays

# A prefix of this many bytes, plus its length, fits in a 64-bit sort key.
INITIAL_PREFIX_BYTES = 7


def _refine_buckets(
    suffix_array: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in ``slots`` by key, update their bucket pointers in place, and return the slots still tied."""
    order = np.argsort(keys)
    suffixes = suffix_array[slots][order]
    is_boundary = arrays.run_start_mask(keys[order])
    suffix_array[slots] = suffixes
    pointers[suffixes] = np.maximum.accumulate(slots * is_boundary) + 1
    is_boundary[:-1] &= is_boundary[1:]
    return slots[~is_boundary]


def sort_suffixes(
    data: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of concatenated strings, sorted to ``depth`` bytes, and each suffix's bucket pointer.

    Suffixes don't cross string boundaries. Two suffixes share a pointer if and only if they are equal up to ``depth``.
    """
    n_bytes = len(data)
    suffix_array = np.arange(n_bytes)
    pointers = np.zeros(n_bytes + 1, np.uint64)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - suffix_array
    sorted_depth = min(INITIAL_PREFIX_BYTES, depth)
    prefix_lengths = np.minimum(suffix_lengths, sorted_depth)
    prefix_keys = (
        arrays.sliding_uint64(data)[:n_bytes] & arrays.LOW_BYTE_MASKS[prefix_lengths]
    ).byteswap() | prefix_lengths.astype(np.uint64)
    slots = _refine_buckets(suffix_array, pointers, np.arange(n_bytes), prefix_keys)

    pointer_bits = n_bytes.bit_length()
    while sorted_depth < depth and len(slots):
        slots = slots[suffix_lengths[suffix_array[slots]] >= sorted_depth]
        suffixes = suffix_array[slots]
        keys = pointers[suffixes]
        remaining = suffix_lengths[suffixes]
        next_depth = min(sorted_depth * (64 // pointer_bits), depth)
        # The last offset overlaps the previous one if needed, so the comparison stops exactly at the target depth.
        for offset in [
            *range(sorted_depth, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]:
            keys <<= pointer_bits
            keys |= pointers[np.where(offset < remaining, suffixes + offset, n_bytes)]
        slots = _refine_buckets(suffix_array, pointers, slots, keys)
        sorted_depth = next_depth
    return suffix_array, pointers[:n_bytes].view(np.int64)
