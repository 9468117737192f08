"""SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius."""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np

from lotwatch.llm import arrays

# The three blocks of a fingerprint, as (bit offset, bit width).
BLOCKS = ((0, 21), (21, 21), (42, 22))
WORDS_PER_BATCH = 8192


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, windows: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute a fingerprint for each window. ``windows`` maps each width to its ascending start offsets in words.

    A bit is set if the words that have it set in their hash make up more than half of the window's weight (Charikar,
    "Similarity Estimation Techniques from Rounding Algorithms"). Prefix sums make the cost independent of the width.
    """
    max_width = max(windows, default=0)
    counter_dtype = np.min_scalar_type(max_width * int(weights.max(initial=1)))
    cumulative_weights = arrays.lengths_to_offsets(weights)
    fingerprints = {
        width: np.empty(len(starts), np.uint64) for width, starts in windows.items()
    }
    for offset in range(0, len(hashes), WORDS_PER_BATCH):
        word_slice = slice(offset, offset + WORDS_PER_BATCH + max_width)
        hash_bits = (
            np.unpackbits(hashes[word_slice].view(np.uint8))
            .reshape(-1, 64)
            .astype(counter_dtype)
        )
        # Add several counters as one 64-bit integer. Carries between them cancel when two prefix sums are subtracted.
        packed = hash_bits.view(np.uint64) * weights[word_slice, None].astype(np.uint64)
        prefix_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=prefix_sums[1:])
        for width, all_starts in windows.items():
            window_slice = slice(
                *np.searchsorted(all_starts, [offset, offset + WORDS_PER_BATCH])
            )
            starts = all_starts[window_slice]
            bit_weights = (
                prefix_sums.take(starts - offset + width, axis=0)
                - prefix_sums.take(starts - offset, axis=0)
            ).view(counter_dtype)
            half_weights = (
                (cumulative_weights[starts + width] - cumulative_weights[starts]) // 2
            ).astype(counter_dtype)
            fingerprints[width][window_slice] = np.packbits(
                bit_weights > half_weights[:, None]
            ).view(np.uint64)
    return fingerprints


class HammingIndex(NamedTuple):
    """Multi-index hashing, based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing".

    Fingerprints within ``radius`` of each other differ by at most ``radius // 3`` bits in one of their three blocks. Each
    block's table indexes a fingerprint under every value within that distance, so three lookups find all matches.
    """

    radius: int
    prints: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def entries_per_print(radius: int) -> int:
        """Return the number of table entries per fingerprint."""
        return sum(
            math.comb(n_bits, n_flips)
            for _, n_bits in BLOCKS
            for n_flips in range(radius // len(BLOCKS) + 1)
        )

    @classmethod
    def over(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        """Build an index over the given fingerprints."""
        tables, block_radius = [], radius // len(BLOCKS)
        for shift, n_bits in BLOCKS:
            bit_masks = [1 << bit for bit in range(n_bits)]
            flip_masks = [
                sum(masks)
                for n_flips in range(block_radius + 1)
                for masks in combinations(bit_masks, n_flips)
            ]
            keys = (
                _extract_block_values(fingerprints, shift, n_bits)[:, None]
                ^ np.array(flip_masks, np.int32)
            ).ravel()
            offsets = arrays.lengths_to_offsets(
                np.bincount(keys, minlength=1 << n_bits)
            ).astype(np.int32)
            tables.append(
                (offsets, (np.argsort(keys) // len(flip_masks)).astype(np.int32))
            )
        return cls(radius, fingerprints, tables)

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and fingerprint indices of all distinct pairs within the Hamming radius."""
        pairs = [np.empty(0, np.int64)]
        for (shift, n_bits), (offsets, postings) in zip(BLOCKS, self.tables):
            keys = _extract_block_values(probes, shift, n_bits)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            hits = np.flatnonzero(counts)
            probe_ids = np.repeat(hits, counts[hits])
            candidate_ids = postings[arrays.concat_ranges(starts[hits], counts[hits])]
            is_match = (
                np.bitwise_count(probes[probe_ids] ^ self.prints[candidate_ids])
                <= self.radius
            )
            pairs.append(
                probe_ids[is_match] * len(self.prints) + candidate_ids[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.prints), 1))


def _extract_block_values(
    fingerprints: np.ndarray, shift: int, n_bits: int
) -> np.ndarray:
    return (fingerprints >> shift & (1 << n_bits) - 1).astype(np.int32)
