"""Vectorised word tokenisation that avoids creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    span_hashes,
    to_buffers,
)

SPACE = 0x20


def _build_translation_table(separators: str, *, lower: bool = False) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(string.whitespace)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
WITHOUT_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


class Words:
    """The words of a batch of texts in a single buffer, each followed by one space and indexed across the batch.

    ``first`` holds the index of each text's first word, ``counts`` each text's word count, and ``starts`` the byte
    offset of each word.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, space
        )
        raw, sizes = to_buffers(space_terminated)
        self.data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        is_space = self.data == SPACE
        is_extra_space = is_space.copy()
        is_extra_space[1:] &= is_space[:-1]
        word_ends = np.flatnonzero(is_space ^ is_extra_space)
        text_boundaries = np.searchsorted(word_ends, lengths_to_offsets(sizes))
        self.first = text_boundaries[:-1]
        self.counts = np.diff(text_boundaries)
        if is_extra_space.any():
            self.data = self.data[~is_extra_space]
            word_ends = np.flatnonzero(self.data == SPACE)
        self.starts = np.concatenate([[0], word_ends + 1])

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lowercase runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(cleaned), WITHOUT_PUNCTUATION)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts[:-1], self.lengths())

    def windows(self, width: int, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``stride``-th sliding window within a single text."""
        counts = np.maximum((self.counts - width) // stride + 1, 0)
        text_idx = segment_ids(counts)
        return text_idx, self.first[text_idx] + stride * concat_ranges(0, counts)

    def phrases(self, word_idx: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Return the n-gram of ``n_words`` words starting at each index, as bytes with single spaces between words."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[word_idx].tolist(),
            (self.starts[word_idx + n_words] - 1).tolist(),
        )
        return pa.array([data[start:end] for start, end in spans], pa.large_binary())
