"""Property-based tests that compare the array helpers with plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import arrays
from lotwatch.llm.parcels import pack, unpack
from lotwatch.llm.words import LOWER_CASE, Words

TEXTS = st.lists(st.none() | st.text("aB \t\n\x0b\x00 é😀", max_size=30), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_splits_words_on_ascii_whitespace_at_any_slice_offset(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts[offset:]]
    actual = (
        words.phrases(np.arange(words.counts.sum()), 1).cast(pa.string()).to_pylist()
    )
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert actual == [word for text_words in expected for word in text_words]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_normalizes_case_and_punctuation_according_to_mode():
    text = pa.array(["Ünï, «CO-op»!"])
    assert Words(text, LOWER_CASE).data.tobytes().decode() == "Ünï, «co-op»! "
    assert Words.plain(text).data.tobytes().decode() == "ünï co op "


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_text_slices_concatenate_to_original_input(texts, limit):
    slices = arrays.iter_text_slices(pa.array(texts, pa.string()), limit)
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == texts


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.binary())
def test_pack_unpack_round_trip(numbers, data):
    packed = pack(np.array(numbers, np.int64), np.frombuffer(data, np.uint8))
    assert [column.tolist() for column in unpack(packed, [np.int64, np.uint8])] == [
        numbers,
        list(data),
    ]
