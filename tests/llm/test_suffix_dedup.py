"""Test suffix arrays against a naive sort, and byte-level deduplication against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import jobs, suffix_dedup
from lotwatch.llm.suffix_array import sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sort_rows, prose
from tests.support import read_table_rows, collect_sorted_values

PASSAGE, LINE = prose(1, 90), prose(2, 16)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(letter * count for letter, count in zip("abc", (399, 400, 401))),
    f"<{prose(3, 50)[:399]}>[{prose(3, 50)[:399]}]",
    f"<{prose(4, 50)[:400]}>[{prose(4, 50)[:400]}]",
    *(
        f"({(prose(period, 60)[:period] * 400)[: 400 + period]})"
        for period in (7, 150, 337, 399)
    ),
    prose(5, 60)[:200],
    prose(5, 60)[200:],
    prose(5, 60),
    f"é{'ж😀' * 70}я",
    f"Щ{'ж😀' * 70}ю",
    *[prose(6, 200)] * 3,
    *(
        f"{prose(n, n % 70)}\n{PASSAGE} {prose(1000 + n, 45)} {LINE} {prose(2000 + n, 45)}"
        for n in range(500, 560)
    ),
    f"{prose(8, 15_000)} {PASSAGE} {prose(8, 7_000)}",
]
ROWS = [
    *enumerate(TEXTS, -5),
    (2**62, prose(9, 99)),
    (2**62, prose(9, 99)),
    (None, PASSAGE),
]


def reference_suffix_dedup(rows, width=400):
    bytes_by_doc_id = {
        doc_id: (text or "").encode() for doc_id, text in rows if doc_id is not None
    }
    counts = Counter(
        data[offset : offset + width]
        for data in bytes_by_doc_id.values()
        for offset in range(len(data) - width + 1)
    )
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if doc_id is not None and counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), sum(removal_mask), bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), spans


def run_suffix_dedup(spark, rows, **options):
    result_df = suffix_dedup.remove_repeated_bytes(
        make_documents(spark, rows, partitions=5), **options
    )
    return collect_sorted_values(
        result_df, "doc_id", "n_bytes", "n_removed", "kept", "removed"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0\0\0a\xff"), max_size=90).map(bytes), max_size=5
    ),
    st.integers(1, 70),
)
def test_sorts_suffixes_to_exact_depth(strings, depth):
    strings += strings[:1]
    suffixes = [
        string[start : start + depth]
        for string in strings
        for start in range(len(string))
    ]
    lengths = np.array([len(string) for string in strings], np.int64)
    order, ranks = sort_suffixes(
        np.frombuffer(b"".join(strings), np.uint8), lengths, depth
    )
    expected = sorted(suffixes)
    assert [suffixes[position] for position in order] == expected
    assert ranks.tolist() == [expected.index(suffix) + 1 for suffix in suffixes]


def test_job_matches_reference(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    expected = [
        (*fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes, spans in reference_suffix_dedup(rows)
    ]
    result_df = jobs.repeated_byte_removal(spark, small_data)
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(expected)
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)


@pytest.mark.parametrize("max_bucket_bytes", [suffix_dedup.MAX_BUCKET_BYTES, 3_000])
def test_removal_matches_reference_with_and_without_oversized_buckets(
    spark, max_bucket_bytes
):
    assert run_suffix_dedup(
        spark, ROWS, max_bucket_bytes=max_bucket_bytes
    ) == sort_rows(reference_suffix_dedup(ROWS))


@pytest.mark.parametrize("width", [1, 13])
def test_short_binary_alphabet_strings_match_reference(spark, width):
    rows = [
        (n, "".join(random.Random(n).choices("ab", k=7 * n)) + chr(65 + n))
        for n in range(30)
    ]
    assert run_suffix_dedup(
        spark, rows, width=width, max_bucket_bytes=300
    ) == sort_rows(reference_suffix_dedup(rows, width))


def test_buckets_are_within_size_limit_before_sorting(spark, monkeypatch):
    bucket_sizes = []
    original_sorted_repeats = suffix_dedup._sorted_repeats

    def spy_sorted_repeats(segments_df, width):
        sizes_df = segments_df.selectExpr("bucket", "length(text) AS n")
        bucket_sizes.extend(
            collect_sorted_values(sizes_df.groupBy("bucket").sum("n"), "sum(n)")
        )
        return original_sorted_repeats(segments_df, width)

    monkeypatch.setattr(suffix_dedup, "_sorted_repeats", spy_sorted_repeats)
    suffix_dedup.find_repeated_byte_spans(
        make_documents(spark, ROWS), max_bucket_bytes=3_000
    )
    assert 0 < max(bucket_sizes) <= 3_000


def test_split_multibyte_character_yields_valid_text(spark):
    result_df = suffix_dedup.remove_repeated_bytes(
        make_documents(spark, [(1, "a абвг"), (2, "b-абвд")]), width=6
    )
    assert collect_sorted_values(result_df, "text", "kept") == [
        ("a �", b"a \xb3"),
        ("b-�", b"b-\xb4"),
    ]
