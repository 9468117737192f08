"""Test repeated passage removal against a brute-force reference."""

from collections import Counter
from itertools import pairwise

import pytest

from lotwatch.llm import jobs, statements, substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_sorted_values

PASSAGE = prose(1, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{PASSAGE} {PASSAGE}",
    *(
        f"{prose(n, n % 20)}\n{PASSAGE} \t {prose(1000 + n, 9)}"
        for n in range(100, 400)
    ),
    *(prose(n, 300, vocabulary=2) for n in range(30)),
    *("ha " * count for count in (12, 13, 14, 120_000)),
]
ROWS = [
    *enumerate(TEXTS, -5),
    (2**62, PASSAGE),
    (2**62, PASSAGE),
    (7000, prose(9, 40)),
    (7000, prose(9, 40)),
]


def windows(text, width=13):
    words = (text or "").encode().split()
    return [
        b" ".join(words[start : start + width]).decode()
        for start in range(len(words) - width + 1)
    ]


def first_doc_id_by_window(width=13):
    return {
        window: doc_id
        for doc_id, text in sort_rows(ROWS)[::-1]
        for window in windows(text, width)
    }


def test_job_matches_reference_sql(spark, small_data):
    expected = run_reference_sql(small_data, statements.REPEATED_PASSAGE_REMOVAL)
    assert sum(row["n_removed"] for row in expected) > 0
    assert_same_rows(jobs.repeated_passage_removal(spark, small_data), expected)


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(13, substrings.BUCKET_BYTES), (13, 2_000), (2, 50_000)]
)
def test_removal_matches_reference_across_bucket_sizes(spark, width, bucket_bytes):
    first_doc_ids = first_doc_id_by_window(width)
    expected = [(None, 60, 0, PASSAGE.encode().split())]
    for doc_id, text in ROWS:
        words = (text or "").encode().split()
        starts = [
            start
            for start, window in enumerate(windows(text, width))
            if first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), retained_words))
    docs_df = make_documents(spark, [*ROWS, (None, PASSAGE)], partitions=7)
    result_df = substrings.remove_repeated_passages(
        docs_df, window=width, bucket_bytes=bucket_bytes
    )
    actual = collect_sorted_values(result_df, "doc_id", "n_words", "n_removed", "text")
    assert [(*counts, text.encode().split()) for *counts, text in actual] == sort_rows(
        expected
    )


def test_repeated_window_counts_are_exact(spark):
    counts = Counter(window for _, text in ROWS for window in windows(text))
    first_doc_ids = first_doc_id_by_window()
    result_df = substrings.find_repeated_windows(
        make_documents(spark, ROWS, partitions=7), bucket_bytes=2_000
    )
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        (key, n, first_doc_ids[key]) for key, n in counts.items() if n > 1
    )


@pytest.mark.parametrize(
    ("tasks", "per_task"),
    [(8, 1), (51, 8), (200, 108), (5_000, 1), (2_794, 256), (280_000, 256)],
)
def test_shuffle_fan_out_is_bounded_across_corpus_sizes(tasks, per_task):
    spans = substrings._plan_shuffle_spans(tasks, per_task)
    assert all(
        span <= next_span * substrings.MAX_FAN_OUT
        for span, next_span in pairwise([tasks * per_task, *spans])
    )
    assert spans[-1] == 1 and len(spans) <= 3


@pytest.mark.parametrize(
    ("most_per_task", "bucket_bytes"), [(3, 100_000), (1, 300_000)]
)
def test_multi_stage_shuffle_preserves_counts(
    spark, monkeypatch, most_per_task, bucket_bytes
):
    monkeypatch.setattr(substrings, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(substrings, "MAX_BUCKETS_PER_TASK", most_per_task)
    counts = Counter(window for _, text in ROWS for window in windows(text))
    first_doc_ids = first_doc_id_by_window()
    result_df = substrings.find_repeated_windows(
        make_documents(spark, ROWS, partitions=7), bucket_bytes=bucket_bytes
    )
    assert "repack" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        (key, n, first_doc_ids[key]) for key, n in counts.items() if n > 1
    )


def test_detects_hot_minimizers_for_widely_shared_passage(spark):
    assert (
        len(substrings._find_hot_minimizers(make_documents(spark, ROWS[8:308]), 13, 0))
        > 0
    )
    assert (
        len(
            substrings._find_hot_minimizers(
                make_documents(spark, [(1, prose(1, 20_000))]), 13, 0
            )
        )
        == 0
    )


def test_removal_preserves_whitespace_and_reports_removed_spans(spark):
    docs_df = make_documents(
        spark, [(1, PASSAGE), (2, f"Title\n\n{PASSAGE} last\tline")]
    )
    result_df = substrings.remove_repeated_passages(docs_df).filter("doc_id = 2")
    assert collect_sorted_values(result_df, "text", "removed") == [
        ("Title\n\nlast\tline", [{"start": 1, "end": 61}])
    ]
