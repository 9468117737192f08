"""Test the perfect hash, the persisted digest index and exact deduplication."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import exact_dedup, jobs, statements
from lotwatch.llm.exact_dedup import (
    DigestIndex,
    deduplicate_incremental,
    find_exact_duplicates,
)
from lotwatch.llm.perfect_hash import PerfectHash
from tests.llm.support import make_documents, prose, run_reference_sql
from tests.support import assert_same_rows, collect_sorted_values

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
HISTORY = [(1, "a b"), (2, "ab"), (3, "c"), (4, "only here")]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 64


def test_hash_distinguishes_similar_keys_and_rejects_duplicates():
    keys = np.eye(4, dtype=np.uint64)
    assert sorted(PerfectHash.over(keys).slots(keys)) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.over(keys[[0, 0, 1]])


def test_job_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        jobs.exact_duplicates(spark, medium_data),
        run_reference_sql(medium_data, statements.EXACT_DUPLICATES),
    )


@pytest.mark.parametrize("history", ["false", "true", "doc_id % 2 = 1"])
def test_edge_case_decisions_are_independent_of_history_split(spark, history):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "é b"),
        (5, "é\tb"),
        (6, "éb"),
        (7, "é b"),
        (8, long_text),
    ]
    rows += [
        (9, f"{long_text} "),
        (10, f"{long_text}."),
        (11, "twice"),
        (11, "twice"),
        (None, "éb"),
    ]
    decisions = find_exact_duplicates(
        make_documents(spark, rows), is_history=F.expr(history)
    )
    assert collect_sorted_values(decisions, *DECISION_COLUMNS) == [
        *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
        *[(4, 4, 3, True), (5, 4, 3, False), (6, 4, 3, False), (7, 7, 1, True)],
        *[(8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)],
        *[(11, 11, 2, True), (11, 11, 2, True), (None, None, 1, True)],
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("digests") / "index")
    DigestIndex.build(make_documents(spark, HISTORY[:1])).extended(
        make_documents(spark, HISTORY[1:])
    ).save(path)
    return DigestIndex.load(spark, path)


def test_deduplicates_sharded_batch_against_persisted_index(spark, index, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 1)
    new_rows = [
        (10, "ab"),
        (11, " c "),
        (12, "new"),
        (13, "new"),
        *((n, str(n)) for n in range(20, 40)),
    ]
    decisions = deduplicate_incremental(
        make_documents(spark, new_rows), make_documents(spark, HISTORY), index
    )
    assert collect_sorted_values(decisions, *DECISION_COLUMNS) == [
        *[(10, 1, 3, False), (11, 11, 2, True), (12, 12, 2, True), (13, 12, 2, False)],
        *((n, n, 1, True) for n in range(20, 40)),
    ]


def test_raises_when_canonical_document_text_has_changed(spark, index):
    with pytest.raises(
        ValueError, match="document 1 should have the text of document 10"
    ):
        deduplicate_incremental(
            make_documents(spark, [(10, "ab")]),
            make_documents(spark, [(1, "edited")]),
            index,
        )


def test_decisions_match_brute_force_pairwise_comparison(spark):
    rows = [
        (n, "".join(random.Random(n).choices("aé \n", k=n % 7))) for n in range(300)
    ]
    expected = []
    for doc_id, text in rows:
        matches = [
            (-len(other_text), other_id)
            for other_id, other_text in rows
            if "".join(other_text.split()) == "".join(text.split())
        ]
        expected.append(
            (doc_id, min(matches)[1], len(matches), min(matches)[1] == doc_id)
        )
    assert (
        collect_sorted_values(
            find_exact_duplicates(make_documents(spark, rows)), *DECISION_COLUMNS
        )
        == expected
    )


def test_history_resolves_canonical_ids_only_from_index(spark, monkeypatch):
    build_index = DigestIndex.of_groups
    monkeypatch.setattr(
        DigestIndex,
        "of_groups",
        lambda groups: build_index(groups.filter("keep_id != 1")),
    )
    decisions = find_exact_duplicates(
        make_documents(spark, HISTORY), is_history=F.lit(True)
    )
    assert collect_sorted_values(decisions, "doc_id", "keep_id") == [
        (1, None),
        (2, None),
        (3, 3),
        (4, 4),
    ]
