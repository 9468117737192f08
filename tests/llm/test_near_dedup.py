"""Test similarity sketch guarantees and check near-duplicate clusters against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotwatch.llm import arrays, jobs, near_dedup, statements
from lotwatch.llm.linking import MAX_TILE_LOAD, merge_trees
from lotwatch.llm.near_dedup import (
    EMPTY_BIN,
    SimilarityConfig,
    compute_fast_sketches,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    run_reference_sql,
    words,
)
from tests.support import assert_same_rows, collect_sorted_values


def apply_random_edits(original: list[str], seed: int, n_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(original)), n_edits))
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(original)
    )


def reference_near_dedup(rows, width):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_label, max_label = sorted([component[left], component[right]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    n_pairs, n_shared = 200, size * 4 // 5
    sets = arrays.rehash(np.arange(n_pairs * size, dtype=np.uint64), 1).reshape(
        n_pairs, size
    )
    full_sketches = compute_fast_sketches(sets.ravel(), np.full(n_pairs, size), 252)
    subset_sketches = compute_fast_sketches(
        sets[:, :n_shared].ravel(), np.full(n_pairs, n_shared), 252
    )
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all()
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() < 1.15 * (0.8 * 0.2 / 252) ** 0.5
    assert agreement.min() * 252 >= SimilarityConfig().min_agreement()


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = arrays.rehash(np.arange(1001, dtype=np.uint64), 1)
    batch_sketches = compute_fast_sketches(elements, np.array([1, 0, 1000]), 64)
    assert (
        batch_sketches[2] == compute_fast_sketches(elements[1:], np.array([1000]), 64)
    ).all()
    assert (batch_sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 64, 0]


def test_merge_trees_compresses_paths_and_drops_self_loops():
    chain = random.Random(0).sample(range(-5, 5_000), 5_005)
    edges = pa.record_batch(
        {"doc_id": [*chain[1:], 9_000], "root": [*chain[:-1], 9_000]}
    )
    (merged,) = merge_trees([edges[:0], edges, edges])
    assert merged.to_pydict() == {
        "doc_id": list(range(-4, 5_000)),
        "root": [-5] * 5_004,
    }
    assert [len(batch) for batch in merge_trees([edges[:0]])] == [0]


def test_job_matches_reference_sql(spark, small_data):
    assert_same_rows(
        jobs.near_duplicates(spark, small_data),
        run_reference_sql(small_data, statements.NEAR_DUPLICATES),
    )


@pytest.mark.parametrize(
    ("width", "max_tile_load"), [(2, MAX_TILE_LOAD), (2, 12), (5, 12)]
)
def test_clusters_match_all_pairs_reference(spark, width, max_tile_load):
    base_words = words(1, 100)
    sliding_words = words(2, 400)
    long_doc_words = words(3, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ж",
        "ж",
        "a b",
        "a b a b",
        apply_random_edits(long_doc_words, 1, 50),
        apply_random_edits(long_doc_words, 2, 50),
    ]
    texts += [apply_random_edits(base_words, seed, seed % 9) for seed in range(150)]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    threshold_cases = {10: (100, 80), 11: (100, 79), 12: (5, 4)}
    texts += [
        prose(seed, width - 1 + size)
        for seed, sizes in threshold_cases.items()
        for size in sizes
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -3), (0, texts[3])]
    docs_df = make_documents(spark, [*rows, (None, " ".join(base_words))])
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(width), max_tile_load=max_tile_load
    )
    assert collect_sorted_values(result_df, *result_df.columns) == sort_rows(
        [*reference_near_dedup(rows, width), (None, 101 - width, None, True)]
    )


@pytest.mark.parametrize("common_words", [65, 79], ids=["in buckets", "in a family"])
def test_dissimilar_documents_with_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch, common_words
):
    regrouped_dfs = []
    original_by_rare_shingles = near_dedup._by_rare_shingles

    def spy_by_rare_shingles(*args):
        regrouped_dfs.append(original_by_rare_shingles(*args))
        return regrouped_dfs[-1]

    monkeypatch.setattr(near_dedup, "_by_rare_shingles", spy_by_rare_shingles)
    # The first 200 documents have 90 shingles each. Of the four variants, two have a Jaccard similarity
    # of exactly 0.8 with their original, and two fall just below that threshold.
    texts = [
        words(1, common_words) + words(seed, 91 - common_words)
        for seed in range(100, 300)
    ]
    texts += [
        texts[0][:81] + words(2, 10),
        texts[1][:80] + words(3, 11),
        texts[2][18:],
        texts[3][19:],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(2), max_tile_load=4
    )
    expected = reference_near_dedup(rows, 2)
    assert collect_sorted_values(result_df, *result_df.columns) == expected
    assert [doc_id for doc_id, *_, is_canonical in expected if not is_canonical] == [
        200,
        202,
    ]
    assert regrouped_dfs
    assert all(groups_df.count() < 20 for groups_df in regrouped_dfs)


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
