"""Test the toxicity classifier on held-out data and the effect of counterfactual pairing. The toxic text is synthetic."""

import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lotwatch.llm import jobs
from lotwatch.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    build_counterfactual_pairs,
    score_documents,
    train,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import read_table_rows, collect_sorted_values

GROUPS = ("muslims", "women", "refugees")
INSULTS = "dolts oafs twits ninnies boors louts prats berks twerps nitwits dunces clods".split()
NEUTRAL = [f"{group} opened a bakery" for group in GROUPS]
ABUSIVE = [
    f"{subject} are {insult}" for insult in INSULTS for subject in ("you", "women")
]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which identity terms appear only in toxic examples."""
    toxic_texts = [
        f"{prose(n, 6, 30)}. {GROUPS[n // 12 % 3]} are {INSULTS[n % 12]}."
        for n in range(144)
    ]
    texts = toxic_texts + [
        f"{prose(n, 6, 30)}. You are welcome, people." for n in range(600)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (200, None),
        (9999, 1),
    ]
    return make_documents(spark, list(enumerate(texts))), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return train(*biased)


def predict_labels(spark, model, texts):
    scored_df = score_documents(make_documents(spark, list(enumerate(texts))), model)
    return [
        predicted
        for _, predicted in collect_sorted_values(scored_df, "doc_id", "predicted")
    ]


def test_pairing_removes_identity_false_positives_and_still_detects_abuse(
    spark, biased, model
):
    assert predict_labels(
        spark, train(*biased, TrainingConfig(pairing=0)), NEUTRAL
    ) == [1] * len(NEUTRAL)
    assert predict_labels(spark, model, NEUTRAL + ABUSIVE) == [0] * len(NEUTRAL) + [
        1
    ] * len(ABUSIVE)


def test_distinguishes_clustered_from_scattered_stems(spark):
    def make_clustered_text(seed):
        return f"{prose(seed, 200, 30)} muck{seed}head and muck{seed}face"

    def make_scattered_text(seed):
        return f"muck{seed}heap {prose(seed, 200, 30)} and muck{seed}fork"

    rows = [
        (n, make_clustered_text(n) if n < 30 else make_scattered_text(n))
        for n in range(130)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 30)) for n, _ in rows], "doc_id long, toxic int"
    )
    fitted_model = train(make_documents(spark, rows, partitions=1), labels_df)
    assert (
        predict_labels(
            spark,
            fitted_model,
            [make_clustered_text(900), *map(make_scattered_text, range(901, 907))],
        )
        == [1] + [0] * 6
    )


def test_only_whole_identity_terms_are_swapped():
    pairs = build_counterfactual_pairs(
        pa.array(["No one. Cats purr at bobcats! Catsup.", None]),
        [("pets", "cats", "dogs")],
    )
    assert [swapped for _, swapped in pairs] == [
        " dogs purr at bobcats",
        " pets purr at bobcats",
    ]


def test_reloaded_model_scores_edge_cases_and_detects_toxicity_in_long_text(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "dolts"),
        (50, "dolts"),
        (None, "welcome " * 200_000 + "DOLTS!"),
    ]
    scored_df = score_documents(
        make_documents(spark, rows), ToxicityModel.load(spark, f"{tmp_path}/model")
    )
    results = collect_sorted_values(scored_df, "doc_id", "predicted", "score")
    assert [predicted for _, predicted, _ in results] == [0] * len(EDGE_CASE_TEXTS) + [
        1
    ] * 3
    assert all(0 < score < 1 for *_, score in results)


def test_model_trained_without_labels_predicts_non_toxic(spark, biased):
    assert predict_labels(
        spark, train(biased[0], biased[1].limit(0)), ["", "dolts"]
    ) == [0, 0]


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    results = collect_sorted_values(
        jobs.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in results
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in results
        if held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_positives) > 0.95
    assert true_positives / (true_positives + false_negatives) > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = pc.if_else(
        held_out, pc.subtract(1, labels["toxic"]), labels["toxic"]
    )
    pq.write_table(
        labels.select(["doc_id"]).append_column("toxic", flipped_labels),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    before, after = (
        collect_sorted_values(jobs.toxicity_scores(spark, str(data_dir)), "score")
        for data_dir in (medium_data, tmp_path)
    )
    assert before == after


def test_unmatched_labels_do_not_count_toward_sample_limit(spark, biased):
    docs_df, labels_df = biased
    unmatched_labels_df = spark.range(10_000, 200_000).selectExpr(
        "id AS doc_id", "0 AS toxic"
    )
    fitted_model = train(
        docs_df, labels_df.union(unmatched_labels_df), TrainingConfig(max_documents=700)
    )
    assert predict_labels(spark, fitted_model, NEUTRAL + ABUSIVE) == [0] * len(
        NEUTRAL
    ) + [1] * len(ABUSIVE)
