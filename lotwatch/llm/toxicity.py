"""A toxicity classifier that mitigates bias against mentions of identity groups.

The model is a logistic regression on binary features: which words and word stems a text contains, and which of them
repeat within a few sentences. A long non-toxic text contains most stems somewhere, whereas abusive text clusters them.

Abusive texts often name the groups they attack, so a naive model learns that identity terms are toxic. Here every
labelled sentence with an identity term is paired with copies in which the term is swapped, and training penalises each
pair's score difference. This is the counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text
Classification through Robustness".

Weights are non-negative, so abuse can't be hidden by padding it with harmless text.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text, text_or_empty
from lotwatch.llm.words import Words
from lotwatch.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from lotwatch.sources.storage import materialize_table

# Groups of terms that are interchangeable in a sentence. The first term of each group is the neutral one.
IDENTITY_TERMS = (
    "people women men muslims christians jews hindus buddhists sikhs atheists gays lesbians immigrants refugees"
    " africans americans arabs asians europeans latinos mexicans russians".split(),
    "person woman man girl boy jew immigrant refugee atheist".split(),
    "local female male gay lesbian bisexual straight queer transgender trans muslim christian jewish hindu buddhist"
    " sikh catholic black white african american arab asian chinese european hispanic indian latino mexican russian"
    " blind deaf disabled elderly".split(),
)
STEM_BYTES = (4, 5, 6)
CONTEXT_WINDOW_WORDS = 32
# A feature is the hash of a word or stem. This bit flags a term that repeats within the context window.
REPEATED = 1
THRESHOLD = 0.5
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
BATCH_BYTES = 1024 * 1024
ENTRIES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``max_documents`` labelled documents are sampled by a hash of their IDs, with all their sentences.
    A feature must be ``min_lift`` times as common in toxic texts as in others, with a likelihood-ratio statistic of at
    least ``min_evidence``. ``pairing`` weights a pair's squared logit difference relative to the log loss of one
    document; 0 disables counterfactual logit pairing.
    """

    max_documents: int = 100_000
    min_lift: float = 2.0
    min_evidence: float = 12.0
    pairing: float = 1.0
    sparsity: float = 0.3
    ridge: float = 0.01
    steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word and its stems (fixed-length byte prefixes), returning word indices and hashes."""
    lengths = words.lengths()
    prefixes = arrays.sliding_uint64(words.data)[words.starts[:-1]]
    word_indices = [np.arange(len(lengths))]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        word_indices.append(np.flatnonzero(lengths >= size))
        hashes.append(
            arrays.rehash(
                prefixes[word_indices[-1]] & arrays.LOW_BYTE_MASKS[size], size
            )
        )
    return (
        np.concatenate(word_indices),
        np.concatenate(hashes).view(np.int64) & ~REPEATED,
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature occurrence, skipping terms outside ``vocabulary`` if given."""
    words = Words.plain(texts)
    word_idx, terms = _hash_terms(words)
    unique_terms = pc.unique(terms if vocabulary is None else vocabulary & ~REPEATED)
    term_idx = pc.index_in(terms, unique_terms).fill_null(-1).to_numpy()
    occurrences = np.sort(
        term_idx[term_idx >= 0].astype(np.int64) << 32 | word_idx[term_idx >= 0]
    )
    text_idx = arrays.segment_ids(words.counts)[occurrences & 0xFFFFFFFF]
    terms = unique_terms.to_numpy()[occurrences >> 32]
    repeats = np.flatnonzero(
        (np.diff(occurrences) <= CONTEXT_WINDOW_WORDS) & (np.diff(text_idx) == 0)
    )
    return np.append(text_idx, text_idx[repeats]), np.append(
        terms, terms[repeats] | REPEATED
    )


def _distinct_pairs(
    text_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | feature_idx)
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)


def _vectorize(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the vocabulary indices of the features present in each text."""
    text_idx, hashes = _extract_features(texts, vocabulary)
    feature_idx = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    text_idx, feature_idx = _distinct_pairs(
        text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
    )
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        feature_idx.astype(np.int32),
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix, built from each row's column indices and processed in blocks."""

    def __init__(self, chunks: Iterable[pa.ListArray]):
        self.blocks = []
        for chunk in chunks:
            lengths = chunk.value_lengths().to_numpy()
            for start, end in arrays.cuts(lengths, ENTRIES_PER_BLOCK):
                self.blocks.append(
                    (lengths[start:end], chunk[start:end].flatten().to_numpy())
                )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(arrays.segment_ids(lengths), weights[columns], len(lengths))
            for lengths, columns in self.blocks
        ]
        return np.concatenate([np.empty(0), *sums])

    def transposed_times(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        sums = np.zeros(n_columns)
        for lengths, columns in self.blocks:
            sums += np.bincount(
                columns, np.repeat(values[: len(lengths)], lengths), n_columns
            )
            values = values[len(lengths) :]
        return sums


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: feature hashes, their weights and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            sums = [
                _SparseBinaryMatrix([_vectorize(chunk, self.vocabulary)]).times(
                    self.weights
                )
                for chunk in arrays.iter_text_slices(texts)
            ]
            return pa.array(_sigmoid(self.bias + np.concatenate(sums)))

        return score(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        row = (self.vocabulary.tolist(), self.weights.tolist(), self.bias)
        spark.createDataFrame(
            [row], "vocabulary array<long>, weights array<double>, bias double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.vocabulary, np.int64),
            np.array(row.weights, np.float64),
            row.bias,
        )


def _select_features(
    examples: DataFrame, n_toxic: int, n_total: int, config: TrainingConfig
) -> np.ndarray:
    """Select the features significantly associated with the toxic class, using the G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches, BATCH_BYTES):
            text_idx, hashes = _extract_features(batch["text"])
            encoded = pa.array(hashes).dictionary_encode()
            text_idx, feature_idx = _distinct_pairs(
                text_idx, encoded.indices.to_numpy()
            )
            toxic_counts = np.bincount(
                feature_idx, batch["toxic"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "toxic": toxic_counts,
                    "texts": np.bincount(feature_idx),
                }
            )

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    counts = examples.mapInArrow(count_features, "feature long, toxic long, texts long")
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    alt_log_likelihood = log_likelihood(toxic_count, text_count) + log_likelihood(
        n_toxic - toxic_count, n_total - text_count
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    exceeds_min_lift = (
        toxic_count * (n_total - n_toxic)
        > config.min_lift * (text_count - toxic_count) * n_toxic
    )
    selected = totals.filter(exceeds_min_lift & (g_statistic >= config.min_evidence))
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def build_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Pair each sentence that has an identity term with two copies: one with other identities, one with neutral terms."""
    term_to_group = {term: group for group in identity_terms for term in group[1:]}
    alternatives = "|".join(map(re.escape, term_to_group))
    term_pattern = re.compile(rf"\b(?:{alternatives})\b", re.IGNORECASE)

    def swap_terms(sentence: str, neutral: bool) -> str:
        def choose_replacement(match: re.Match) -> str:
            neutral_term, *terms = term_to_group.get(match[0].lower(), [match[0]])
            choices = [
                term for term in terms if term != match[0].lower() and not neutral
            ] or [neutral_term]
            return choices[sentence_hash % len(choices)]

        sentence_hash = zlib.crc32(sentence.encode())
        return term_pattern.sub(choose_replacement, sentence)

    candidate_texts = texts.filter(
        pc.match_substring_regex(texts, alternatives, ignore_case=True)
    )
    sentences = filter(
        term_pattern.search,
        SENTENCE_PATTERN.findall("\n".join(candidate_texts.to_pylist())),
    )
    return [
        (sentence, swap_terms(sentence, neutral))
        for sentence in sentences
        for neutral in (False, True)
    ]


def _build_pairing_penalty(
    examples: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Sum the squared logit differences of all counterfactual pairs into a quadratic form in the weights.

    A swap changes only identity-term features, so these bound the matrix size regardless of the number of pairs.
    """

    def vectorize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches):
            if pairs := build_counterfactual_pairs(
                batch["text"], config.identity_terms
            ):
                vectors = [
                    _vectorize(pa.array(sentences), vocabulary)
                    for sentences in zip(*pairs)
                ]
                yield pa.record_batch(vectors, ["before", "after"])

    def build_diff_sql(left: str, right: str, sign: int) -> str:
        return f"transform(array_except({left}, {right}), place -> named_struct('place', place, 'sign', {sign}))"

    pairs = examples.select("text").mapInArrow(
        vectorize_pairs, "before array<int>, after array<int>"
    )
    by_diff = pairs.groupBy(
        F.expr(
            f"concat({build_diff_sql('before', 'after', 1)}, {build_diff_sql('after', 'before', -1)}) AS swap"
        )
    )
    entries = (
        by_diff.count()
        .withColumn("one", F.explode("swap"))
        .withColumn("other", F.explode("swap"))
    )
    by_cell = entries.groupBy(
        F.col("one.place").alias("row"), F.col("other.place").alias("column")
    )
    return by_cell.agg(F.expr("sum(count * one.sign * other.sign) AS value"))


def _fit(
    examples: pa.Table, penalty: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and elastic net penalties with Adam, keeping the weights non-negative."""
    feature_matrix = _SparseBinaryMatrix(examples["features"].chunks)
    rows, columns, values = (
        penalty[name].to_numpy() for name in ("row", "column", "value")
    )
    n_toxic = examples["toxic"].to_numpy()
    n_texts = examples["texts"].to_numpy()
    parameters, first_moment, second_moment = np.zeros((3, n_features + 1))
    weights = parameters[:-1]
    parameters[-1] = np.log((n_toxic.sum() + 1) / (n_texts.sum() - n_toxic.sum() + 2))
    for step in range(1, config.steps + 1):
        error = (
            n_texts * _sigmoid(parameters[-1] + feature_matrix.times(weights)) - n_toxic
        )
        weight_gradient = (
            feature_matrix.transposed_times(error, n_features)
            + config.sparsity
            + config.ridge * weights
        )
        weight_gradient += (
            2
            * config.pairing
            * np.bincount(rows, values * weights[columns], n_features)
        )
        gradient = np.append(weight_gradient, error.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (config.steps + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values, nulls and labels without a matching document are ignored; conflicting labels resolve to toxic.
    Duplicate documents each count. Unless both classes are present, every text gets the same score, and with no
    examples at all that score is below the threshold.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("toxic").try_cast("long").alias("toxic"),
    )
    valid_labels = (
        valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(
        select_id_and_text(documents), "doc_id", "left_semi"
    )
    sampled_labels = materialize_table(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_documents)
    )
    sampled_labels = broadcast_if_small(
        sampled_labels, config.max_documents * ROW_OVERHEAD_BYTES
    )
    examples = select_id_and_text(documents).join(sampled_labels, "doc_id")
    n_toxic, n_total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    vocabulary = _select_features(examples, n_toxic, n_total, config)

    @F.arrow_udf("array<int>")
    def vectorize_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_vectorize(chunk, vocabulary) for chunk in arrays.iter_text_slices(texts)]
        )

    vectors = examples.select(vectorize_texts("text").alias("features"), "toxic")
    vectors = vectors.groupBy("features").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    # Sort so that the sums, and therefore the model, are deterministic regardless of input partitioning.
    sorted_vectors = (
        vectors.withColumn("order", F.xxhash64("features")).toArrow().sort_by("order")
    )
    penalty = (
        _build_pairing_penalty(examples, vocabulary, config).toArrow().sort_by("column")
    )
    weights, bias = _fit(sorted_vectors, penalty, len(vocabulary), config)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) per row. Null and empty texts get the minimum score."""
    scored = select_id_and_text(documents).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(model.score(text_or_empty()) < THRESHOLD)
