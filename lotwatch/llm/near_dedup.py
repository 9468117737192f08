"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching". Each round hashes every shingle into
one bin, and each bin keeps the minimum value from the earliest round that hit it. Rounds continue until all bins are
filled; after ``n_bins`` rounds, each further round targets a single bin, so none stays empty. Two sets match in a bin
with probability equal to their Jaccard similarity, and the number of matching bins obeys Chernoff bounds.

Documents with identical shingle sets are reduced to one representative. Representatives that share a band and match in
enough bins form candidate clusters, within which links are verified on the full shingle sets. With the default bands,
the false negative rate is three in a million at a similarity of exactly 0.8 and about one in a hundred million at 0.85.

Boilerplate shared by many dissimilar documents, such as a licence, puts them all into the same few buckets. These
skewed buckets are split by their members' rarest shingles, without losing any pair that meets the threshold.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text, apply_dedup_decisions, semi_join_ids
from lotwatch.llm.linking import MAX_TILE_LOAD, RegroupingPolicy, link_within_groups
from lotwatch.llm.words import LOWER_CASE, Words
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.storage import repartition_by_row_count, materialize_table

EMPTY_BIN = np.iinfo(np.uint64).max
DENSIFICATION_ROUND_BITS = 16
# Probability that two documents at the threshold match in too few bins to pass the signature prefilter.
PREFILTER_MISS_PROBABILITY = 1e-7
WORDS_PER_LOAD_UNIT = 256
# Outlier tile counts that trigger regrouping. Cluster outliers are nearly similar, so rare shingles split them less well.
BUCKET_OUTLIER_PARTS = 2
CLUSTER_OUTLIER_PARTS = 16
SKETCH_SCHEMA = "doc_id long, n_words long, n_shingles long, set_digest binary, signature binary, bands array<long>"


def compute_fast_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one row of bins per set, given the sets' concatenated hashes. Only empty sets have empty bins."""
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN)
    active_sets = np.flatnonzero(sizes)
    bin_offsets = n_bins * arrays.segment_ids(sizes)
    for round_id in range(2 * n_bins):
        if not len(active_sets):
            break
        hashes = arrays.rehash(elements, round_id)
        bins = (
            ((hashes & 0xFFFFFFFF) * np.uint64(n_bins) >> 32).view(np.int64)
            if round_id < n_bins
            else round_id - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            bin_offsets + bins,
            hashes >> DENSIFICATION_ROUND_BITS
            | np.uint64(round_id << 64 - DENSIFICATION_ROUND_BITS),
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.all():
            active_mask = np.repeat(has_empty_bins, sizes[active_sets])
            elements = elements[active_mask]
            bin_offsets = bin_offsets[active_mask]
            active_sets = active_sets[has_empty_bins]
    return sketches


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH banding parameters. A lower threshold needs fewer bins per band."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    bins_per_band: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.bins_per_band) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def n_bins(self) -> int:
        """The number of bins in a sketch."""
        return self.bands * self.bins_per_band

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for comparisons without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def min_agreement(self) -> int:
        """Return the minimum matching bins, from a Chernoff bound of ``PREFILTER_MISS_PROBABILITY`` at the threshold."""
        if self.threshold == 1:
            return self.n_bins
        for n_matches in range(math.floor(self.threshold * self.n_bins), 0, -1):
            match_rate = n_matches / self.n_bins
            divergence = match_rate * math.log(match_rate / self.threshold)
            divergence += (1 - match_rate) * math.log(
                (1 - match_rate) / (1 - self.threshold)
            )
            if math.exp(-self.n_bins * divergence) <= PREFILTER_MISS_PROBABILITY:
                return n_matches + 1
        return 0

    def _hashed_sets(self, words: Words) -> list[np.ndarray]:
        hashes = words.hashes()
        shingles = arrays.window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, count in zip(words.first.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                doc_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                shingle_sets.append(doc_shingles[arrays.run_start_mask(doc_shingles)])
            else:
                shingle_sets.append(
                    arrays.window_hashes(hashes[start : start + count], max(count, 1))
                )
        return shingle_sets

    def hash_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with each document's distinct shingle count and shingle hashes."""
        for rows in arrays.iter_row_slices(batches):
            shingle_sets = self._hashed_sets(Words(rows["text"], LOWER_CASE))
            sizes = np.array([len(doc_shingles) for doc_shingles in shingle_sets])
            shingles = pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(sizes),
                np.concatenate(shingle_sets).view(np.int64),
            )
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "n_shingles": sizes, "shingles": shingles}
            )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with each document's shingle set digest, ``signature`` (one byte per bin) and band hashes."""
        salts = arrays.rehash(np.arange(self.n_bins, dtype=np.uint64), 0)
        for rows in arrays.iter_row_slices(batches):
            words = Words(rows["text"], LOWER_CASE)
            shingle_sets = self._hashed_sets(words)
            sizes = np.array([len(doc_shingles) for doc_shingles in shingle_sets])
            bins = arrays.mix64(
                compute_fast_sketches(np.concatenate(shingle_sets), sizes, self.n_bins)
                + salts
            )
            bands = bins.reshape(-1, self.bins_per_band).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": words.counts,
                    "n_shingles": sizes,
                    "set_digest": [
                        hashlib.sha256(doc_shingles).digest()
                        for doc_shingles in shingle_sets
                    ],
                    "signature": [row.tobytes() for row in bins.astype(np.uint8)],
                    "bands": pa.ListArray.from_arrays(
                        self.bands * np.arange(len(rows) + 1), bands
                    ),
                }
            )

    def compare_signatures(self) -> Callable:
        """Return a comparator factory that prefilters candidate pairs by their number of matching bins."""
        min_matches = self.min_agreement()

        def build_comparator(signatures: Sequence[bytes]) -> Callable:
            bins = np.frombuffer(b"".join(signatures), np.uint8).reshape(
                len(signatures), -1
            )
            return (
                lambda index, candidates: (bins[candidates] == bins[index]).sum(
                    axis=1, dtype=np.uint16
                )
                >= min_matches
            )

        return build_comparator

    def compare_texts(self) -> Callable:
        """Return a comparator factory that verifies pairs by the exact Jaccard similarity of their unhashed shingles."""
        numerator, denominator = self.ratio

        def build_comparator(texts: Sequence[str]) -> Callable:
            sizes, bitsets = self._exact_sets(
                Words(pa.array(texts, pa.large_string()), LOWER_CASE)
            )

            def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
                overlap = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
                    axis=1, dtype=np.int64
                )
                return denominator * overlap >= numerator * (
                    sizes[index] + sizes[candidates] - overlap
                )

            return is_similar

        return build_comparator

    def _exact_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a bitset of the shingles it shares with other texts."""
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_ids = arrays.segment_ids(counts)
        shingles = words.phrases(
            arrays.concat_ranges(words.first, counts), widths[text_ids]
        ).dictionary_encode()
        postings = np.sort(
            shingles.indices.to_numpy().astype(np.int64) * len(counts) + text_ids
        )
        shingle_ids, text_ids = np.divmod(
            postings[arrays.run_start_mask(postings)], len(counts)
        )
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        bit_indices = np.cumsum(arrays.run_start_mask(shingle_ids[is_shared]))
        bitsets = np.zeros(
            (len(counts), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            bitsets.ravel(),
            text_ids[is_shared] * bitsets.shape[1] + bit_indices // 64,
            1 << (bit_indices % 64).astype(np.uint64),
        )
        return np.bincount(text_ids, minlength=len(counts)), bitsets


def _find_candidate_groups(members: DataFrame, wanted: Column) -> DataFrame:
    """Return members of multi-document groups that satisfy the aggregate ``wanted``, deduplicating identical groups."""
    size = F.count("*").alias("size")
    membership_hash = F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    groups = (
        members.groupBy("group")
        .agg(size, membership_hash, wanted.alias("wanted"))
        .filter("size > 1 AND wanted")
    )
    distinct_groups = groups.groupBy("size", "roster").agg(
        F.min("group").alias("group")
    )
    return null_safe_join(
        members.select("group", "doc_id"),
        distinct_groups.selectExpr("group", "size", "size AS load"),
        ["group"],
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket with more than one document."""
    return _find_candidate_groups(
        sketches.select(F.explode("bands").alias("group"), "doc_id"), F.lit(True)
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        semi_join_ids(texts, members).groupBy("doc_id").agg(F.min("text").alias("text"))
    )


def _by_rare_shingles(
    crowd: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split skewed groups by rare shingle, so each outlier shares a group with every member similar to it.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". Rank each
    set's shingles by descending frequency. The rank of the last shingle two sets share is at least their overlap. At
    a threshold t, that overlap is at least t times the size of either set, and 2t / (1 + t) times that of the smaller.
    """
    schema = "doc_id long, n_shingles long, shingles array<long>"
    shingle_sets = materialize_table(
        _get_member_texts(crowd, texts).mapInArrow(similarity.hash_shingles, schema)
    )
    postings = shingle_sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("group")
    )
    shared_shingles = null_safe_join(
        postings, postings.groupBy("group").count().filter("count > 1"), ["group"]
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "group")
    ranked_shingles = shared_shingles.withColumn(
        "number", F.row_number().over(frequency_window).cast("long")
    )

    (numerator, denominator), rank, size = (
        similarity.ratio,
        F.col("number"),
        F.col("n_shingles"),
    )
    in_index_prefix = ((numerator + denominator) * rank >= 2 * numerator * size).alias(
        "fits_smaller"
    )
    rare_shingles = ranked_shingles.filter(
        denominator * rank >= numerator * size
    ).select("group", "doc_id", in_index_prefix)
    return _find_candidate_groups(
        materialize_table(rare_shingles.join(crowd, "doc_id")),
        F.bool_or("stray") & F.bool_or("fits_smaller"),
    )


def _with_size_and_load(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each group's size and estimated load, based on word counts, to its members."""
    members = members.select("group", "doc_id")
    load = F.sum(1 + F.col("n_words") / WORDS_PER_LOAD_UNIT).cast("long")
    totals = (
        members.join(sketches, "doc_id")
        .groupBy("group")
        .agg(F.count("*").alias("size"), load.alias("load"))
    )
    return null_safe_join(members, totals, ["group"])


def _get_cluster_members(links: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the members of every candidate cluster, including its root (the document with the lowest id)."""
    roots = links.select(F.col("component").alias("doc_id"), "component").distinct()
    return _with_size_and_load(
        links.union(roots).withColumnRenamed("component", "group"), sketches
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    max_tile_load: int = MAX_TILE_LOAD
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Text is tokenised on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size is treated
    as a single shingle. Sets with identical 64-bit shingle hashes are assumed to be equal.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``kept`` (whether the row has that id). Null, empty and blank texts never match. A row without an id is kept, with
    a null ``component_id``. Duplicate rows get the same result.
    """
    texts = select_id_and_text(documents)
    sketches = materialize_table(texts.mapInArrow(similarity.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # Identical sets have identical sketches, so the representative can use any member's sketch.
    sketch_aggs = [F.first(name).alias(name) for name in ("signature", "bands")]
    min_id_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.min_by("n_words", "doc_id").alias("n_words"),
    ]
    representatives = materialize_table(
        valid_sketches.groupBy("set_digest").agg(*min_id_aggs, *sketch_aggs)
    )

    def split_buckets(crowd: DataFrame) -> DataFrame:
        return _by_rare_shingles(crowd, texts, similarity)

    def split_clusters(crowd: DataFrame) -> DataFrame:
        return _with_size_and_load(split_buckets(crowd), representatives)

    link = partial(link_within_groups, max_tile_load=max_tile_load)
    signatures = representatives.select("doc_id", F.col("signature").alias("payload"))
    buckets = materialize_table(
        repartition_by_row_count(
            _find_candidate_buckets(representatives),
            similarity.bands * representatives.count(),
        )
    )
    candidate_links = link(
        buckets,
        signatures,
        similarity.compare_signatures(),
        RegroupingPolicy(split_buckets, BUCKET_OUTLIER_PARTS),
    )

    clusters = materialize_table(
        repartition_by_row_count(
            _get_cluster_members(candidate_links, representatives),
            2 * candidate_links.count(),
        )
    )
    cluster_texts = materialize_table(
        _get_member_texts(clusters, texts).withColumnRenamed("text", "payload")
    )
    verified_links = link(
        clusters,
        cluster_texts,
        similarity.compare_texts(),
        RegroupingPolicy(split_clusters, CLUSTER_OUTLIER_PARTS),
    )

    labels = representatives.join(verified_links, "doc_id", "left").selectExpr(
        "set_digest", "coalesce(component, doc_id) AS least"
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("least", "doc_id"))
    return null_safe_join(sketches, labels, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates, preserving all columns."""
    return apply_dedup_decisions(documents, find_near_duplicates(documents, similarity))
