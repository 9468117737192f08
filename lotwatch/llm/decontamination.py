"""Benchmark contamination detection using SimHash over sliding windows scaled to item length.

Items are bucketed by length, and each bucket's window is proportional to its shortest item. Every window of an item
is fingerprinted and indexed. Documents are fingerprinted at a stride short enough that half of a long item, or all of
a short one, covers a full window. A verbatim copy is therefore always a candidate, as is a long copy split in two.
Other passages are candidates whenever a window falls within the Hamming radius. A candidate is a match only if the
exact weighted-shingle similarity of the surrounding passage reaches the threshold.

The corpus is scanned once and never shuffled. If the benchmark index is measured to be small, it is broadcast.
Otherwise it is partitioned into blocks: documents that can't reach the threshold for any item are filtered out, and a
single cogroup compares each remaining document with only the blocks whose items it may contain.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotwatch.llm import arrays, bloom
from lotwatch.llm.corpus import select_id_and_text, text_or_empty, anti_join_ids
from lotwatch.llm.simhash import HammingIndex, compute_simhashes
from lotwatch.llm.words import Words
from lotwatch.operators.joins import null_safe_join, get_shuffle_partitions
from lotwatch.sources.storage import materialize_table

# A word's weight is its byte length, capped at this limit, so that short, common words contribute little.
MAX_WORD_WEIGHT = 8
WINDOW_SHARE = 0.75
CLASS_RATIO = 1.5
BLOCK_BYTES = 48 * 1024 * 1024
# Each block's candidate documents are salted into buckets with roughly this much text.
SALT_BUCKET_BYTES = 32 * 1024 * 1024
MATCH_TYPE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("first_word", pa.int64()),
        ("similarity", pa.float64()),
    ]
)
MATCH_DDL = "doc_id long, item_id long, first_word long, similarity double"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a passage matches an item if it contains at least ``threshold`` of the item's shingle weight.

    A passage spans the item's length plus ``margin`` words on each side to allow for insertions. A shingle's weight
    is the sum of its word weights, and repeats count as often as they occur in both texts. An item shorter than
    ``shingle_words`` is treated as a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 8
    margin: int = 16

    def window(self, item_words: int) -> tuple[int, int]:
        """Return the window width and stride for an item with ``item_words`` words."""
        if item_words < self.shingle_words:
            return item_words, 1
        bucket_min = self.shingle_words
        while math.ceil(bucket_min * CLASS_RATIO) <= item_words:
            bucket_min = math.ceil(bucket_min * CLASS_RATIO)
        contiguous_words = max(
            math.ceil(bucket_min / 2), min(bucket_min, 2 * self.shingle_words)
        )
        width = math.ceil(contiguous_words * WINDOW_SHARE)
        return width, contiguous_words - width + 1

    def weighted_shingles(
        self, words: list[bytes], item_words: int | None = None
    ) -> Counter:
        """Return the total weight per distinct shingle of an item, or of a passage being compared with one."""
        weights = [min(len(word), MAX_WORD_WEIGHT) for word in words]
        shingles = Counter()
        width = min(self.shingle_words, item_words or len(words))
        for start in range(len(words) - width + 1):
            shingles[tuple(words[start : start + width])] += sum(
                weights[start : start + width]
            )
        return shingles

    def locate(self, item: bytes, passage: bytes) -> tuple[float, int]:
        """Return the similarity and the word offset of the first shared shingle in the passage."""
        padded = b" %b " % passage
        if (offset := padded.find(b" %b " % item)) >= 0:
            return 1.0, padded.count(b" ", 0, offset)
        item_shingles = self.weighted_shingles(item.split())
        shared = (
            self.weighted_shingles(passage.split(), item.count(b" ") + 1)
            & item_shingles
        )
        offset = padded.find(b" %b " % b" ".join(next(iter(shared)))) if shared else 0
        return shared.total() / item_shingles.total(), padded.count(b" ", 0, offset)

    def similarity(self, item: bytes, passage: bytes) -> float:
        """Return the fraction of the item's weight found in the passage. Both inputs are space-separated words."""
        return self.locate(item, passage)[0]

    def telltales(self, item: bytes) -> list[bytes]:
        """Return the item's signature shingles for prefix filtering.

        These are the fewest highest-weight shingles such that a passage with none of them stays below the threshold.
        """
        shingles = self.weighted_shingles(item.split())
        signatures = []
        remaining = total = shingles.total()
        for shingle, weight in shingles.most_common():
            if remaining / total < self.threshold:
                break
            signatures.append(b" ".join(shingle))
            remaining -= weight
        return signatures


def _compute_fingerprints(
    words: Words, window_starts: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return compute_simhashes(
        words.hashes(), np.minimum(words.lengths(), MAX_WORD_WEIGHT), window_starts
    )


def _fingerprint_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct item with its normalized ``words`` and window fingerprints, skipping items without words."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches):
            words = Words.plain(batch["text"])
            item_idx = np.flatnonzero(words.counts)
            window_specs = [
                config.window(count) for count in words.counts[item_idx].tolist()
            ]
            for width, stride in set(window_specs):
                row_idx = item_idx[[spec == (width, stride) for spec in window_specs]]
                n_windows = words.counts[row_idx] - width + 1
                fingerprints = _compute_fingerprints(
                    words,
                    {width: arrays.concat_ranges(words.first[row_idx], n_windows)},
                )[width]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(row_idx),
                        "words": words.phrases(
                            words.first[row_idx], words.counts[row_idx]
                        ).cast(pa.binary()),
                        "width": np.full(len(row_idx), width),
                        "stride": np.full(len(row_idx), stride),
                        "prints": pa.ListArray.from_arrays(
                            arrays.lengths_to_offsets(n_windows),
                            fingerprints.view(np.int64),
                        ),
                    }
                )

    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    return items.mapInArrow(
        fingerprint_batches,
        "item_id long, words binary, width long, stride long, prints array<long>",
    )


def _materialize_with_sizes(items: DataFrame, radius: int) -> DataFrame:
    """Materialize the items with their index ``size`` in bytes and a partitioning hash, ``lot``."""
    size = F.octet_length("words") + 4 * HammingIndex.entries_per_print(
        radius
    ) * F.size("prints").cast("long")
    return materialize_table(
        items.withColumns({"size": size, "lot": F.xxhash64("words", "item_id")})
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per distinct document and ``block`` that share a signature shingle.

    A document cannot match items in any other block.
    """
    shingle_words = F.least(
        F.size("prints") + F.col("width") - 1, F.lit(config.shingle_words)
    )
    widths = [width for (width,) in items.select(shingle_words).distinct().collect()]

    def iter_shingle_hashes(
        words: Words,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        hashes = words.hashes()
        for width in widths:
            text_idx, starts = words.windows(width)
            yield width, text_idx, arrays.window_hashes(hashes, width)[starts]

    def hash_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches):
            signatures = pa.array(
                map(config.telltales, batch["text"].to_pylist()),
                pa.list_(pa.large_binary()),
            )
            words = Words(signatures.flatten())
            block_ids = batch["block"].take(signatures.value_parent_indices())
            for width, text_idx, hashes in iter_shingle_hashes(words):
                is_complete = words.counts[text_idx] == width
                yield pa.record_batch(
                    {
                        "key": hashes[is_complete].view(np.int64),
                        "block": block_ids.take(text_idx[is_complete]),
                    }
                )

    signature_hashes = items.selectExpr("words AS text", "block").mapInArrow(
        hash_signatures, "key long, block long"
    )
    keys = materialize_table(signature_hashes.distinct())
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bloom.build(keys))

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_row_slices(batches):
            _, *shingles = zip(*iter_shingle_hashes(Words.plain(batch["text"])))
            text_idx, hashes = map(np.concatenate, shingles)
            is_hit = bloom.might_contain(bloom_filter.value, hashes)
            text_idx, hit_keys = np.unique(
                np.stack([text_idx[is_hit], hashes[is_hit].view(np.int64)], axis=1),
                axis=0,
            ).T
            candidate_idx, n_keys = np.unique(text_idx, return_counts=True)
            yield batch.take(candidate_idx).append_column(
                "keys",
                pa.ListArray.from_arrays(arrays.lengths_to_offsets(n_keys), hit_keys),
            )

    candidates = materialize_table(
        texts.mapInArrow(
            apply_bloom_filter, "doc_id long, text string, keys array<long>"
        )
    )
    bloom_filter.destroy()
    doc_blocks = (
        null_safe_join(
            candidates.select("doc_id", F.explode("keys").alias("key")), keys, ["key"]
        )
        .drop("key")
        .distinct()
    )
    return candidates.drop("keys").distinct().join(doc_blocks, "doc_id")


class _ItemBlock(NamedTuple):
    """A block of benchmark items with its search index."""

    index: HammingIndex
    columns: dict[str, list]
    n_windows: np.ndarray


def _build_item_block(items: pa.Table, config: OverlapConfig) -> _ItemBlock:
    fingerprints = items["prints"].combine_chunks()
    index = HammingIndex.over(
        fingerprints.flatten().to_numpy().view(np.uint64), config.radius
    )
    columns = items.select(["item_id", "words", "width", "stride"]).to_pydict()
    return _ItemBlock(index, columns, fingerprints.value_lengths().to_numpy())


def _find_best_matches(
    batches: Iterable[pa.RecordBatch], block: _ItemBlock, config: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the best passage for each matching pair of a document and an item in the block."""
    index, items, n_windows = block
    strides = dict(sorted(zip(items["width"], items["stride"]), reverse=True))
    window_items = arrays.segment_ids(n_windows)
    window_offsets = arrays.concat_ranges(0, n_windows)
    widths = np.array(items["width"])
    for batch in arrays.iter_row_slices(batches):
        words = Words.plain(batch["text"])
        windows = {
            width: words.windows(width, stride) for width, stride in strides.items()
        }
        candidates = []
        for width, probes in _compute_fingerprints(
            words, {width: starts for width, (_, starts) in windows.items()}
        ).items():
            probe_idx, window_idx = index.within_radius(probes)
            text_idx, starts = (values[probe_idx] for values in windows[width])
            hits = np.stack(
                [
                    text_idx,
                    window_items[window_idx],
                    starts - window_offsets[window_idx],
                ],
                axis=1,
            )
            candidates.append(hits[widths[window_items[window_idx]] == width])

        text_idx, item_idx, starts = np.unique(np.concatenate(candidates), axis=0).T
        aligned_starts = starts - words.first[text_idx]
        passage_starts = np.maximum(aligned_starts - config.margin, 0)
        passage_ends = np.minimum(
            aligned_starts + (n_windows + widths - 1)[item_idx] + config.margin,
            words.counts[text_idx],
        )
        passages = words.phrases(
            words.first[text_idx] + passage_starts, passage_ends - passage_starts
        ).to_pylist()
        best_matches = {}
        for row, item, start, passage in zip(
            text_idx.tolist(), item_idx.tolist(), passage_starts.tolist(), passages
        ):
            similarity, offset = config.locate(items["words"][item], passage)
            if (
                similarity >= config.threshold
                and similarity > best_matches.get((row, item), [0])[-1]
            ):
                best_matches[row, item] = (
                    batch["doc_id"][row].as_py(),
                    items["item_id"][item],
                    start + offset,
                    similarity,
                )
        if best_matches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(best_matches.values(), MATCH_TYPE)
            )


def _search_by_broadcast(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    index, *item_metadata = _build_item_block(items.toArrow(), config)
    # Broadcast plain values only: a broadcast doesn't ship class definitions to executors that lack this package.
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (tuple(index), *item_metadata)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_best_matches(
            batches,
            _ItemBlock(HammingIndex(*broadcast.value[0]), *broadcast.value[1:]),
            config,
        )

    matches = materialize_table(texts.mapInArrow(search_partition, MATCH_DDL))
    broadcast.destroy()
    return matches


def _search_by_block(
    texts: DataFrame, items: DataFrame, config: OverlapConfig, n_blocks: int
) -> DataFrame:
    """Search each block, salting those with many candidates and replicating their items to every salt bucket."""
    items = items.withColumn("block", F.pmod("lot", F.lit(n_blocks)))
    candidates = materialize_table(_find_candidates(texts, items, config))
    n_salts = F.ceil(F.sum(F.octet_length("text")) / SALT_BUCKET_BYTES)
    salt_counts = materialize_table(
        candidates.groupBy("block").agg(n_salts.alias("lanes"))
    )

    def group_by_salted_key(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = (
            null_safe_join(df, salt_counts, ["block"])
            .withColumn("lane", F.expr(salt_expr))
            .drop("lanes")
        )
        return salted_df.repartition(
            get_shuffle_partitions(df), "block", "lane"
        ).groupBy("block", "lane")

    def search_bucket(bucket: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_best_matches(
                bucket.to_batches(), _build_item_block(block, config), config
            ),
            pa.schema(MATCH_TYPE),
        )

    replicated_items = group_by_salted_key(items, "explode(sequence(0, lanes - 1))")
    cogrouped = group_by_salted_key(
        candidates, "pmod(xxhash64(doc_id), lanes)"
    ).cogroup(replicated_items)
    return materialize_table(cogrouped.applyInArrow(search_bucket, MATCH_DDL))


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, ``first_word`` and ``similarity``.

    Words are lowercased runs of letters and digits, indexed from 0. If several passages match, the most similar is
    reported, with ties going to the earliest; ``first_word`` is the start of its first shared shingle. Items without
    words never match, and items shorter than a shingle must match in full. Duplicate rows in either input count once.
    Documents with a null id are skipped; items with a null id are reported with a null ``item_id``.
    """
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    items = _materialize_with_sizes(
        _fingerprint_item_windows(benchmark, config), config.radius
    )
    if not (index_bytes := items.agg(F.sum("size")).first()[0]):
        return texts.sparkSession.createDataFrame([], MATCH_DDL)
    if index_bytes <= block_bytes:
        return _search_by_broadcast(texts, items, config).distinct()
    # Hash partitioning gives uneven block sizes, so target half the limit on average.
    return _search_by_block(
        texts, items, config, math.ceil(2 * index_bytes / block_bytes)
    ).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the best ``similarity`` (or 0) for every row."""
    matches = find_benchmark_passages(documents, benchmark, config)
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = null_safe_join(
        select_id_and_text(documents), match_stats, ["doc_id"], "left"
    ).fillna(0, ["n_items", "similarity"])
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that contain a benchmark item, preserving all columns."""
    return anti_join_ids(
        documents, find_benchmark_passages(documents, benchmark, config)
    )
