"""Remove every long byte substring that occurs more than once, using a sharded suffix array.

A suffix's initial bucket key is its minimizer: the q-gram with the minimum hash in its first ``width`` bytes (its
window). Suffixes with equal windows therefore share a bucket. So do most adjacent suffixes in a text, which are
shuffled together as one segment.

1. Index the segments without their bytes. Those in singleton buckets, the bulk of any corpus, need no further work.
2. Deduplicate the rest and fetch one copy of each, so a passage in a third of all documents costs no more than a
   rare one.
3. Group whole buckets into shards, and sort each shard's suffixes to ``width`` bytes with bucket-pointer refinement.
   A suffix that still shares its bucket starts a repeated window in every occurrence of its segment.

A bucket too large for a shard, such as that of a common line in many different contexts, is processed recursively
with longer q-grams. The longest q-gram is the window itself, so distinct windows can no longer skew a bucket.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text
from lotwatch.llm.suffix_array import sort_suffixes
from lotwatch.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    null_safe_join,
    get_shuffle_partitions,
)
from lotwatch.sources.storage import materialize_table

WINDOW_BYTES = 400
GRAM_BYTES = 64
MAX_BUCKET_BYTES = 1536 * 1024
# Hash and sort about this many bytes at a time, so the working arrays stay in the CPU cache.
SHARD_BYTES = 48 * 1024
DIGEST_BYTES = 16

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
REMOVAL_RESULT_TYPE = pa.struct([("kept", pa.binary()), ("removed", SPANS_TYPE)])


def _min_gram_hashes(data: np.ndarray, width: int, gram_size: int) -> np.ndarray:
    """Return the minimum hash over the ``gram_size``-byte q-grams of each ``width``-byte window in the data."""
    covered = min(gram_size, 8)
    hashes = arrays.mix64(
        arrays.sliding_uint64(data)[: len(data) - covered + 1]
        & arrays.LOW_BYTE_MASKS[covered]
    )
    while step := min(covered, gram_size - covered):
        hashes = (
            hashes[:-step] * (arrays.GOLDEN_GAMMA + np.uint64(2 * covered))
            + hashes[step:]
        )
        covered += step
    min_hashes = arrays.rehash(hashes, gram_size)
    n_compared = 1
    while step := min(n_compared, width - gram_size + 1 - n_compared):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_compared += step
    return min_hashes


def _find_bucket_runs(
    data: np.ndarray, width: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and bucket of each run of consecutive suffixes that share a bucket."""
    run_starts = [np.empty(0, np.int64)]
    buckets = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - width + 1, SHARD_BYTES):
        min_hashes = _min_gram_hashes(
            data[offset : offset + SHARD_BYTES + width - 1], width, gram_size
        )
        boundaries = np.flatnonzero(arrays.run_start_mask(min_hashes))
        run_starts.append(offset + boundaries)
        buckets.append(min_hashes[boundaries])
    run_starts = np.concatenate(run_starts)
    buckets = np.concatenate(buckets)
    boundaries = arrays.run_start_mask(buckets)
    return run_starts[boundaries], buckets[boundaries].view(np.int64)


def _may_be_periodic(segment: bytes, width: int) -> bool:
    """Check whether a segment may contain two equal windows. If it does, the overlap of all its windows occurs twice."""
    overlap = segment[len(segment) - width : width]
    return segment.find(overlap) != segment.rfind(overlap)


def _split_into_segments(
    rows: pa.RecordBatch, width: int, gram_size: int
) -> pa.RecordBatch:
    """Split texts into overlapping segments, each covering a run of ``width``-byte windows in the same bucket.

    A ``periodic`` segment must be sorted even if it is the only one in its bucket.
    """
    data, lengths = arrays.to_buffers(rows["text"])
    offsets = arrays.lengths_to_offsets(lengths)
    has_window = lengths >= width
    start_limits = offsets[1:] - width + 1
    run_starts, buckets = _find_bucket_runs(data, width, gram_size)
    boundaries = np.unique(
        np.concatenate([run_starts, offsets[:-1][has_window], start_limits[has_window]])
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_segments = -(-np.diff(boundaries) // width) * (
        boundaries[:-1] < start_limits[text_idx]
    )
    run_idx = arrays.segment_ids(n_segments)
    starts = boundaries[run_idx] + width * arrays.concat_ranges(0, n_segments)
    text_idx = text_idx[run_idx]
    sizes = np.minimum(boundaries[run_idx + 1] - starts, width) + width - 1

    content = data.tobytes()
    segments = [
        content[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.record_batch(
        {
            "id": rows["id"].take(text_idx),
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "bucket": buckets[np.searchsorted(run_starts, starts, "right") - 1],
            "digest": pa.array(
                [
                    blake2b(segment, digest_size=DIGEST_BYTES).digest()
                    for segment in segments
                ],
                pa.binary(),
            ),
            "twice": rows["twice"].take(text_idx),
            "periodic": pa.array(
                [_may_be_periodic(segment, width) for segment in segments], pa.bool_()
            ),
        }
    )


def _build_segment_index(texts: DataFrame, width: int, gram_size: int) -> DataFrame:
    """Materialize the metadata of every segment in the texts, without the segment's bytes."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_segments(rows, width, gram_size)
            for rows in arrays.iter_row_slices(batches)
        )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start int, size int, bucket long, digest binary, twice boolean, periodic boolean"
    return materialize_table(
        texts.where("id IS NOT NULL").mapInArrow(split_partition, schema)
    )


def _filter_candidate_segments(stretches: DataFrame) -> DataFrame:
    """Return the segments whose bucket may contain a repeated window."""
    buckets = stretches.groupBy("bucket").agg(
        F.sum(F.expr("IF(twice OR periodic, 2, 1)")).alias("members")
    )
    candidate_buckets = buckets.where("members > 1").select("bucket")
    return materialize_table(
        null_safe_join(
            stretches.drop("periodic"), candidate_buckets, ["bucket"], "left_semi"
        )
    )


def _deduplicate_segments(stretches: DataFrame) -> DataFrame:
    """Keep one location per distinct segment, and set ``twice`` if it occurs more than once in the corpus."""
    location = F.struct("id", "start")
    is_repeated = F.bool_or("twice") | (F.min(location) != F.max(location))
    merged = stretches.groupBy("digest", "bucket", "size").agg(
        F.min(location).alias("place"), is_repeated.alias("twice")
    )
    return materialize_table(
        merged.select("digest", "bucket", "size", "place.*", "twice")
    )


def _fetch_segment_texts(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct segment as its own text row, using the digest as its ``id``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_row_slices(batches):
            digest, bucket, is_repeated, start, size = (
                rows["wanted"].flatten().flatten()
            )
            contents, text_idx = rows["text"].to_pylist(), arrays.segment_ids(
                rows["wanted"].value_lengths().to_numpy()
            )
            locations = zip(
                text_idx.tolist(), start.to_numpy().tolist(), size.to_numpy().tolist()
            )
            segments = pa.array(
                [
                    contents[row][offset : offset + length]
                    for row, offset, length in locations
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"id": digest, "bucket": bucket, "twice": is_repeated, "text": segments}
            )

    segment_list = F.collect_list(
        F.struct("digest", "bucket", "twice", "start", "size")
    ).alias("wanted")
    joined = null_safe_join(
        texts.select("id", "text"), stretches.groupBy("id").agg(segment_list), ["id"]
    )
    return joined.select("text", "wanted").mapInArrow(
        extract_segments, "id binary, bucket long, twice boolean, text binary"
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group bucket-sorted segments into shards of whole buckets, dropping extra copies fetched from duplicate rows."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        rows = rows.take(pc.index_in(rows["id"].unique(), rows["id"]))
        bucket_starts = np.flatnonzero(arrays.run_start_mask(rows["bucket"].to_numpy()))
        bucket_sizes, offsets = np.add.reduceat(
            arrays.byte_lengths(rows["text"]), bucket_starts
        ), [*bucket_starts.tolist(), len(rows)]
        *complete_shards, last_shard = (
            rows[offsets[start] : offsets[end]]
            for start, end in arrays.cuts(bucket_sizes, SHARD_BYTES)
        )
        yield from complete_shards
        pending = [last_shard]
    yield from pending


def _find_repeats_in_shard(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the spans of each segment covered by windows that repeat in the shard or in another copy of the segment."""
    data, lengths = arrays.to_buffers(shard["text"])
    _, pointers = sort_suffixes(data, lengths, width)
    weights = np.repeat(1.0 + shard["twice"].to_numpy(zero_copy_only=False), lengths)
    offsets = arrays.lengths_to_offsets(lengths)
    window_starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(lengths - width + 1, 0)
    )
    repeated = window_starts[
        np.bincount(pointers, weights)[pointers[window_starts]] > 1
    ]

    segment_idx = arrays.segment_ids(lengths)[repeated]
    run_starts = np.flatnonzero(
        arrays.run_start_mask(repeated - np.arange(len(repeated)))
        | arrays.run_start_mask(segment_idx)
    )
    span_starts = repeated[run_starts] - offsets[segment_idx[run_starts]]
    span_lengths = np.diff(run_starts, append=len(repeated)) + width - 1
    columns = [
        shard["id"].take(segment_idx[run_starts]),
        span_starts.astype(np.int32),
        span_lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, ["digest", "first", "covered"])


def _sorted_repeats(stretches: DataFrame, width: int) -> DataFrame:
    """Repartition segments by bucket and find their repeated spans using each shard's suffix array."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return arrays.coalesce_batches(
            (_find_repeats_in_shard(shard, width) for shard in _iter_shards(batches)),
            arrays.SLICE_BYTES,
        )

    by_bucket = stretches.repartition(
        get_shuffle_partitions(stretches), "bucket"
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        process_partition, "digest binary, first int, covered int"
    )


def _find_repeats(
    texts: DataFrame, width: int, gram_sizes: Sequence[int], max_bucket_bytes: int
) -> DataFrame:
    """Find repeated spans in texts (``id``, ``text``, ``twice``), as ``id``, offset ``first`` and length ``covered``."""
    gram_size, *larger_gram_sizes = gram_sizes
    candidates = _filter_candidate_segments(
        _build_segment_index(texts, width, gram_size)
    )
    distinct = _deduplicate_segments(candidates)
    segments = _fetch_segment_texts(distinct, texts)
    n_oversized = 0
    if larger_gram_sizes:
        bucket_sizes = distinct.groupBy("bucket").agg(F.sum("size").alias("load"))
        oversized = bucket_sizes.where(F.col("load") > max_bucket_bytes).select(
            "bucket"
        )
        n_oversized = oversized.count()
    if n_oversized:
        segments = materialize_table(segments)
        oversized = broadcast_if_small(oversized, n_oversized * ROW_OVERHEAD_BYTES)
        oversized_repeats = _find_repeats(
            null_safe_join(segments, oversized, ["bucket"], "left_semi"),
            width,
            larger_gram_sizes,
            max_bucket_bytes,
        )
        repeats = _sorted_repeats(
            null_safe_join(segments, oversized, ["bucket"], "left_anti"), width
        ).union(oversized_repeats)
    else:
        repeats = _sorted_repeats(segments, width)
    occurrences = null_safe_join(
        candidates.select("digest", "id", "start"), repeats, ["digest"]
    )
    return occurrences.select(
        "id", (F.col("start") + F.col("first")).alias("first"), "covered"
    )


def _to_binary_texts(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")
    )


def find_repeated_byte_spans(
    documents: DataFrame,
    *,
    width: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return byte spans (``doc_id``, ``start``, ``end``) covered by ``width``-byte windows that also occur elsewhere.

    Byte offsets are zero-based and ``end`` is exclusive. A document's spans may overlap. ``max_bucket_bytes`` bounds
    task memory and never changes which bytes are covered.
    """
    if width < 1:
        raise ValueError("A repeated string needs at least one byte.")
    min_gram_size = min(GRAM_BYTES, math.ceil(width / 2))
    gram_sizes = sorted(
        {min_gram_size, width + 1 - math.isqrt(width + 1 - min_gram_size), width}
    )
    repeats = _find_repeats(
        _to_binary_texts(documents).withColumn("twice", F.lit(False)),
        width,
        gram_sizes,
        max_bucket_bytes,
    )
    return repeats.selectExpr(
        "id AS doc_id", "first AS start", "first + covered AS end"
    )


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    """Remove the sorted byte spans from a text. Return the remaining bytes and the spans merged into maximal runs."""
    removed, kept_chunks, position = [], [], 0
    for span in spans:
        start = span["start"]
        end = min(span["end"], len(text))
        if end <= max(start, position):
            continue
        if start > position or not removed:
            kept_chunks.append(text[position:start])
            removed.append({"start": start})
        removed[-1]["end"] = position = end
    return {"kept": b"".join([*kept_chunks, text[position:]]), "removed": removed}


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = arrays.iter_tuples(
        [pa.record_batch({"text": texts, "spans": spans})], "text", "spans"
    )
    return pa.array(
        [_remove_spans(*row) if row[1] else None for row in rows], REMOVAL_RESULT_TYPE
    )


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    width: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Windows are matched against the original input. Two segments are treated as duplicates if
    their 128-bit BLAKE2 digests match.

    Returns one row per input row: ``doc_id``, ``n_bytes`` before removal, ``n_removed``, the merged ``removed``
    spans, the ``kept`` bytes, and their decoded ``text``, in which a partially removed character becomes U+FFFD.
    A null text becomes empty. Texts shorter than ``width`` and rows without an id are returned unchanged. Duplicate
    rows count as one document and are not deduplicated against each other.
    """
    spans = find_repeated_byte_spans(
        documents, width=width, max_bucket_bytes=max_bucket_bytes
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    joined = null_safe_join(
        _to_binary_texts(documents),
        spans.groupBy(F.col("doc_id").alias("id")).agg(sorted_spans),
        ["id"],
        "left",
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(REMOVAL_RESULT_TYPE)
    )
    deduplicated = joined.withColumn(
        "result",
        remove_spans_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"),
    )
    kept_bytes = F.coalesce("result.kept", "text")
    n_bytes = F.length("text").cast("long")
    return deduplicated.select(
        F.col("id").alias("doc_id"),
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length(kept_bytes)).alias("n_removed"),
        F.coalesce("result.removed", F.array()).alias("removed"),
        kept_bytes.alias("kept"),
        F.make_valid_utf8(kept_bytes.cast("string")).alias("text"),
    )
