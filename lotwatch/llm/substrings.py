"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

A window's minimizer is the minimum hash of its word trigrams, so equal windows have equal minimizers. Adjacent
windows usually share a minimizer, and each such run of windows, a super-k-mer, is shuffled to the minimizer's bucket
as one string. This shuffles each word about three times instead of once per window. Within a bucket, windows are
sorted by their bytes to get exact counts. The design follows the k-mer counters in Li et al., "Memory Efficient
Minimum Substring Partitioning", and Deorowicz et al., "KMC 2".

Two techniques limit bucket size and skew. Duplicate super-k-mers are merged before the shuffle and again on read,
and the windows of a hot minimizer are partitioned by their own hashes instead.

Super-k-mers are shuffled in packed blocks (the ``parcel`` column), with at most ``MAX_FAN_OUT`` blocks per shuffle
buffer. If there are more buckets than that, each block covers a range of buckets and is repacked in later stages. The
final repack runs without a shuffle, in the task that owns the range. This keeps blocks large, and 100 TB needs two
shuffles.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text
from lotwatch.llm.parcels import pack, unpack
from lotwatch.llm.words import Words
from lotwatch.operators.joins import null_safe_join, get_shuffle_partitions

WINDOW_WORDS = 13
MINIMIZER_WORDS = 3
BUCKET_BYTES = 4 * 1024 * 1024
SHUFFLE_BUFFER_BYTES = 24 * 1024 * 1024
MAX_FAN_OUT = 1024
MAX_BUCKETS_PER_TASK = 256
# Bytes sampled per bucket to detect hot minimizers. The sample only affects partitioning, never the result.
SKEW_SAMPLE_BYTES = 32 * 1024
MAX_HOT_MINIMIZERS = 500_000

# A super-k-mer's ``weight`` is the number of occurrences it represents. A weight of 0 marks a known duplicate.
NUMERIC_DTYPES = {
    "doc_id": np.int64,
    "position": np.int32,
    "n_words": np.int32,
    "bucket": np.int32,
    "weight": np.int64,
}
PACKED_BLOCK_SCHEMA = "bucket int, parcel binary"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(SPAN_TYPE)),
    ]
)
WORD_AND_SPACE = re.compile(rb"\S+\s*")


class _WindowCounts(NamedTuple):
    """Counts for a bucket's candidate duplicate windows, in super-k-mer order."""

    doc_id: np.ndarray
    position: np.ndarray
    words: pa.Array
    occurrences: np.ndarray
    first_doc_id: np.ndarray


def _extract_super_kmers(
    rows: pa.RecordBatch, window: int, hot_minimizers: np.ndarray
) -> pa.RecordBatch:
    """Split texts into runs of windows with the same ``route``, a partition key hashed only from a window's words."""
    words = Words(rows["text"])
    hashes = words.hashes()
    text_idx, window_starts = words.windows(window)
    ngram_size = min(MINIMIZER_WORDS, window)
    min_hashes = arrays.window_hashes(hashes, ngram_size)
    for _ in range(window - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    route = arrays.mix64(min_hashes[window_starts]).view(np.int64)
    hot_idx, _ = arrays.find_sorted(hot_minimizers, route)
    if len(hot_idx):
        route[hot_idx] = arrays.window_hashes(hashes, window)[
            window_starts[hot_idx]
        ].view(np.int64)

    run_starts = np.flatnonzero(
        arrays.run_start_mask(route) | arrays.run_start_mask(text_idx)
    )
    n_words = np.diff(run_starts, append=len(route)) + window - 1
    return pa.record_batch(
        {
            "route": route[run_starts],
            "doc_id": rows["doc_id"].to_numpy()[text_idx[run_starts]],
            "position": (
                window_starts[run_starts] - words.first[text_idx[run_starts]]
            ).astype(np.int32),
            "n_words": n_words.astype(np.int32),
            "weight": np.ones(len(run_starts), np.int64),
            "words": words.phrases(window_starts[run_starts], n_words),
        }
    )


def _aggregate_per_group(
    group: np.ndarray, doc_id: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``doc_id`` and total weight of each row's group."""
    min_doc_id = np.full(len(group) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group, doc_id)
    return min_doc_id[group], np.bincount(group, weight).astype(np.int64)[group]


def _merge_duplicate_kmers(kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Mark super-k-mers found in an earlier document: move their weight to the earliest copy and null their words."""
    group = kmers["words"].dictionary_encode().indices.to_numpy()
    doc_id = kmers["doc_id"].to_numpy()
    weight = kmers["weight"].to_numpy().copy()
    is_duplicate = doc_id > _aggregate_per_group(group, doc_id, weight)[0]
    canonical_idx = np.empty(len(group), np.int64)
    canonical_idx[group[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    np.add.at(weight, canonical_idx[group[is_duplicate]], weight[is_duplicate])
    weight[is_duplicate] = 0
    words = kmers["words"].take(pa.array(np.arange(len(kmers)), mask=is_duplicate))
    unchanged = kmers.drop_columns(["weight", "words"])
    return unchanged.append_column("weight", pa.array(weight)).append_column(
        "words", words
    )


def _assign_buckets(kmers: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Add a ``bucket`` column. Known duplicates don't need co-locating, so they are spread evenly by ``doc_id``."""
    is_duplicate = kmers["weight"].to_numpy() == 0
    bucket = (
        np.where(is_duplicate, kmers["doc_id"].to_numpy(), kmers["route"].to_numpy())
        % n_buckets
    )
    return kmers.append_column("bucket", pa.array(bucket, pa.int32()))


def _pack_blocks(kmers: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Serialize super-k-mers into one block per range of ``span`` buckets, keyed by the range's first bucket."""
    bucket = kmers["bucket"].to_numpy() // span * span
    order = np.argsort(bucket, kind="stable")
    buckets, blocks = [], []
    for start, end in arrays.runs(bucket[order]):
        chunk = kmers.take(order[start:end])
        data, lengths = arrays.to_buffers(chunk["words"])
        buckets.append(bucket[order[start]])
        blocks.append(
            pack(
                *(chunk[name].to_numpy() for name in NUMERIC_DTYPES),
                lengths.astype(np.int32),
                data,
            )
        )
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_block(parcel: bytes) -> pa.RecordBatch:
    *numeric_columns, lengths, data = unpack(
        parcel, [*NUMERIC_DTYPES.values(), np.int32, np.uint8]
    )
    return pa.record_batch(
        [*numeric_columns, arrays.from_buffers(data, lengths)],
        [*NUMERIC_DTYPES, "words"],
    )


def _group_blocks_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[bytes]]:
    """Group a partition's blocks by bucket. The input must be sorted by bucket."""
    return (
        map(itemgetter(1), rows)
        for _, rows in groupby(
            arrays.iter_tuples(batches, "bucket", "parcel"), itemgetter(0)
        )
    )


def _plan_shuffle_spans(n_tasks: int, buckets_per_task: int) -> list[int]:
    """Return the number of buckets per block at each stage of the shuffle."""
    spans = [1]
    while n_tasks * buckets_per_task > spans[0] * MAX_FAN_OUT:
        spans.insert(
            0,
            buckets_per_task if spans[0] < buckets_per_task else spans[0] * MAX_FAN_OUT,
        )
    return spans


def _repack_blocks(blocks: DataFrame, span: int) -> DataFrame:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_blocks in _group_blocks_by_bucket(batches):
            yield from (
                _pack_blocks(buffer, span)
                for buffer in arrays.coalesce_batches(
                    map(_unpack_block, bucket_blocks), SHUFFLE_BUFFER_BYTES
                )
            )

    return blocks.mapInArrow(repack, PACKED_BLOCK_SCHEMA)


def _shuffle_blocks(
    blocks: DataFrame, spans: list[int], n_tasks: int, buckets_per_task: int
) -> DataFrame:
    """Shuffle blocks packed for ``spans[0]`` to the tasks that own their buckets, as sorted single-bucket blocks."""
    for prev_span, span in pairwise([None, *spans]):
        if prev_span:
            blocks = _repack_blocks(blocks, span)
        if prev_span != buckets_per_task:
            # Spread repacking over all tasks in a range. Salting by source partition id is deterministic on retry.
            salt = f"spark_partition_id() % {math.ceil(span / buckets_per_task)}"
            task = F.expr(f"int((bucket div {buckets_per_task} + {salt}) % {n_tasks})")
            blocks = blocks.withColumn("task", task).repartitionById(n_tasks, "task")
        blocks = blocks.sortWithinPartitions("bucket")
    return blocks


def _read_bucket(
    blocks: Iterable[bytes], bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's super-k-mers. If the buffer exceeds its limit, merge it and flush the known duplicates early."""
    buffered, size, limit = [], 0, 2 * bucket_bytes
    for block in blocks:
        buffered.append(_unpack_block(block))
        size += buffered[-1].nbytes
        if size > limit:
            merged = _merge_duplicate_kmers(pa.concat_batches(buffered))
            yield merged.filter(pc.equal(merged["weight"], 0))
            buffered = [merged.filter(pc.greater(merged["weight"], 0))]
            size = buffered[0].nbytes
            limit = max(limit, 2 * size)
    yield pa.concat_batches(buffered)


def _count_windows(kmers: pa.RecordBatch, window: int) -> _WindowCounts:
    """Count a bucket's windows: sort by hash to drop the unique ones, then sort the rest by bytes for exact counts."""
    words = Words(kmers["words"])
    kmer_idx, window_starts = words.windows(window)
    hashes = arrays.window_hashes(words.hashes(), window)[window_starts]
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~arrays.run_start_mask(hashes[order]))
    is_candidate = kmers["weight"].to_numpy()[kmer_idx] > 1
    is_candidate[order[duplicate_idx]] = is_candidate[order[duplicate_idx - 1]] = True

    kmer_idx = kmer_idx[is_candidate]
    window_starts = window_starts[is_candidate]
    phrases = words.phrases(window_starts, window)
    group = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
    doc_id = kmers["doc_id"].to_numpy()[kmer_idx]
    first_doc_id, occurrences = _aggregate_per_group(
        group, doc_id, kmers["weight"].to_numpy()[kmer_idx]
    )
    position = (
        kmers["position"].to_numpy()[kmer_idx] + window_starts - words.first[kmer_idx]
    )
    return _WindowCounts(doc_id, position, phrases, occurrences, first_doc_id)


def _find_hot_minimizers(
    texts: DataFrame, window: int, avg_bucket_bytes: float
) -> np.ndarray:
    """Return the sorted minimizers whose load, estimated from a sample, exceeds half the average bucket size."""

    def sum_bytes_by_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_row_slices(batches):
            kmers = _extract_super_kmers(rows, window, np.empty(0, np.int64))
            kmer_sizes = pa.table(
                {"route": kmers["route"], "bytes": pc.binary_length(kmers["words"])}
            )
            yield from kmer_sizes.group_by("route", use_threads=False).aggregate(
                [("bytes", "sum")]
            ).to_batches()

    sample = texts.sample(
        SKEW_SAMPLE_BYTES / max(avg_bucket_bytes, SKEW_SAMPLE_BYTES), seed=0
    )
    partial_sums = sample.mapInArrow(sum_bytes_by_route, "route long, bytes_sum long")
    totals = partial_sums.groupBy("route").agg(F.sum("bytes_sum").alias("load"))
    hot_keys = (
        totals.where(F.col("load") > SKEW_SAMPLE_BYTES / 2)
        .orderBy(F.desc("load"))
        .limit(MAX_HOT_MINIMIZERS)
    )
    return np.sort(np.array([row.route for row in hot_keys.collect()], np.int64))


def _map_buckets(
    documents: DataFrame,
    window: int,
    bucket_bytes: int,
    bucket_fn: Callable,
    schema: str,
) -> DataFrame:
    """Shuffle all super-k-mers to their buckets and apply ``bucket_fn`` to each bucket."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    windows_per_kmer = (max(window - MINIMIZER_WORDS, 0) + 2) / 2
    shuffle_bytes = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * (
        1 + (window - 1) / windows_per_kmer
    )
    n_tasks = max(
        get_shuffle_partitions(texts),
        math.ceil(shuffle_bytes / bucket_bytes / MAX_BUCKETS_PER_TASK),
    )
    buckets_per_task = max(math.ceil(shuffle_bytes / bucket_bytes / n_tasks), 1)
    n_buckets = n_tasks * buckets_per_task
    spans = _plan_shuffle_spans(n_tasks, buckets_per_task)
    hot_minimizers = _find_hot_minimizers(texts, window, shuffle_bytes / n_buckets)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kmers = (
            _extract_super_kmers(rows, window, hot_minimizers)
            for rows in arrays.iter_row_slices(batches)
        )
        for buffer in arrays.coalesce_batches(kmers, SHUFFLE_BUFFER_BYTES):
            yield _pack_blocks(
                _assign_buckets(_merge_duplicate_kmers(buffer), n_buckets), spans[0]
            )

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _group_blocks_by_bucket(batches):
            yield from map(bucket_fn, _read_bucket(blocks, bucket_bytes))

    packed = texts.mapInArrow(pack_partition, PACKED_BLOCK_SCHEMA)
    return _shuffle_blocks(packed, spans, n_tasks, buckets_per_task).mapInArrow(
        process_buckets, schema
    )


def find_repeated_windows(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``words``, ``occurrences`` and ``first_doc_id`` for every window that occurs more than once."""

    def count_repeats(kmers: pa.RecordBatch) -> pa.RecordBatch:
        counts = _count_windows(kmers, window)
        columns = [
            counts.words.cast(pa.string()),
            counts.occurrences,
            counts.first_doc_id,
        ]
        rows = pa.record_batch(
            columns, ["words", "occurrences", "first_doc_id"]
        ).filter(counts.occurrences > 1)
        return rows.take(pc.index_in(rows["words"].unique(), rows["words"]))

    return _map_buckets(
        documents,
        window,
        bucket_bytes,
        count_repeats,
        "words string, occurrences long, first_doc_id long",
    )


def find_repeated_spans(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return word spans (``doc_id``, ``start``, ``end``) covered by windows that also occur under a smaller ``doc_id``.

    Word offsets are zero-based and ``end`` is exclusive. A document's spans may overlap, but never outnumber its words.
    """

    def find_spans(kmers: pa.RecordBatch) -> pa.RecordBatch:
        counts = _count_windows(kmers, window)
        is_duplicate = counts.doc_id > counts.first_doc_id
        doc_id = counts.doc_id[is_duplicate]
        position = counts.position[is_duplicate]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(doc_id)
            | arrays.run_start_mask(position - np.arange(len(position)))
        )
        n_words = np.diff(run_starts, append=len(position)) + window - 1
        known_spans = kmers.filter(pc.equal(kmers["weight"], 0)).select(
            ["doc_id", "position", "n_words"]
        )
        new_spans = pa.record_batch(
            [doc_id[run_starts], position[run_starts], n_words],
            known_spans.schema.names,
        )
        return pa.concat_batches([known_spans, new_spans.cast(known_spans.schema)])

    spans = _map_buckets(
        documents,
        window,
        bucket_bytes,
        find_spans,
        "doc_id long, position int, n_words int",
    )
    return spans.selectExpr("doc_id", "position AS start", "position + n_words AS end")


def _remove_spans(text: bytes, spans: list[dict] | None) -> dict:
    """Remove the sorted word spans from a text. Each remaining word keeps its trailing whitespace."""
    if not spans:
        return {
            "text": text,
            "n_words": len(text.split()),
            "n_removed": 0,
            "removed": [],
        }
    removed = [spans[0]]
    for span in spans[1:]:
        if span["start"] > removed[-1]["end"]:
            removed.append(span)
        else:
            removed[-1]["end"] = max(removed[-1]["end"], span["end"])
    words = WORD_AND_SPACE.findall(text)
    kept_words = []
    position = 0
    for span in removed:
        kept_words += words[position : span["start"]]
        position = span["end"]
    kept_words += words[position:]
    return {
        "text": b"".join(kept_words),
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "removed": removed,
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = pa.record_batch({"text": texts.cast(pa.large_binary()), "spans": spans})
    return pa.array(
        [_remove_spans(*row) for row in arrays.iter_tuples([rows], "text", "spans")],
        REMOVAL_RESULT_TYPE,
    )


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input, so a
    passage stays intact in the first document that contains it, even if it repeats within that document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and
    the ``removed`` word spans. A null text becomes empty. Texts shorter than a window and rows without an id are
    returned unchanged. Duplicate rows are not deduplicated against each other.
    """
    spans = find_repeated_spans(documents, window=window, bucket_bytes=bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    result = F.arrow_udf(_remove_spans_batch, from_arrow_type(REMOVAL_RESULT_TYPE))(
        "text", "spans"
    )
    joined = null_safe_join(
        select_id_and_text(documents), spans_by_doc, ["doc_id"], "left"
    )
    return joined.select("doc_id", result.alias("result")).select("doc_id", "result.*")
