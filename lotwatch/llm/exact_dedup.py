"""Exact deduplication using a minimal perfect hash over the digests of previously seen documents.

Texts are duplicates if they are identical after removing ASCII whitespace. The canonical document of a group is the
one with the most code points, with ties broken by the smallest ``doc_id``.

The index is a table with one row per shard: a perfect hash function and its slots. Each slot stores a full SHA-256
digest, the canonical document's id and length, and the group size. Documents are aggregated to one row per digest
before the lookup, so a text with millions of copies costs a single lookup.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.llm.corpus import (
    select_id_and_text,
    apply_dedup_decisions,
    semi_join_ids,
    text_or_empty,
)
from lotwatch.llm.perfect_hash import PerfectHash
from lotwatch.operators.joins import null_safe_join, get_shuffle_partitions
from lotwatch.sources.storage import materialize_table

DIGESTS_PER_SHARD = 250_000
GROUP_DDL = "digest binary, keep_id long, keep_chars long, group_size long"
GROUP_COLUMNS = ["digest", "keep_id", "keep_chars", "group_size"]
SHARD_DDL = f"shard int, n_shards int, levels array<long>, bits binary, slots array<struct<{GROUP_DDL}>>"


def _remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _compute_fingerprints(documents: DataFrame, is_indexed: Column) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(_remove_whitespace(text_or_empty()), 256)).alias("digest"),
        F.length(text_or_empty()).cast("long").alias("n_chars"),
        F.coalesce(is_indexed, F.lit(False)).alias("indexed"),
    )


def _canonical_sort_key(doc_id: str, n_chars: str) -> Column:
    """Build a sort key that puts the canonical document first: longest text, then smallest id."""
    return F.struct((-F.col(n_chars)).alias("shortness"), F.col(doc_id).alias("doc_id"))


def _to_group_columns(canonical_key: Column, size: Column) -> list[Column]:
    values = [
        F.col("digest"),
        canonical_key["doc_id"],
        -canonical_key["shortness"],
        size,
    ]
    return [value.alias(name) for value, name in zip(values, GROUP_COLUMNS)]


def _group_by_digest(fingerprints: DataFrame, condition: Column) -> DataFrame:
    """Return each digest's canonical document and row count, considering only rows that satisfy ``condition``.

    The canonical document is null for a digest with no such rows.
    """
    canonical_key = F.min(
        F.when(condition, _canonical_sort_key("doc_id", "n_chars"))
    ).alias("winner")
    aggregated = (
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(canonical_key, F.count_if(condition).alias("size"))
    )
    return aggregated.select(_to_group_columns(F.col("winner"), F.col("size")))


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return arrays.to_buffers(digests)[0].view("<u8").reshape(-1, 4)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    """Add to each group the ``slot`` whose digest matches byte for byte, or null if there is none."""
    slots = shard["slots"].combine_chunks().flatten()
    keys = _digests_to_keys(groups["digest"].combine_chunks())
    slot_idx = np.full(len(keys), -1)
    if len(shard):
        slot_idx = PerfectHash(
            shard["levels"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        slot_idx[
            (_digests_to_keys(slots.field("digest"))[slot_idx] != keys).any(axis=1)
        ] = -1
    return groups.select(GROUP_COLUMNS).append_column(
        "slot", slots.take(pa.array(slot_idx, mask=slot_idx < 0))
    )


@dataclass(frozen=True)
class DigestIndex:
    """An index from a corpus's distinct digests to their canonical documents, in shards that each fit in one task."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, history: DataFrame) -> "DigestIndex":
        """Build an index from previously seen documents."""
        return cls.of_groups(
            _group_by_digest(_compute_fingerprints(history, F.lit(True)), F.lit(True))
        )

    @classmethod
    def of_groups(cls, groups: DataFrame) -> "DigestIndex":
        """Build an index from rows that have distinct digests and the ``GROUP_DDL`` schema."""
        groups = materialize_table(groups)
        n_shards = max(
            math.ceil(groups.count() / DIGESTS_PER_SHARD),
            get_shuffle_partitions(groups),
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            keys = _digests_to_keys(rows["digest"].combine_chunks())
            perfect_hash = PerfectHash.over(keys)
            slots = (
                rows.select(GROUP_COLUMNS)
                .take(np.argsort(perfect_hash.slots(keys)))
                .to_struct_array()
            )
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    "n_shards": pa.array([n_shards], pa.int32()),
                    "levels": [perfect_hash.levels],
                    "bits": [perfect_hash.bits],
                    "slots": pa.ListArray.from_arrays(
                        [0, len(slots)], slots.combine_chunks()
                    ),
                }
            )

        shards = (
            groups.withColumn("shard", _shard_id(n_shards))
            .groupBy("shard")
            .applyInArrow(build_shard, SHARD_DDL)
        )
        return cls(shards, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        shards = spark.read.schema(SHARD_DDL).parquet(path)
        return cls(shards, shards.agg(F.max("n_shards")).first()[0] or 1)

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.shards.write.parquet(path)

    def extended(self, new_documents: DataFrame) -> "DigestIndex":
        """Return a new index that also covers ``new_documents``, without rereading the historical texts."""
        new_groups = _group_by_digest(
            _compute_fingerprints(new_documents, F.lit(False)), F.lit(True)
        )
        by_digest = (
            self.shards.select(F.inline("slots")).union(new_groups).groupBy("digest")
        )
        merged = by_digest.agg(
            F.min(_canonical_sort_key("keep_id", "keep_chars")).alias("winner"),
            F.sum("group_size").alias("size"),
        )
        return self.of_groups(
            merged.select(_to_group_columns(F.col("winner"), F.col("size")))
        )

    def look_up(self, groups: DataFrame, max_groups: int) -> DataFrame:
        """Add each group's ``slot``, or null if its digest isn't indexed. The digests must be distinct.

        ``max_groups`` is an upper bound on the number of groups. If it far exceeds the index size, each shard is
        replicated across several buckets to limit the lookups per task.
        """
        n_buckets = self.n_shards * max(
            math.ceil(max_groups / DIGESTS_PER_SHARD / self.n_shards), 1
        )
        bucket_ids = F.explode(
            F.sequence("shard", F.lit(n_buckets - 1), F.lit(self.n_shards))
        )
        probes = groups.withColumn("lane", _shard_id(n_buckets)).groupBy("lane")
        replicated_shards = self.shards.withColumn("lane", bucket_ids).groupBy("lane")
        return probes.cogroup(replicated_shards).applyInArrow(
            _probe_shard, f"{GROUP_DDL}, slot struct<{GROUP_DDL}>"
        )


def _resolve_duplicates(fingerprints: DataFrame, index: DigestIndex) -> DataFrame:
    """Assign each row its canonical document.

    Indexed rows are represented by their slot. New rows are ranked against the slot's canonical document, or form
    new groups if their digest isn't indexed.
    """
    probed_groups = index.look_up(
        _group_by_digest(fingerprints, ~F.col("indexed")), fingerprints.count()
    )
    new_key = F.when(
        F.col("group_size") > 0, _canonical_sort_key("keep_id", "keep_chars")
    )
    stored_key = _canonical_sort_key("slot.keep_id", "slot.keep_chars")
    in_index = F.isnotnull("slot")
    size = F.col("group_size") + F.when(in_index, F.col("slot.group_size")).otherwise(0)
    canonical_docs = probed_groups.select(
        _to_group_columns(
            F.when(in_index, F.least(new_key, stored_key)).otherwise(new_key), size
        )
    )
    has_id = F.isnotnull("doc_id")
    return null_safe_join(fingerprints, canonical_docs, ["digest"], "left").select(
        "doc_id",
        F.when(has_id, F.col("keep_id")).alias("keep_id"),
        F.when(has_id, F.col("group_size")).otherwise(1).alias("group_size"),
        (~has_id | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        "digest",
    )


def _verify_duplicates(decisions: DataFrame, texts: DataFrame) -> DataFrame:
    """Verify that each duplicate's canonical document exists and matches it byte for byte, ignoring whitespace."""
    decisions = materialize_table(decisions)
    duplicates = decisions.filter("NOT kept").select("doc_id", "keep_id")
    referenced_docs = semi_join_ids(
        texts,
        duplicates.select(
            F.explode(F.array("doc_id", "keep_id")).alias("doc_id")
        ).distinct(),
    )
    contents = materialize_table(referenced_docs).select(
        "doc_id", _remove_whitespace(F.col("text")).alias("content")
    )
    canonical_docs = contents.toDF("keep_id", "content")
    mismatches = null_safe_join(
        null_safe_join(duplicates, contents, ["doc_id"]),
        canonical_docs,
        ["keep_id", "content"],
        "left_anti",
    )
    example = mismatches.agg(F.min(F.struct("doc_id", "keep_id"))).first()[0]
    if example:
        raise ValueError(
            f"The index doesn't fit the history: document {example.keep_id} should have the text of "
            f"document {example.doc_id}, but it is missing or differs."
        )
    return decisions


def deduplicate_incremental(
    new_documents: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    """Deduplicate new documents against the history and its index, returning decisions like ``find_exact_duplicates``.

    ``keep_id`` and ``group_size`` take the history into account. Raises ``ValueError`` if a document would be dropped
    in favor of a canonical document that has since been changed or deleted.
    """
    decisions = _resolve_duplicates(
        materialize_table(_compute_fingerprints(new_documents, F.lit(False))), index
    )
    return _verify_duplicates(
        decisions, select_id_and_text(history).union(select_id_and_text(new_documents))
    )


def find_exact_duplicates(
    documents: DataFrame, *, is_history: Column | None = None
) -> DataFrame:
    """Find exact duplicates in a full corpus by indexing its historical part, then looking up every document.

    The history defaults to the older half by ``doc_id``; the result doesn't depend on this split.

    Returns one row per input row: ``doc_id``, the canonical document's ``keep_id``, ``group_size``, ``kept`` and the
    binary ``digest``. Null, empty and blank texts are treated as equal. Repeated rows each count towards
    ``group_size``. A row with a null id is kept as a group of one, with a null ``keep_id``.
    """
    if is_history is None:
        median_id = documents.agg(
            F.percentile_approx(F.col("doc_id").cast("long"), 0.5, 100)
        ).first()[0]
        is_history = F.col("doc_id") <= F.lit(median_id)
    fingerprints = materialize_table(_compute_fingerprints(documents, is_history))
    index = DigestIndex.of_groups(
        _group_by_digest(fingerprints.filter("indexed"), F.lit(True))
    )
    return _verify_duplicates(
        _resolve_duplicates(fingerprints, index), select_id_and_text(documents)
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per group of exact duplicates, preserving all columns."""
    return apply_dedup_decisions(documents, find_exact_duplicates(documents))
