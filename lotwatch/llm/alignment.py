"""Token alignment between two tokenizers using interval coalescing, for cross-tokenizer distillation.

Both tokenizations cover the same bytes without gaps. Tokens from both sides are sorted by start offset, and a new
*group* begins wherever a start offset is at or beyond the running maximum of the preceding end offsets. Within a group,
each token after the first overlaps the most recent token from the other side, so a single pass finds all overlapping
pairs, called *links*.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text
from lotwatch.llm.token_bytes import ByteTokenizer, split_space_prefixed_words
from lotwatch.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    null_safe_join,
)
from lotwatch.sources.storage import materialize_table

# A task encodes each distinct word once per block of texts, and aligns the block in slices.
BLOCK_BYTES = 5 * 1024 * 1024
SLICE_BYTES = 96 * 1024
MAX_BROADCAST_PAIRS = MAX_BROADCAST_BYTES // ROW_OVERHEAD_BYTES

# The prefix of each id in ``groups``: empty for a text's first id, otherwise a group, side or token separator.
SEPARATORS = FIRST, NEW_GROUP, OTHER_SIDE, NEXT_TOKEN = ("", ";", "|", ",")

# Output columns supported by ``align``. Token and group indices are zero-based within each text.
COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_tokens": "array<struct<id int, start int, end int, group int>>",
    "b_tokens": "array<struct<id int, start int, end int, group int>>",
    "links": "array<struct<a int, b int, shared_bytes int>>",
    "pairs": "array<long>",
    "groups": "string",
}


class _TokenizerAdapter:
    """Task-local wrapper that holds a tokenizer, its encoder and its token byte lengths."""

    def __init__(self, tokenizer: ByteTokenizer):
        self.tokenizer = tokenizer
        self.encode = tokenizer.encoder()
        self.sizes = arrays.byte_lengths(tokenizer.pieces)

    def signed_ids(self) -> pa.Array:
        """Return every token id as a decimal string, once with each separator as its prefix."""
        ids = pa.array(np.repeat(np.arange(len(self.sizes)), len(SEPARATORS))).cast(
            pa.string()
        )
        return pc.binary_join_element_wise(
            pa.array(SEPARATORS * len(self.sizes)), ids, ""
        )


class _TokenBatch:
    """One tokenizer's flattened tokens for a batch of texts. ``edges`` holds the index of each text's first token."""

    def __init__(
        self, words: pa.Array, word_offsets: np.ndarray, token_lengths: np.ndarray
    ):
        self.ids = words.flatten().to_numpy()
        self.edges = words.offsets.to_numpy()[word_offsets]
        self.cuts = arrays.lengths_to_offsets(token_lengths[self.ids])
        self.starts, self.ends = self.cuts[:-1], self.cuts[1:]


def _group_by_text(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    values = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class _Alignment:
    """Groups and links for a batch of texts, with one method per entry in ``COLUMNS``."""

    def __init__(
        self,
        a: _TokenBatch,
        b: _TokenBatch,
        prefixed_ids: tuple[pa.Array, int],
        *,
        ending_together: bool,
    ):
        self.a = a
        self.b = b
        self.signed_ids = prefixed_ids
        starts = np.concatenate([a.starts, b.starts])
        is_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        order = np.lexsort((is_b, starts))
        running_max_end = np.maximum.accumulate(np.concatenate([a.ends, b.ends])[order])
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = starts[order[1:]] >= running_max_end[:-1]

        running_b_count = np.cumsum(order >= len(a.ids))
        group_starts = np.flatnonzero(is_group_start)
        continuations = np.flatnonzero(~is_group_start)
        self.first_a = order[group_starts]
        self.first_b = running_b_count[group_starts]
        self.linked_b = running_b_count[continuations] - 1
        self.linked_a = continuations - 1 - self.linked_b
        if ending_together:
            same_end = np.flatnonzero(a.ends[self.linked_a] == b.ends[self.linked_b])
            self.linked_a, self.linked_b = (
                self.linked_a[same_end],
                self.linked_b[same_end],
            )

    @cached_property
    def _group_edges(self) -> np.ndarray:
        return np.searchsorted(self.first_a, self.a.edges)

    @cached_property
    def _link_edges(self) -> np.ndarray:
        return np.searchsorted(self.linked_a, self.a.edges)

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.edges)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.edges)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_edges)

    def n_links(self) -> np.ndarray:
        return np.diff(self._link_edges)

    def _tokens(self, side: _TokenBatch, group_starts: np.ndarray) -> pa.Array:
        text_idx = arrays.segment_ids(np.diff(side.edges))
        base = side.cuts[side.edges][text_idx]
        group = (
            arrays.segment_ids(np.diff(group_starts, append=len(side.ids)))
            - self._group_edges[text_idx]
        )
        return _group_by_text(
            side.edges,
            id=side.ids,
            start=side.starts - base,
            end=side.ends - base,
            group=group,
        )

    def a_tokens(self) -> pa.Array:
        return self._tokens(self.a, self.first_a)

    def b_tokens(self) -> pa.Array:
        return self._tokens(self.b, self.first_b)

    def links(self) -> pa.Array:
        a = self.linked_a
        b = self.linked_b
        row = arrays.segment_ids(self.n_links())
        overlap = np.minimum(self.a.ends[a], self.b.ends[b]) - np.maximum(
            self.a.starts[a], self.b.starts[b]
        )
        return _group_by_text(
            self._link_edges,
            a=a - self.a.edges[row],
            b=b - self.b.edges[row],
            shared_bytes=overlap,
        )

    def pairs(self) -> pa.Array:
        pairs = (
            self.a.ids[self.linked_a].astype(np.int64) << 32 | self.b.ids[self.linked_b]
        )
        return pa.ListArray.from_arrays(self._link_edges.astype(np.int32), pairs)

    def groups(self) -> pa.Array:
        table, b_offset = self.signed_ids
        last = len(SEPARATORS) - 1
        codes_a = self.a.ids * len(SEPARATORS) + last
        codes_b = self.b.ids * len(SEPARATORS) + (b_offset + last)
        codes_a[self.first_a] += SEPARATORS.index(NEW_GROUP) - last
        codes_b[self.first_b] += SEPARATORS.index(OTHER_SIDE) - last
        codes_a[self.a.edges[:-1][self.n_a() > 0]] -= SEPARATORS.index(NEW_GROUP)

        bounds_a = np.append(self.first_a, len(codes_a))
        bounds_b = np.append(self.first_b, len(codes_b))
        codes = np.empty(len(codes_a) + len(codes_b), np.int32)
        codes[np.arange(len(codes_a)) + np.repeat(bounds_b[:-1], np.diff(bounds_a))] = (
            codes_a
        )
        codes[np.arange(len(codes_b)) + np.repeat(bounds_a[1:], np.diff(bounds_b))] = (
            codes_b
        )
        _, offsets, data = table.take(codes).buffers()
        text_offsets = np.frombuffer(offsets, np.int32)[self.a.edges + self.b.edges]
        return pa.StringArray.from_buffers(
            len(text_offsets) - 1, pa.py_buffer(text_offsets), data
        )


def _tokenize_slices(
    block: pa.RecordBatch, sides: Sequence[_TokenizerAdapter]
) -> Iterator[tuple[pa.Array, list[_TokenBatch]]]:
    """Yield doc ids and both sides' tokens per slice. Texts that fail to round-trip on either side get no tokens."""
    words, counts = split_space_prefixed_words(
        block["text"], by_word=all(side.tokenizer.by_word for side in sides)
    )
    encoded = [side.encode(words.dictionary) for side in sides]
    is_lossy = pc.or_(
        *(
            pc.not_equal(side.tokenizer.spell(ids), words.dictionary)
            for side, ids in zip(sides, encoded)
        )
    )
    is_lossy = is_lossy.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in arrays.cuts(arrays.byte_lengths(block["text"]), SLICE_BYTES):
        slice_codes, n_words = codes[offsets[start] : offsets[end]], counts[start:end]
        if (mismatches := is_lossy[slice_codes]).any():
            is_valid = (
                np.diff(
                    arrays.lengths_to_offsets(mismatches)[
                        arrays.lengths_to_offsets(n_words)
                    ]
                )
                == 0
            )
            slice_codes, n_words = (
                slice_codes[np.repeat(is_valid, n_words)],
                n_words * is_valid,
            )
        tokens = [
            _TokenBatch(
                ids.take(slice_codes), arrays.lengths_to_offsets(n_words), side.sizes
            )
            for side, ids in zip(sides, encoded)
        ]
        yield block["doc_id"][start:end], tokens


def align(
    documents: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    *,
    ending_together: bool = False,
    columns: Sequence[str] = ("a_tokens", "b_tokens", "links"),
) -> DataFrame:
    """Encode each text with both tokenizers and align the tokens without a shuffle.

    Texts are prefixed with a space and encoded without special tokens. Links are all pairs of overlapping tokens or,
    with ``ending_together``, only those that end at the same byte. Returns one row per input row, with ``doc_id`` and
    the requested ``columns`` from ``COLUMNS``:

    - ``a_tokens``, ``b_tokens``: each token's id, byte range and group. The prefix space is byte 0.
    - ``links``: the indices of the two linked tokens and their overlap in bytes.
    - ``pairs``: each link's two token ids packed into a long, with the A id in the upper 32 bits.
    - ``groups``: the token ids serialized by group and side, e.g. ``a1,a2|b1;a3|b2,b3``.
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.

    A text has no tokens if it is null or empty, or if either side's tokens do not decode to its original bytes.
    Duplicate rows and rows with a null id are aligned like any other.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(
        [tuple(a), tuple(b)]
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = prefixed_ids = None
        for block in arrays.coalesce_batches(batches, BLOCK_BYTES):
            if sides is None:
                sides = [
                    _TokenizerAdapter(ByteTokenizer(*fields))
                    for fields in broadcast_tokenizers.value
                ]
                tables = [side.signed_ids() for side in sides]
                prefixed_ids = pa.concat_arrays(tables), len(tables[0])
            for doc_ids, tokens in _tokenize_slices(block, sides):
                alignment = _Alignment(
                    *tokens, prefixed_ids, ending_together=ending_together
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids}
                    | {name: getattr(alignment, name)() for name in columns}
                )

    schema = ", ".join(
        ["doc_id long", *(f"{name} {COLUMNS[name]}" for name in columns)]
    )
    return select_id_and_text(documents).mapInArrow(align_partition, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the links for each token id ``pair``.

    Returns ``pair``, ``a_id``, ``b_id``, ``count`` and ``is_best``, which flags the most frequent pairs of each B id.
    Links from duplicate rows are counted too. Skew is bounded because a B id has at most one row per A id.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    unpacked = counts.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        f"int(pair % {2**32}) AS b_id",
        "count",
    )
    return unpacked.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _make_support_lookup(counts: DataFrame) -> Callable:
    """Build a UDF that computes ``n_best`` and ``count_sum`` for ``pairs`` from a broadcast lookup table."""
    lookup = counts.sparkSession.sparkContext.broadcast(
        counts.drop("a_id", "b_id").toArrow().combine_chunks()
    )

    def compute_support(pairs: pa.Array) -> pa.Array:
        indices = pc.index_in(pairs.flatten(), lookup.value["pair"]).to_numpy()
        offsets = arrays.lengths_to_offsets(
            pairs.value_lengths().fill_null(0).to_numpy()
        )
        sums = [
            np.diff(
                arrays.lengths_to_offsets(lookup.value[name].to_numpy()[indices])[
                    offsets
                ]
            )
            for name in ("is_best", "count")
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return F.arrow_udf(compute_support, "n_best long, count_sum long")


def with_support(
    aligned: DataFrame, *, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``pairs`` in a materialized alignment with statistics on their corpus-wide frequency.

    ``n_best`` counts the links whose pair is the most frequent for its B id, including ties. ``count_sum`` is the sum
    of the pair counts over a row's links. Both are 0 for rows without links.

    The vocabularies bound the number of distinct pairs. The bound is much lower for tokens that end at the same byte,
    since one must be a suffix of the other. Falls back to a join if there are too many pairs to broadcast.
    """
    counts = materialize_table(count_pairs(aligned))
    other_cols = [name for name in aligned.columns if name != "pairs"]
    if counts.count() <= max_broadcast_pairs:
        return aligned.withColumn(
            "pairs", _make_support_lookup(counts)("pairs")
        ).select(*other_cols, "pairs.*")

    indexed = materialize_table(
        aligned.withColumn("_row", F.monotonically_increasing_id())
    )
    row_pairs = (
        indexed.selectExpr("_row", "explode(pairs) AS pair")
        .groupBy("_row", "pair")
        .agg(F.count("*").alias("n"))
    )
    agg_exprs = [
        F.expr("sum(IF(is_best, n, 0)) AS n_best"),
        F.expr("sum(n * count) AS count_sum"),
    ]
    support = (
        null_safe_join(row_pairs, counts, ["pair"]).groupBy("_row").agg(*agg_exprs)
    )
    return (
        indexed.join(support, "_row", "left")
        .drop("_row", "pairs")
        .fillna(0, ["n_best", "count_sum"])
    )
