"""Distributed byte-level BPE that deduplicates words through a global shuffle.

1. Texts are split into pre-tokens, referred to here as words. Each block of documents produces a layout, which maps
   positions to words, and encoding requests for its distinct words.
2. Requests are shuffled by word, so each distinct word in the corpus is encoded once, by a single task.
3. The token ids are shuffled back, joined to the block's layout and reassembled by position.

Each block requests a word only once, which limits skew from frequent words. Decoding joins the ids to the token-byte
lookup table, which is broadcast because its size is bounded by the vocabulary.
"""

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.llm.corpus import select_id_and_text
from lotwatch.llm.parcels import pack, unpack
from lotwatch.operators.joins import get_shuffle_partitions
from lotwatch.sources.storage import materialize_table

# Pre-tokenization pattern for the 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 32 * 1024 * 1024
POSITIONS_PER_BATCH = 250_000
LETTER_PLANES_END = 0x40000

# ``parcel`` is the serialized payload: a block's words or token ids for one bucket, or its layout in ``LAYOUT_BUCKET``.
MESSAGE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int32()), ("parcel", pa.binary())]
)
MESSAGE_DDL = "block long, bucket int, parcel binary"
LAYOUT_BUCKET = -1
LAYOUT_DTYPES = (np.int64, bool, np.int32, np.int32, np.uint8, np.int32)
# Sentinel bytes in a layout: LISTED means the next overflow slot, and LONE the next word that occurs only once.
LISTED, LONE = 254, 255
ENCODED_DDL = "doc_id long, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by id, with nulls for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )


def _to_message_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(MESSAGE_SCHEMA)))


def _compress_slots(
    slots: np.ndarray, n_recurring: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode slots as one byte per position plus an overflow array. Singleton words must appear in slot order."""
    slot_bytes = np.where(slots < n_recurring, np.minimum(slots, LISTED), LONE).astype(
        np.uint8
    )
    return slot_bytes, slots[slot_bytes == LISTED]


def _decompress_slots(
    slot_bytes: np.ndarray, overflow: np.ndarray, n_slots: int
) -> np.ndarray:
    slots = slot_bytes.astype(np.int32)
    singletons = np.flatnonzero(slot_bytes == LONE)
    slots[slot_bytes == LISTED], slots[singletons] = overflow, np.arange(
        n_slots - len(singletons), n_slots
    )
    return slots


def _dictionary_encode_words(
    block: pa.Table,
) -> tuple[pa.Array, np.ndarray, pa.DictionaryArray]:
    """Return a block's document ids, per-document word counts and dictionary-encoded words."""
    # The system memory pool releases the large hash table immediately, whereas Arrow's default pool would retain it.
    coded = pc.dictionary_encode(
        pc.list_flatten(block["words"]), memory_pool=pa.system_memory_pool()
    )
    return (
        block["doc_id"].combine_chunks(),
        pc.list_value_length(block["words"]).to_numpy(),
        coded.combine_chunks(),
    )


def _assign_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word to a bucket. The assignment is consistent across blocks."""
    buckets = [np.empty(0, np.int32)]
    for data, lengths in map(arrays.to_buffers, arrays.iter_text_slices(words)):
        buckets.append(
            (
                arrays.span_hashes(
                    data, arrays.lengths_to_offsets(lengths)[:-1], lengths
                )
                % n_buckets
            ).astype(np.int32)
        )
    return np.concatenate(buckets)


def _build_layout_and_requests(
    doc_ids: pa.Array, n_words: np.ndarray, coded: pa.DictionaryArray, n_buckets: int
) -> list[tuple[int, bytes]]:
    """Serialize a block's layout and encoding requests as ``(bucket, payload)`` pairs.

    Distinct words are assigned slots in descending frequency order, so most positions have a small slot index.
    """
    codes = coded.indices.to_numpy()
    frequencies = np.bincount(codes)
    by_frequency = np.argsort(-frequencies, kind="stable")
    positions = _compress_slots(
        np.argsort(by_frequency).astype(np.int32)[codes],
        np.count_nonzero(frequencies > 1),
    )
    buckets = _assign_buckets(coded.dictionary, n_buckets)[by_frequency]

    null_id_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    messages = [
        (
            LAYOUT_BUCKET,
            pack(
                doc_ids.fill_null(0).to_numpy(),
                null_id_mask,
                n_words,
                buckets,
                *positions,
            ),
        )
    ]
    order = np.argsort(buckets, kind="stable")
    for start, end in arrays.runs(buckets[order]):
        data, lengths = arrays.to_buffers(
            coded.dictionary.take(by_frequency[order[start:end]])
        )
        messages.append(
            (int(buckets[order[start]]), pack(data, lengths.astype(np.int32)))
        )
    return messages


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches tiktoken, which treats letters newer than its Unicode version as symbols."""
    letters = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(LETTER_PLANES_END))))
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    symbols = tiktoken.Encoding(
        "symbols",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    unknown_letters = frozenset(symbols.decode(symbols.encode_ordinary(letters)))
    replacements = dict.fromkeys(map(ord, unknown_letters), "\N{REPLACEMENT CHARACTER}")
    splitter = regex.compile(pattern)

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or unknown_letters.isdisjoint(text):
            return splitter.findall(text)
        return [
            text[match.start() : match.end()]
            for match in splitter.finditer(text.translate(replacements))
        ]

    return pretokenize


def _pretokenize_blocks(
    texts: DataFrame, pattern: str, n_buckets: int, block_bytes: int
) -> DataFrame:
    pretokenize = _make_pretokenizer(pattern)

    def split_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pa.array(
            [pretokenize(text) for text in batch["text"].to_pylist()],
            pa.list_(pa.string()),
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "words": words})

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chained maps release a block's words as soon as they are consumed; a loop variable would keep them in memory.
        blocks = map(
            _dictionary_encode_words,
            arrays.iter_blocks(
                map(split_words, arrays.iter_row_slices(batches)), block_bytes
            ),
        )
        packed_blocks = starmap(
            partial(_build_layout_and_requests, n_buckets=n_buckets), blocks
        )
        for block_id, messages in enumerate(
            packed_blocks, TaskContext.get().partitionId() << 32
        ):
            pa.default_memory_pool().release_unused()
            yield _to_message_batch((block_id, *message) for message in messages)

    return texts.mapInArrow(build_messages, MESSAGE_DDL)


def _encode_distinct(
    requests: DataFrame, vocabulary: Vocabulary, n_buckets: int
) -> DataFrame:
    """Encode the words in each request as token ids. Each task caches the distinct words of one bucket."""
    ranks = requests.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding(
            "whole words",
            pat_str=r"[\s\S]+",
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        cache: dict[str, bytes] = {}

        def encode_request(request: bytes) -> bytes:
            words = arrays.from_buffers(*unpack(request, [np.uint8, np.int32])).cast(
                pa.large_string()
            )
            words = words.to_numpy(zero_copy_only=False).tolist()
            for word in words:
                if word not in cache:
                    cache[word] = np.array(
                        encoder.encode_ordinary(word), np.int32
                    ).tobytes()
            data, lengths = arrays.to_buffers(
                pa.array([cache[word] for word in words], pa.large_binary())
            )
            return pack(data.view(np.int32), (lengths // 4).astype(np.int32))

        for batch in batches:
            rows = arrays.iter_tuples([batch], *MESSAGE_SCHEMA.names)
            yield _to_message_batch(
                (block_id, bucket, encode_request(request))
                for block_id, bucket, request in rows
            )

    return requests.repartitionById(n_buckets, "bucket").mapInArrow(
        encode_partition, MESSAGE_DDL
    )


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids. Expects each block's layout first, then its responses in bucket order."""
    for _, rows in groupby(
        arrays.iter_tuples(batches, "block", "parcel"), itemgetter(0)
    ):
        layout, *responses = map(itemgetter(1), rows)
        doc_ids, null_id_mask, n_words, buckets, *positions = unpack(
            layout, LAYOUT_DTYPES
        )
        slots = _decompress_slots(*positions, len(buckets))
        unpacked = [
            np.empty((2, 0), np.int32),
            *(unpack(response, [np.int32, np.int32]) for response in responses),
        ]
        ids, n_ids = map(np.concatenate, zip(*unpacked))
        slot_to_response = np.argsort(np.argsort(buckets, kind="stable"))
        id_offsets = arrays.lengths_to_offsets(n_ids)[slot_to_response]
        n_ids = n_ids[slot_to_response]

        word_offsets = arrays.lengths_to_offsets(n_words)
        for start, end in arrays.cuts(n_words, POSITIONS_PER_BATCH):
            batch_slots = slots[word_offsets[start] : word_offsets[end]]
            offsets = arrays.lengths_to_offsets(n_ids[batch_slots])[
                word_offsets[start : end + 1] - word_offsets[start]
            ]
            tokens = pa.ListArray.from_arrays(
                offsets,
                ids[arrays.concat_ranges(id_offsets[batch_slots], n_ids[batch_slots])],
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:end], mask=null_id_mask[start:end]
                    ),
                    "ids": tokens,
                }
            )


def _encode_blocks(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Return each block's layout and encoding responses, colocated in one partition and sorted by bucket."""
    n_partitions = get_shuffle_partitions(documents)
    # Materialize so that layouts and requests come from the same blocks even if a task is retried.
    blocks = materialize_table(
        _pretokenize_blocks(
            select_id_and_text(documents), vocabulary.pattern, n_partitions, block_bytes
        )
    )
    responses = _encode_distinct(
        blocks.filter(F.col("bucket") != LAYOUT_BUCKET), vocabulary, n_partitions
    )
    colocated = (
        blocks.filter(F.col("bucket") == LAYOUT_BUCKET)
        .union(responses)
        .repartition(n_partitions, "block")
    )
    return colocated.sortWithinPartitions("block", "bucket")


def _join_token_bytes(id_lists: pa.Array, lookup: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = lookup.take(pa.array(ids, mask=(ids < 0) | (ids >= len(lookup))))
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    tokens_by_row = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
    return pc.binary_join(tokens_by_row, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning ``doc_id`` and the token ``ids``.

    Null or empty text produces an empty list. Duplicate rows and rows with a null id are encoded like any other.
    """
    return _encode_blocks(documents, vocabulary, block_bytes).mapInArrow(
        _reassemble, ENCODED_DDL
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the binary column ``decoded``. Cast it to a string to get the text.

    The result is null if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """
    lookup = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        row_ranges = arrays.cuts(
            id_lists.value_lengths().fill_null(0).to_numpy(), POSITIONS_PER_BATCH
        )
        return pa.concat_arrays(
            [
                _join_token_bytes(id_lists[start:end], lookup.value)
                for start, end in row_ranges
            ]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode and decode in the same tasks, which avoids transferring the ids from the JVM to Python a second time.

    Also adds ``ids_sha256``, the checksum of the ids as little-endian 32-bit integers.
    """
    lookup = documents.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble(batches):
            checksums = [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch["ids"]
            ]
            decoded = _join_token_bytes(batch["ids"], lookup.value)
            yield batch.append_column("decoded", decoded).append_column(
                "ids_sha256", pa.array(checksums)
            )

    blocks = _encode_blocks(documents, vocabulary, block_bytes)
    return blocks.mapInArrow(
        reassemble_and_decode, f"{ENCODED_DDL}, decoded binary, ids_sha256 string"
    )
