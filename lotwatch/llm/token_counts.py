"""Count tokens using a cache keyed by content digest and tokenizer version digest.

Texts are hashed to digests and joined with the cached counts. Only distinct cache misses are tokenized, and their
counts are appended to the cache. A Bloom filter drops the texts of cache hits before the shuffle, so an incremental
run shuffles little more than its new texts.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import arrays, bloom
from lotwatch.llm.corpus import select_id_and_text, normalize_whitespace
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.journal import committing_writer
from lotwatch.sources.storage import find, materialize_table, generate_unique_name

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
COUNT_SCHEMA = "content_digest binary, n_tokens long"
WORD_BATCH_BYTES = 16 * 1024 * 1024
ENCODE_BATCH_BYTES = 16 * 1024


@dataclass(frozen=True)
class TokenizerModel:
    """A serialized tokenizer and the library that loads it.

    ``by_word`` declares that the tokenizer drops whitespace and encodes each word independently. Texts that differ
    only in whitespace then share a cache entry, and each distinct word is encoded only once per batch.
    """

    library: str
    content: bytes
    by_word: bool = False

    def __post_init__(self):
        if self.by_word:
            words = ["It's", "no", "2024", "test!", "...", "Übermaß"]
            (
                *per_word_counts,
                single_space_count,
                mixed_whitespace_count,
            ) = self.counter()(
                [*words, " ".join(words), "\n" + " \t\n ".join(words) + "  "]
            )
            if not sum(per_word_counts) == single_space_count == mixed_whitespace_count:
                raise ValueError(
                    "This tokenizer's counts depend on white space, so it can't be applied by word."
                )

    @classmethod
    def from_file(cls, path: str | Path, *, by_word: bool = False) -> "TokenizerModel":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        return cls(
            LIBRARY_BY_EXTENSION[Path(path).suffix], Path(path).read_bytes(), by_word
        )

    def version_digest(self) -> str:
        """Return a digest of everything that can affect a count: the file, library version and normalization."""
        config = f"{self.library} {version(self.library)} {self.by_word} "
        return hashlib.sha256(config.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalize whitespace if it can't affect the token count."""
        return normalize_whitespace(text) if self.by_word else text

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a single-threaded per-text token counter that doesn't add special tokens, truncate or pad."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            encoding = tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            return np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            ).tolist()

        return count


def _count_by_text(texts: pa.Array, count: Callable) -> np.ndarray:
    batches = arrays.iter_text_slices(texts, ENCODE_BATCH_BYTES)
    return np.array(
        [
            n
            for batch in batches
            for n in count(batch.to_numpy(zero_copy_only=False).tolist())
        ],
        np.int64,
    )


def _count_by_word(texts: pa.Array, count: Callable) -> np.ndarray:
    words = pc.split_pattern(texts, " ")
    dict_encoded = words.flatten().dictionary_encode()
    cumulative_counts = arrays.lengths_to_offsets(
        _count_by_text(dict_encoded.dictionary, count)[dict_encoded.indices.to_numpy()]
    )
    return np.diff(
        cumulative_counts[arrays.lengths_to_offsets(words.value_lengths().to_numpy())]
    )


def _compute_token_counts(contents: DataFrame, tokenizer: TokenizerModel) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in arrays.coalesce_batches(
            arrays.iter_row_slices(batches), WORD_BATCH_BYTES
        ):
            count = count or tokenizer.counter()
            n_tokens = (_count_by_word if tokenizer.by_word else _count_by_text)(
                batch["text"], count
            )
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": n_tokens}
            )

    return contents.select("content_digest", "text").mapInArrow(
        count_partition_tokens, COUNT_SCHEMA
    )


@dataclass(frozen=True)
class TokenCountCache:
    """Token counts stored in one directory per tokenizer version and run. Only committed runs are read."""

    spark: SparkSession
    folder: str

    def counts(self, tokenizer: TokenizerModel) -> DataFrame:
        """Return ``content_digest`` and ``n_tokens``, deduplicated in case two runs wrote the same entry."""
        success_markers = find(
            self.spark, f"{self.folder}/{tokenizer.version_digest()}", "*/_SUCCESS"
        )
        if not success_markers:
            return (
                self.spark.range(0)
                .selectExpr("CAST(NULL AS binary) AS content_digest", "id AS n_tokens")
                .limit(0)
            )
        return (
            self.spark.read.schema(COUNT_SCHEMA)
            .parquet(*(marker.removesuffix("/_SUCCESS") for marker in success_markers))
            .distinct()
        )

    def append(self, tokenizer: TokenizerModel, counts: DataFrame) -> None:
        """Append new counts to the cache."""
        committing_writer(counts).parquet(
            f"{self.folder}/{tokenizer.version_digest()}/{generate_unique_name()}"
        )


def _with_content_digest(texts: DataFrame, tokenizer: TokenizerModel) -> DataFrame:
    normalized = texts.withColumn("text", tokenizer.normalised(F.col("text")))
    return normalized.withColumn("content_digest", F.unhex(F.sha2("text", 256)))


def _likely_misses(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Prefilter texts without a shuffle, using a Bloom filter on ``key``, the hash of one raw text per cache miss."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        bloom.build(misses.select("key"))
    )

    @F.arrow_udf("boolean")
    def may_be_missing(keys: pa.Array) -> pa.Array:
        return pa.array(
            bloom.might_contain(bloom_filter.value, keys.to_numpy().view(np.uint64))
        )

    return texts.filter(may_be_missing("key"))


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerModel, cache_dir: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, and whether the count was already ``cached``.

    Special token strings within a text get the tokenizer library's default handling. A null text is treated as
    empty. Duplicate rows and rows without an id are counted like any other.
    """
    cache = TokenCountCache(documents.sparkSession, cache_dir)
    texts = select_id_and_text(documents).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes", "xxhash64(text) AS key"
    )
    keys = materialize_table(_with_content_digest(texts, tokenizer).drop("text"))

    lookup_keys = keys.groupBy("content_digest").agg(F.min("key").alias("key"))
    misses = materialize_table(
        lookup_keys.join(cache.counts(tokenizer), "content_digest", "left_anti")
    )
    if not misses.isEmpty():
        candidates = _with_content_digest(
            _likely_misses(texts, misses), tokenizer
        ).select("content_digest", "text")
        uncached_texts = candidates.dropDuplicates(["content_digest"]).join(
            misses, "content_digest", "left_semi"
        )
        cache.append(tokenizer, _compute_token_counts(uncached_texts, tokenizer))

    cached_counts = cache.counts(tokenizer).join(
        misses.withColumnRenamed("key", "missed"), "content_digest", "left"
    )
    joined = null_safe_join(keys, cached_counts, ["content_digest"], "left")
    return joined.select(
        "doc_id", "n_bytes", "n_tokens", F.isnull("missed").alias("cached")
    )
