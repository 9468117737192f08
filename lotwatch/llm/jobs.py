"""Job entry points for the corpus operators. Each takes a SparkSession and a data folder and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import alignment, bpe, toxicity
from lotwatch.llm.corpus import read_table, normalize_whitespace, tokenizer_file
from lotwatch.llm.decontamination import flag_contaminated
from lotwatch.llm.exact_dedup import find_exact_duplicates
from lotwatch.llm.html_text import extract_main_text
from lotwatch.llm.merkle import build_manifest
from lotwatch.llm.near_dedup import SimilarityConfig, find_near_duplicates
from lotwatch.llm.pseudonyms import pseudonymise
from lotwatch.llm.substrings import remove_repeated_passages
from lotwatch.llm.suffix_dedup import remove_repeated_bytes
from lotwatch.llm.token_bytes import ByteTokenizer
from lotwatch.llm.token_counts import TokenizerModel, count_tokens
from lotwatch.sources.storage import materialize_table, resolve_output_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 2048
FOLDS = 5
# Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.lotwatch.pseudonymSecret"
DEMO_KEY = "a public key for trial runs only"


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    kept_sha256 = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def encode_and_decode(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and the token ``ids``."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_file(RANKS_FILE, tokenizer_folder))
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    groups_df = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(
    spark: SparkSession, folder: str, *, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def _pseudonymise_corpus(
    spark: SparkSession, folder: str, key: str | None
) -> DataFrame:
    if not key:
        raise ValueError(
            f"Set {PSEUDONYM_KEY_CONF} to a secret key: whoever knows the key can undo the pseudonyms."
        )
    pseudonymised_df = pseudonymise(
        read_table(spark, folder, "documents"), key.encode()
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced"), "spans"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in every document with pseudonyms. Requires a key in ``spark.lotwatch.pseudonymSecret``."""
    return _pseudonymise_corpus(spark, folder, spark.conf.get(PSEUDONYM_KEY_CONF, None))


def pseudonym_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ``pseudonymised_documents`` with a public demo key. Anyone can reverse it, so it doesn't protect PII."""
    return _pseudonymise_corpus(spark, folder, DEMO_KEY)


def document_token_counts(
    spark: SparkSession,
    folder: str,
    *,
    cache: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Count the tokens in each document. Pass a ``cache`` folder to reuse the counts in later runs."""
    tokenizer = TokenizerModel.from_file(
        tokenizer_file(COUNTING_TOKENIZER_FILE, tokenizer_folder), by_word=True
    )
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer,
        resolve_output_folder(spark, cache),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a classifier trained without the labels of the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(
        documents, read_table(spark, folder, "labels").filter(~_is_holdout())
    )
    scores = toxicity.score_documents(documents, model)
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and return byte counts and a digest of the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(read_table(spark, folder, "documents"))
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the aligned pairs are."""
    a, b = (
        ByteTokenizer.from_file(tokenizer_file(name, tokenizer_folder))
        for name in ALIGNED_TOKENIZER_FILES
    )
    count_columns = ("n_a", "n_b", "n_groups", "n_links")
    documents = read_table(spark, folder, "documents")
    aligned_df = alignment.align(
        documents,
        a,
        b,
        ending_together=True,
        columns=(*count_columns, "pairs", "groups"),
    )
    groups_sha256 = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    pairs_df = materialize_table(
        aligned_df.select("doc_id", *count_columns, "pairs", groups_sha256)
    )
    return alignment.with_support(pairs_df).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf digest and its Merkle inclusion proof for the corpus root."""
    return build_manifest(read_table(spark, folder, "documents"))


JOBS = (
    repeated_passage_removal,
    bpe_round_trip,
    exact_duplicates,
    near_duplicates,
    page_texts,
    benchmark_contamination,
    pseudonym_preview,
    document_token_counts,
    toxicity_scores,
    repeated_byte_removal,
    tokenizer_alignment,
    corpus_manifest,
)
