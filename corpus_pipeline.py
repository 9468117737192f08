"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialized
as Parquet on shared storage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm import toxicity
from lotwatch.llm.corpus import read_table
from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.exact_dedup import drop_exact_duplicates
from lotwatch.llm.jobs import encode_and_decode
from lotwatch.llm.near_dedup import drop_near_duplicates
from lotwatch.sources.storage import materialize_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Only one null or blank document is kept."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a round-trip digest for validation. Null and empty texts yield no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty input table produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
