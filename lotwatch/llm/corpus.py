"""Corpus table readers, plus column expressions and filters shared across operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from lotwatch.session import limit_arrow_batches
from lotwatch.sources.storage import materialize_table, generate_unique_name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from a data directory.

    These rows are large, and several copies of each batch exist outside the JVM heap while Python processes it, so
    a small Arrow batch size is set unless the session already configures one.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def _filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = f"id_{generate_unique_name()}"
    lookup_df = broadcast_if_small(
        ids.select(F.col("doc_id").alias(join_key)), ids.count() * ROW_OVERHEAD_BYTES
    )
    return documents.join(lookup_df, F.col("doc_id") == F.col(join_key), how)


def semi_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``ids``.

    If its row count is small, ``ids`` is broadcast to avoid shuffling the text.
    """
    return _filter_by_id(documents, ids, "left_semi")


def anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, the complement of ``semi_join_ids``."""
    return _filter_by_id(documents, ids, "left_anti")


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` marks as ``kept``, with all columns, deduplicated by ``doc_id``."""
    by_id = decisions.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_decisions = by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_repeated = materialize_table(
        doc_decisions.filter("NOT kept OR n_rows > 1")
    )
    unique_docs = anti_join_ids(documents, dropped_or_repeated)
    repeated_ids = dropped_or_repeated.filter("kept")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            semi_join_ids(documents, repeated_ids).dropDuplicates(["doc_id"])
        )
    )
