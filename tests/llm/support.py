"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import run_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor blocks bucket count decoded digest group group_size ids indexed keep_id kept labels lead n_tokens n_words"
    " new payload result score shard similarity size slot spans toxic"
).split()
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "a b c\x1fd\x85e",
    "nul\x00inside 😀 é é Ж İ ß",
    "x" * 20_000,
]


def words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubrstn")
    return [
        str(rng.randrange(vocabulary) * 7919).translate(digits_to_letters)
        for _ in range(count)
    ]


def prose(seed: int, count: int, vocabulary: int = 50_000) -> str:
    return " ".join(words(seed, count, vocabulary))


def frame(spark: SparkSession, partitions: int = 3, **columns: pa.Array) -> DataFrame:
    """Build a DataFrame from the given columns, adding extras that collide with the operators' internal names."""
    table = pa.table(columns)
    df = spark.createDataFrame(table).repartition(partitions)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in columns
        ),
    )


def make_documents(
    spark: SparkSession,
    rows: list[tuple],
    partitions: int = 3,
    id_column: str = "doc_id",
) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return frame(spark, partitions, **{id_column: ids, "text": texts})


def run_reference_sql(data_dir: Path | str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return run_sql(connection, sql)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of ``collect_sorted_values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
