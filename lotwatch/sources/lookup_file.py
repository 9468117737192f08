"""Reader for the legacy lookup file, an append-only Windows-1251 CSV of links and contacts.

Fields may contain line breaks, so Spark's CSV reader would read the whole file in one task. This reader splits it into
byte ranges like plain text. Only a line with an odd number of quotes, a *toggle*, opens or closes a multiline field. A
cumulative toggle count across splits determines whether each line is inside a quoted field, and if so in which record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions.text import first_match, number, or_default
from lotwatch.operators.joins import broadcast_if_small, measure_size_bytes
from lotwatch.sources.sheets import CSV_OPTIONS, SheetError
from lotwatch.sources.storage import materialize_table

# Spark doesn't support Windows-1251. Decode as Latin-1 to preserve every byte, then translate
# characters 128-255 to their Windows-1251 equivalents.
PASSTHROUGH_ENCODING = "ISO-8859-1"
PASSTHROUGH_CHARACTERS = bytes(range(128, 256)).decode(PASSTHROUGH_ENCODING)
CP1251_CHARACTERS = bytes(range(128, 256)).decode("cp1251", errors="replace")
ENDS_IN_QUOTED_CELL = r'(?:\A|,)"(?:[^"]++|"")*+\z'


def _read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split offset and a per-task ``running`` toggle count.

    The result is materialized because a second scan might split the file differently.
    """

    def count_toggles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            toggles = (
                pc.count_substring(batch["text"], '"').to_numpy().astype(np.int64) % 2
            )
            running_counts = pa.array(total + np.cumsum(toggles))
            total += toggles.sum()
            yield batch.append_column("toggles", pa.array(toggles)).append_column(
                "running", running_counts
            )

    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("piece"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
        F.decode(F.col("value").cast("binary"), PASSTHROUGH_ENCODING).alias("text"),
    )
    schema = "piece string, offset bigint, line bigint, text string, toggles bigint, running bigint"
    return materialize_table(lines_df.mapInArrow(count_toggles, schema))


def _add_toggle_counts(lines_df: DataFrame) -> DataFrame:
    """Add the toggle count ``before`` each line in its file, the file total (``in_piece``) and an ``is_header`` flag."""
    file_window = Window.partitionBy("piece")
    splits_df = lines_df.groupBy("piece", "offset").agg(
        F.sum("toggles").alias("toggles"),
        F.max("running").alias("running"),
        F.min("line").alias("first_line"),
    )
    window_columns = {
        "shift": F.sum("toggles").over(file_window.orderBy("offset"))
        - F.col("running"),
        "in_piece": F.sum("toggles").over(file_window),
    }
    splits_df = materialize_table(
        splits_df.withColumns(window_columns).drop("toggles", "running")
    )
    joined_df = lines_df.join(
        broadcast_if_small(splits_df, measure_size_bytes(splits_df, "piece")),
        ["piece", "offset"],
    )
    return joined_df.withColumns(
        {
            "before": F.expr("running + shift - toggles"),
            "is_header": F.expr("offset = 0 AND line = first_line"),
        }
    )


def _records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records, each positioned at its first line. Only multiline records are shuffled."""
    opens_quote = F.expr("toggles = 1 AND before % 2 = 0")
    is_malformed = ~F.col("text").rlike(ENDS_IN_QUOTED_CELL) | F.expr(
        "before + 1 = in_piece"
    )
    if bad_line := lines_df.filter(opens_quote & is_malformed).first():
        raise SheetError(
            f"{bad_line.piece} has a quote that opens no cell or is never closed, after byte {bad_line.offset}."
        )

    is_single_line = F.expr("toggles = 0 AND before % 2 = 0")
    position = F.struct("offset", "line").alias("place")
    lines_by_record = lines_df.filter(~is_single_line).groupBy(
        "piece", F.expr("before div 2").alias("record")
    )
    record_lines_df = lines_by_record.agg(
        F.sort_array(F.collect_list(F.struct(position, "is_header", "text"))).alias(
            "lines"
        )
    )
    multiline_df = record_lines_df.selectExpr(
        "piece",
        "lines[0].place",
        "lines[0].is_header",
        "array_join(lines.text, char(10))",
    )
    return (
        lines_df.filter(is_single_line)
        .select("piece", position, "is_header", "text")
        .union(multiline_df)
    )


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the file, or a folder of numbered part files, as ``link``, ``contact`` and ``seq`` (the file order).

    Part files are ordered by the first number in their names, and each starts with a header. Empty lines are skipped.
    An unbalanced quote would merge all subsequent records into one, so it raises ``SheetError``.
    """
    records_df = _records(
        _add_toggle_counts(_read_lines_with_offsets(spark, path))
    ).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    file_name = F.url_decode(F.substring_index("piece", "/", -1))
    seq = F.struct(
        number(first_match(file_name, "[0-9]+")).alias("piece_no"),
        file_name.alias("piece_name"),
        "place",
    )
    parsed_fields = F.from_csv(
        "text", "link string, contact string", CSV_OPTIONS
    ).alias("cells")
    decoded_columns = [
        F.translate(
            or_default(f"cells.{name}", ""), PASSTHROUGH_CHARACTERS, CP1251_CHARACTERS
        ).alias(name)
        for name in ("link", "contact")
    ]
    return (
        records_df.filter("NOT is_header AND text != ''")
        .select(seq.alias("seq"), parsed_fields)
        .select("seq", *decoded_columns)
    )
