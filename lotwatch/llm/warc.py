"""Convert ARC records to WARC 1.1, and read and write WARC files.

ARC has no record IDs, record types or digests, so they are derived deterministically from the records themselves.
A retried task therefore writes identical bytes.
"""

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.arc import read_arc
from lotwatch.llm.archive_files import (
    read_declared_bytes,
    read_records,
    split_http,
    write_gzip_members,
)
from lotwatch.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    null_safe_join,
)
from lotwatch.sources.storage import materialize_table

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each record column to its standard WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
HEADER_TO_COLUMN = {header.lower(): column for column, header in HEADERS.items()}
RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in HEADERS),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _bytes_or_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(b""))


def _content_block() -> Column:
    return F.concat(_bytes_or_empty("http_head"), _bytes_or_empty("payload"))


def _record_id() -> Column:
    """Build a version 5 UUID from the record's location, ``file#offset``."""
    location = F.concat_ws("#", "file", "offset").cast("binary")
    sha1_hex = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), location))
    variant = F.translate(F.substring(sha1_hex, 17, 1), "0123456789abcdef", "89ab" * 4)
    with_variant = F.overlay(sha1_hex, variant, 17)
    return F.regexp_replace(
        with_variant, "(.{8})(.{4}).(.{3})(.{4})(.{12}).+", "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _warc_date() -> Column:
    """Convert ARC's ``yyyyMMddHHmmss`` timestamp (UTC, possibly truncated) to the WARC date format."""
    iso_date = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        UNKNOWN_DATE
    )


def _convert_arc_records(records: DataFrame, precedence: Column | None) -> DataFrame:
    is_corrupt = F.isnotnull("problem")
    is_file_header = F.col("url").startswith("filedesc://")
    is_response = F.octet_length("http_head") > 0
    error_report = F.format_string(
        "source: %s\r\noffset: %s\r\nproblem: %s\r\n", "file", "offset", "problem"
    ).cast("binary")
    payload = F.when(is_corrupt, error_report).otherwise(_bytes_or_empty("payload"))
    capture_type = F.when(is_response, "response").otherwise("resource")
    record_type = (
        F.when(is_corrupt, "metadata")
        .when(is_file_header, "warcinfo")
        .otherwise(capture_type)
    )
    declared_type = F.coalesce(
        F.nullif("content_type", F.lit("no-type")), F.lit("application/octet-stream")
    )
    content_type = F.when(is_corrupt, "application/warc-fields").when(
        is_response, "application/http;msgtype=response"
    )
    return records.select(
        record_type.alias("record_type"),
        _record_id().alias("record_id"),
        _warc_date().alias("date"),
        F.when(~is_file_header, F.replace("url", F.lit(" "), F.lit("%20"))).alias(
            "url"
        ),
        F.when(~is_file_header & (F.col("ip") != "0.0.0.0"), F.col("ip")).alias("ip"),
        F.when(record_type.isin("response", "resource"), _digest(payload)).alias(
            "payload_digest"
        ),
        content_type.otherwise(declared_type).alias("content_type"),
        _bytes_or_empty("http_head").alias("http_head"),
        payload.alias("payload"),
        (_warc_date() if precedence is None else precedence).alias("precedence"),
    )


def to_warc(
    records: DataFrame,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ``read_arc`` row to a WARC record with the ``HEADERS`` columns, ``http_head`` and ``payload``.

    File headers become ``warcinfo``, HTTP responses ``response``, other content ``resource``, and corruption reports
    ``metadata``. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps
    its payload and the rest become ``revisit`` records that refer to it. Duplicates are ranked in ascending order of
    date, or of ``precedence`` (nulls last) if given, with the record ID as tiebreaker. Null payloads become empty, and
    invalid dates become ``UNKNOWN_DATE``.

    Grouping uses only digests. Payloads are shuffled only if the lookup table of duplicates is too large to broadcast.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    converted = _convert_arc_records(records, precedence).withColumn(
        "shared", F.when(is_eligible, F.col("payload_digest"))
    )
    first_record = F.min(
        F.struct(F.isnull("precedence"), "precedence", "record_id", "url", "date")
    )
    by_payload = converted.groupBy("shared").agg(
        first_record.alias("original"), F.count("shared").alias("copies")
    )
    originals = materialize_table(
        by_payload.filter("copies > 1").select("shared", "original")
    )
    estimated_bytes = (
        originals.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )

    # Give ineligible records a unique join key to avoid skew; null keys would all land in one partition.
    keyed = converted.withColumn("shared", F.coalesce("shared", "record_id"))
    joined = null_safe_join(
        keyed, broadcast_if_small(originals, estimated_bytes), ["shared"], "left"
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    deduplicated = joined.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "refers_to": F.when(is_revisit, F.col("original.record_id")),
            "refers_to_url": F.when(is_revisit, F.col("original.url")),
            "refers_to_date": F.when(is_revisit, F.col("original.date")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    return deduplicated.withColumn("block_digest", _digest(_content_block())).select(
        *RECORD_SCHEMA.names
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records as ``.warc.gz`` files to a new directory, omitting null headers and line breaks in header values."""
    values = {
        header: F.translate(column, "\r\n", "") for column, header in HEADERS.items()
    }
    values["Content-Length"] = F.octet_length(_content_block()).cast("string")
    lines = [F.concat(F.lit(f"{header}: "), value) for header, value in values.items()]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    blank_line = F.lit(b"\r\n\r\n")
    write_gzip_members(
        records,
        F.concat(warc_header, blank_line, _content_block(), blank_line),
        output_dir,
        "warc",
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        offset, fields, name = stream.tell() - len(version_line), {}, ""
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one is due")
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and fields:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        block = read_declared_bytes(stream, int(fields["content-length"]))
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        header_values = {
            column: fields.get(header) for header, column in HEADER_TO_COLUMN.items()
        }
        yield {
            **header_values,
            "offset": offset,
            "http_head": http_head,
            "payload": payload,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under a path, returning ``file``, ``offset``, the ``to_warc`` columns and ``problem``.

    A block that doesn't match its SHA-256 digest is returned with ``problem`` set. If a file is corrupt or truncated,
    the records before that point are kept, and an extra row reports the error.
    """
    records = read_records(spark, path, _parse_records, RECORD_SCHEMA)
    digest_mismatch = F.col("block_digest").rlike("^sha256:[0-9a-f]{64}$") & (
        F.col("block_digest") != _digest(_content_block())
    )
    return records.withColumn(
        "problem",
        F.coalesce(
            "problem", F.when(digest_mismatch, "the block doesn't match its digest")
        ),
    )


def convert_arc(
    spark: SparkSession, arc_path: str, output_dir: str, **options
) -> DataFrame:
    """Convert the ARC files under a path to WARC and return the written records. ``options`` are passed to ``to_warc``."""
    write_warc(to_warc(read_arc(spark, arc_path), **options), output_dir)
    return read_warc(spark, output_dir)


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """Return the ``key``, ``record_type``, and full payload size and SHA-256 of each response and revisit.

    A revisit takes its size and digest from the original response, whose key is returned as ``refers_to``; all three are
    null if that response is missing. Keys needn't be unique. A record with a ``problem`` raises an error.
    """
    is_valid = F.col("problem").isNull()
    record_type = F.when(is_valid, F.col("record_type")).otherwise(
        F.raise_error(F.concat_ws(": ", "file", "problem"))
    )
    summaries = records.select(
        key.alias("key"),
        record_type.alias("record_type"),
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    captures = materialize_table(summaries).filter(
        "record_type IN ('response', 'revisit')"
    )
    responses = (
        captures.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("key", "original")
    )
    resolved = null_safe_join(
        captures.select("key", "record_type", "response_id"),
        responses,
        ["response_id"],
        "left",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "key", "payload_bytes", "payload_digest", "record_type", refers_to
    )
