"""Read and write files with one gzip member per record, such as web archives.

Writes use Spark's text sink, so a failed task leaves no partial file. For reads, Spark lists the files and assigns them
to tasks by size. Each task streams its files and buffers only a few records at a time, regardless of file size. On
filesystems outside ``STREAMED_SCHEMES``, Spark loads each file in full instead, which limits files to 2 GB.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwatch.llm import arrays
from lotwatch.sources.locations import Location
from lotwatch.sources.storage import find, qualify_path, rename

GZIP_MAGIC = b"\x1f\x8b"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
BLANK_LINE = re.compile(rb"\n\r?\n")
BATCH_BYTES = 4 * 1024 * 1024
RECORD_OVERHEAD_BYTES = 512
READ_BYTES = 16 * 1024 * 1024
# Filesystem schemes that a task can open directly using the session's configuration.
STREAMED_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:")
GLOB_SUFFIX_PATTERN = re.compile(r"/[^/]*[*?\[{\\].*")


def _encode_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the trailing zero byte that the text writer adds back as its line separator.

    A member ends with the high byte of its uncompressed size. If that byte is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + EMPTY_MEMBER if member[-1] else member)[:-1]


def write_gzip_members(
    rows: DataFrame, record: Column, output_dir: str, extension: str, *, level: int = 1
) -> None:
    """Write each row's binary ``record`` as a gzip member, one file per task. ``output_dir`` must not exist yet."""

    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_gzip_member(record.as_py(), level) for record in records],
            pa.binary(),
        )

    rows.select(compress(record).cast("string")).write.option(
        "compression", "none"
    ).text(output_dir, lineSep="\0")
    for path in find(rows.sparkSession, output_dir, "part-*.txt"):
        rename(rows.sparkSession, path, f"{path.removesuffix('.txt')}.{extension}.gz")


def read_declared_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, to avoid preallocating memory based on an untrusted header."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, READ_BYTES)))
        if not chunks[-1]:
            raise EOFError(
                f"a record declares {length} bytes, but only {length - remaining} follow"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = BLANK_LINE.search(block)
    return (
        (block[: blank_line.end()], block[blank_line.end() :])
        if blank_line
        else (block, b"")
    )


def _split_path(path: str) -> list[str]:
    return [part for part in path.split("/") if part]


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields: pa.Schema,
) -> DataFrame:
    """Read records from all plain or gzipped files under ``path``.

    Valid records have their source ``file`` and a null ``problem``. A truncated or corrupt file produces an additional
    row with the ``offset`` of the failure and the error message in ``problem``.
    """
    schema = pa.schema(
        [
            ("file", pa.string()),
            ("offset", pa.int64()),
            *fields,
            ("problem", pa.string()),
        ]
    )
    root = GLOB_SUFFIX_PATTERN.sub("/", qualify_path(spark, path))
    location = Location.of(spark, root)
    can_stream = location.path.startswith(STREAMED_SCHEMES)

    def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
        if can_stream:
            fs, base_dir = location.open()
            for (file,) in arrays.iter_tuples(batches, "path"):
                with fs.open_input_file(
                    "/".join([base_dir, *_split_path(file)[len(_split_path(root)) :]])
                ) as source:
                    yield file, source
        else:
            for file, content in arrays.iter_tuples(
                batches, "path", "content", at_once=1
            ):
                yield file, io.BytesIO(content)

    def iter_records(source: BinaryIO) -> Iterator[dict]:
        buffered = io.BufferedReader(source, BATCH_BYTES)
        offset = 0
        stream = (
            gzip.GzipFile(fileobj=buffered, mode="rb")
            if buffered.peek().startswith(GZIP_MAGIC)
            else buffered
        )
        try:
            for record in parse(stream):
                yield record
                offset = stream.tell()
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"offset": offset, "problem": str(error)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file, source in open_files(batches):
            for record in iter_records(source):
                rows.append({"file": file, **record})
                size += len(record.get("payload", b"")) + RECORD_OVERHEAD_BYTES
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(["path"] if can_stream else ["path", "content"]).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
