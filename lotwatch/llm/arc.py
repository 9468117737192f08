"""Reader for ARC, the web archive format that preceded WARC.

A record consists of a header line, a body of the declared length, and a line feed. The first record in a file,
``filedesc://``, specifies the format version, which determines the header fields.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm.archive_files import read_declared_bytes, read_records, split_http

# Header patterns for versions 1 and 2. Legacy crawlers left spaces in URLs and media types, and truncated dates.
LEADING_FIELDS = r"(?P<url>[a-zA-Z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
VERSION_2_FIELDS = r"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<position>\d+|-) (?P<filename>\S+)"
HEADER_LINES = {
    1: re.compile(rf"{LEADING_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{LEADING_FIELDS} {VERSION_2_FIELDS} (?P<length>\d{{1,18}})", re.ASCII
    ),
}
TEXT_FIELDS = ("url", "ip", "date", "content_type", "status", "checksum", "location")
FIELDS = pa.schema(
    [
        ("version", pa.int32()),
        *((name, pa.string()) for name in TEXT_FIELDS),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def _parse_version(version_block: bytes) -> int:
    match = re.match(rb"\s*([12])\s", version_block)
    if not match:
        raise ValueError("the file states no known ARC version")
    return int(match[1])


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing = 1, False
    while raw_line := stream.readline():
        line = raw_line.decode(errors="replace").strip()
        offset = stream.tell() - len(raw_line)
        is_filedesc = line.startswith("filedesc://")
        header = HEADER_LINES[1 if is_filedesc else version].fullmatch(line)
        if header:
            block = read_declared_bytes(stream, int(header["length"]))
            if is_filedesc:
                version = _parse_version(block)
                header = HEADER_LINES[version].fullmatch(line) or header
            fields = {
                name: value
                for name, value in header.groupdict().items()
                if value != "-"
            }
            http_head, payload = split_http(block)
            yield {
                **fields,
                "offset": offset,
                "version": version,
                "http_head": http_head,
                "payload": payload,
            }
            is_resyncing = False
        elif line and not is_resyncing:
            yield {
                "offset": offset,
                "problem": f"no header line of version {version} where one is due",
            }
            is_resyncing = True


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ARC files under ``path``, including ``filedesc://`` records.

    Columns: ``file``, ``offset`` in the uncompressed file, ``version``, the header's ``url``, ``ip``, ``date`` and
    ``content_type``, version 2's ``status``, ``checksum`` and ``location``, then ``http_head``, ``payload`` and
    ``problem``. Fields written as a dash are null. A file without a ``filedesc://`` record is read as version 1.

    Corrupt input produces a row with only ``file``, ``offset`` and ``problem`` set. After a malformed header line,
    parsing resumes at the next valid one. If a file is truncated, the preceding complete records are kept.
    """
    return read_records(spark, path, _parse_records, FIELDS)
