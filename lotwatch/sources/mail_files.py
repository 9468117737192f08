"""A sink that writes .eml files with stored files attached, and a reader for its output. No email is sent."""

import base64
import email
import re
import sys
from collections.abc import Iterator, Mapping
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.sources.file_sink import NamedFileWriter, SectionChunks
from lotwatch.sources.locations import Location
from lotwatch.sources.workbook_sink import CONTENT_TYPE_PREFIX

# The Base64 alphabet has no underscore, so this boundary can't appear in an encoded part.
BOUNDARY = "=_lotwatch_part"
# A multiple of 57 bytes, the input size of one full Base64 line.
BLOCK_BYTES = 57 * 1024
CHARACTERS_PER_LINE = 9
ENCODED_WORD = re.compile(r"=\?utf-8\?b\?([^?]*)\?=")
LIST_HEADER = "X-Recipient-List"
NUMBER_HEADER = "X-Message-Number"
TASK_HEADER = "X-Task-Id"

ATTACHMENT_SCHEMA = pa.schema(
    {
        "task_id": pa.int64(),
        "emails": pa.string(),
        "recipients": pa.string(),
        "subject": pa.string(),
        "message_no": pa.int64(),
        "file_name": pa.string(),
        "file_bytes": pa.int64(),
    }
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_header_text(text: str) -> list[str]:
    return [
        text[start : start + CHARACTERS_PER_LINE]
        for start in range(0, len(text), CHARACTERS_PER_LINE)
    ]


def _encode_header(text: str) -> str:
    """Encode text as RFC 2047 encoded words to preserve whitespace and prevent header injection."""
    return "\r\n ".join(
        f"=?utf-8?b?{base64.b64encode(chunk.encode()).decode()}?="
        for chunk in _split_header_text(text)
    )


def _decode_header(header: str) -> str:
    words = ENCODED_WORD.findall(header)
    return b"".join(map(base64.b64decode, words)).decode() if words else header.strip()


def _format_recipient(entry: str) -> str:
    """Format a recipient. A header-unsafe entry becomes the name of an empty group, visible but undeliverable."""
    return (
        entry
        if entry.isprintable() and "=?" not in entry and len(entry) < 240
        else f"{_encode_header(entry)} :;"
    )


def _format_headers(headers: Mapping[str, object]) -> bytes:
    return "".join(
        [
            *(f"{name}: {value}\r\n" for name, value in headers.items() if value != ""),
            "\r\n",
        ]
    ).encode()


def _build_part_header(media_type: str, extra_headers: Mapping[str, object]) -> bytes:
    headers = {
        "Content-Type": media_type,
        "Content-Transfer-Encoding": "base64",
        **extra_headers,
    }
    return f"\r\n--{BOUNDARY}\r\n".encode() + _format_headers(headers)


def _encode_base64_lines(content: bytes) -> bytes:
    return base64.encodebytes(content).replace(b"\n", b"\r\n")


def _build_content_disposition(file_name: str) -> str:
    """Build a Content-Disposition value that supports long and non-ASCII file names (RFC 2231)."""
    first, *rest = (quote(chunk, safe="") for chunk in _split_header_text(file_name))
    params = [
        f"filename*{index}*={chunk}"
        for index, chunk in enumerate([f"utf-8''{first}", *rest])
    ]
    return ";\r\n ".join(["attachment", *params])


class MessageWriter(NamedFileWriter):
    """Write messages with one attachment per section. Attachments are streamed from storage and never shuffled."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.attachments = Location.from_options(options, "attachments")
        self.opened = None
        self.sender = options["sender"]
        self.date = options["date"]
        self.body = options["body"]

    def file_name(self, section: dict) -> str:
        return f"{section['bundle'][0]}/{section['bundle']}-{section['message_no']}.eml"

    def encode(self, sections: Iterator[SectionChunks], stream: pa.NativeFile) -> None:
        file_system, root = self.opened = self.opened or self.attachments.open()
        message, _ = first_section = next(sections)
        headers = {
            "From": self.sender,
            "To": ",\r\n ".join(
                map(_format_recipient, message["recipients"].split(","))
            ),
            "Subject": _encode_header(message["subject"]),
            "Date": self.date,
            "Message-ID": f"<{message['bundle']}.{message['message_no']}@{self.sender.rpartition('@')[2]}>",
            LIST_HEADER: _encode_header(message["emails"]),
            NUMBER_HEADER: message["message_no"],
            "MIME-Version": "1.0",
            "Content-Type": f'multipart/mixed; boundary="{BOUNDARY}"',
        }
        stream.write(
            _format_headers(headers)
            + _build_part_header("text/plain; charset=utf-8", {})
            + _encode_base64_lines(self.body.encode())
        )
        for attachment, _ in chain([first_section], sections):
            headers = {
                "Content-Disposition": _build_content_disposition(
                    attachment["file_name"]
                ),
                TASK_HEADER: attachment["task_id"],
            }
            stream.write(_build_part_header(f"{CONTENT_TYPE_PREFIX}.sheet", headers))
            with file_system.open_input_file(
                f"{root}/{attachment['stored_as']}"
            ) as input_file:
                while block := input_file.read(BLOCK_BYTES):
                    stream.write(_encode_base64_lines(block))
        stream.write(f"\r\n--{BOUNDARY}--\r\n".encode())


class MessageSink(DataSource):
    """Data source that writes email messages."""

    def writer(self, schema: StructType, overwrite: bool) -> MessageWriter:
        return MessageWriter(self.options)


def _parse_attachments(content: bytes) -> Iterator[dict]:
    message = email.message_from_string(content.decode())
    for part in message.get_payload()[1:]:
        yield {
            "task_id": int(part[TASK_HEADER]),
            "emails": _decode_header(message.get(LIST_HEADER, "")),
            "recipients": ",".join(
                map(_decode_header, message.get("To", "").split(","))
            ),
            "subject": _decode_header(message["Subject"]),
            "message_no": int(message[NUMBER_HEADER]),
            "file_name": part.get_filename(),
            "file_bytes": len(part.get_payload(decode=True)),
        }


def read_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the messages under a folder and return one row per attachment, including its decoded size."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for content in batch["content"]
                for row in _parse_attachments(content.as_py())
            ]
            yield pa.RecordBatch.from_pylist(rows, ATTACHMENT_SCHEMA)

    messages = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.eml"
    )
    return messages.select("content").mapInArrow(
        parse_batches, from_arrow_schema(ATTACHMENT_SCHEMA)
    )
