"""A sink that writes sorted lines to CSV files named after their report, and a reader for those files."""

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from lotwatch.sources.file_sink import NamedFileWriter, SectionChunks, concat_chunks

MAX_NAME_BYTES = 200
# Report names end with the site and date, which must be preserved when a long name is truncated.
NAME_SUFFIX_BYTES = 48
MAX_CELL_CHARACTERS = 2**31 - 1
LINE_SCHEMA = pa.schema({"line": pa.int64(), "cells": pa.list_(pa.string())})

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sanitize_file_name(report_name: str) -> str:
    """Return a portable, length-limited file name that is safe from path traversal."""
    name = re.sub(r"[^\w .,()&+«»-]", "_", report_name).encode()
    if len(name) > MAX_NAME_BYTES:
        name = (
            name[: MAX_NAME_BYTES - NAME_SUFFIX_BYTES]
            + b"..."
            + name[-NAME_SUFFIX_BYTES:]
        )
    return name.decode(errors="ignore")


def build_sheet_name(task_id: int, report_name: str) -> str:
    """Build a sanitized name that is unique to the task."""
    return f"{task_id} {sanitize_file_name(report_name)}".strip()


def read_lines(separator: str, file_system: FileSystem, path: str) -> Iterator[dict]:
    """Stream a file's CSV records, numbered from 1. Cells may contain line breaks."""
    csv.field_size_limit(MAX_CELL_CHARACTERS)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), "utf-8", newline=""
    ) as text_stream:
        for line_number, cells in enumerate(
            csv.reader(text_stream, delimiter=separator), 1
        ):
            yield {"line": line_number, "cells": cells}


class SheetWriter(NamedFileWriter):
    """Write each section as one CSV part file of a sheet, with one line per chunk."""

    def file_name(self, section: dict) -> str:
        folder = build_sheet_name(section["task_id"], section["report_name"])
        return f"{section['sheet']}/{folder}/part-{section['part']:05}.csv"

    def encode(self, sections: Iterator[SectionChunks], stream: pa.NativeFile) -> None:
        for _, lines in sections:
            stream.write(concat_chunks(lines))


class SheetSink(DataSource):
    """Data source that writes CSV reports."""

    def writer(self, schema: StructType, overwrite: bool) -> SheetWriter:
        return SheetWriter(self.options)
