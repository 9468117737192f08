"""A Spark source for .xlsx files that reads sheets by name and columns by header.

Files are balanced across partitions by size, and sheets are parsed as streams. Unrequested sheets aren't opened.
Unrequested columns, which may contain passwords in a task workbook, never leave the Spark task.
"""

import json
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.sources.locations import Location
from lotwatch.sources.workbook_sink import column_letters

SUFFIXES = (".xlsx", ".xlsm")
# A workbook is about 20x larger when decompressed.
PARTITION_BYTES = 8 * 1024 * 1024
ROWS_PER_BATCH = 2_000
CHUNK_BYTES = 256 * 1024
ROW_END = b"</row>"
ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
# (text, fill colour, has top border)
ParsedCell = tuple[str | None, str | None, bool]
EMPTY_CELL = (None, None, False)
CellStyles = dict[str, tuple[str | None, bool]]

# Characters that need no XML escaping, and text made up of those plus the most common entity references.
LITERAL_PATTERN = r"[^<>&\x00-\x08\x0b-\x1f\ufffd-\uffff]*"
PLAIN_TEXT_PATTERN = f"(?!<){LITERAL_PATTERN}(?:&(?:amp|lt|gt);{LITERAL_PATTERN})*"
PLAIN_VALUE_PATTERN = f'/>|><v>(-?[0-9]+)</v></c>| t="inlineStr"><is><t xml:space="preserve">({PLAIN_TEXT_PATTERN})</t></is></c>'

# ``cells`` and ``fills`` follow the requested header order. Rows with ``problem`` set report errors and hold no data.
RECORD_SCHEMA = pa.schema(
    {
        "sheet": pa.string(),
        "row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fills": pa.list_(pa.string()),
        "top_border": pa.bool_(),
        "problem": pa.string(),
    }
)
SCHEMA = RECORD_SCHEMA.insert(0, pa.field("file", pa.string()))

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unescape_text(text: str) -> str:
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, ignoring phonetic hints."""
    elements = [
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    ]
    return _unescape_text(
        "".join(
            element.text or "" for element in elements if element.tag.endswith("}t")
        )
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _compile_plain_row_pattern(num_columns: int) -> re.Pattern:
    """Compile a regex for a row of ``num_columns`` integer, plain-text or blank cells.

    Captures the row number, then each cell's style ID, integer and text.
    """
    cell_patterns = [
        rf'<c r="{column_letters(index)}[0-9]+" s="([0-9]+)"(?:{PLAIN_VALUE_PATTERN})'
        for index in range(num_columns)
    ]
    return re.compile(f'<row r="([0-9]+)">{"".join(cell_patterns)}</row>')


def _parse_cell_styles(styles: ElementTree.Element) -> CellStyles:
    """Map each style ID to its fill colour and whether it has a top border."""
    colours = [
        fill.find("*[@patternType='solid']/{*}fgColor[@rgb]")
        for fill in styles.iterfind("{*}fills/*")
    ]
    fills = {
        str(fill_id): colour.get("rgb")[-6:]
        for fill_id, colour in enumerate(colours)
        if colour is not None
    }
    top_borders = [
        border.find("{*}top[@style!='none']")
        for border in styles.iterfind("{*}borders/*")
    ]
    top_border_ids = {
        str(border_id) for border_id, top in enumerate(top_borders) if top is not None
    }
    return {
        str(style_id): (
            fills.get(style.get("fillId")),
            style.get("borderId") in top_border_ids,
        )
        for style_id, style in enumerate(styles.iterfind("{*}cellXfs/*"))
    }


class _Workbook:
    """An open workbook. Parts are resolved through relationships because their names vary between applications."""

    def __init__(
        self, archive: zipfile.ZipFile, parse_styles: Callable[[bytes], CellStyles]
    ):
        self.archive = archive
        workbook_part = self._related("")["officeDocument"]
        parts = self._related(workbook_part)
        self.sheets = {
            sheet.get("name"): parts[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            for sheet in self._parsed(workbook_part).iterfind("{*}sheets/*")
        }
        self.looks = (
            parse_styles(archive.read(parts["styles"])) if "styles" in parts else {}
        )
        self.shared = (
            list(map(_extract_text, self._streamed(parts["sharedStrings"], "si")))
            if "sharedStrings" in parts
            else []
        )

    def _parsed(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _related(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(
                posixpath.join("/", folder, relationship.get("Target"))
            )[1:]
            for relationship in self._parsed(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
            for key in (
                relationship.get("Id"),
                posixpath.basename(relationship.get("Type")),
            )
        }

    def _streamed(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        tag_suffix = "}" + tag
        with self.archive.open(part) as member:
            for _, element in ElementTree.iterparse(member):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()

    def _value(self, cell: ElementTree.Element) -> str | None:
        """Return a cell's value as text, using cached formula results and up to 15 significant digits for decimals."""
        cell_type = cell.get("t", "n")
        for child in cell:
            if child.tag.endswith("}is"):
                return _extract_text(child)
            if child.tag.endswith("}v") and child.text:
                if cell_type == "s":
                    return self.shared[int(child.text)]
                if cell_type == "b":
                    return "TRUE" if child.text == "1" else "FALSE"
                is_decimal = cell_type == "n" and not child.text.lstrip("-").isdigit()
                return (
                    f"{float(child.text):.15g}"
                    if is_decimal
                    else _unescape_text(child.text)
                )
        return None

    def _pieces(self, part: str) -> Iterator[bytes]:
        """Yield a part's bytes, split at row and chunk boundaries. An empty fragment marks EOF."""
        with self.archive.open(part) as member:
            while chunk := member.read(CHUNK_BYTES):
                *rows, remainder = chunk.split(ROW_END)
                yield from (row + ROW_END for row in rows)
                if remainder:
                    yield remainder
        yield b""

    def _parsed_cells(self, row: ElementTree.Element) -> dict[int, ParsedCell]:
        column, cells = 0, {}
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = (
                self._value(cell) or None,
                *self.looks.get(cell.get("s", "0"), EMPTY_CELL[1:]),
            )
        return cells

    def _matched_cells(self, row_match: re.Match) -> dict[int, ParsedCell]:
        groups = row_match.groups()
        styles = self.looks
        default_style = EMPTY_CELL[1:]
        texts = groups[3::3]
        if "&" in row_match.string or "_x" in row_match.string:
            texts = [text and _unescape_text(unescape(text)) for text in texts]
        cells = enumerate(zip(groups[1::3], groups[2::3], texts), 1)
        return {
            column: (integer or text,) + styles.get(style_id, default_style)
            for column, (style_id, integer, text) in cells
        }

    def _rows(
        self, title: str, plain_row_pattern: re.Pattern
    ) -> Iterator[tuple[int, dict[int, ParsedCell]]]:
        """Yield each row's number and its cells by column. Omitted row and column numbers are inferred sequentially.

        Plain rows that follow another row take a regex fast path, several times faster than building XML elements.
        """
        parser = ElementTree.XMLPullParser()
        row_number = 0
        at_row_boundary = False
        for fragment in self._pieces(self.sheets[title]):
            if at_row_boundary and (
                row_match := plain_row_pattern.fullmatch(
                    fragment.decode(errors="replace")
                )
            ):
                row_number = int(row_match[1])
                yield row_number, self._matched_cells(row_match)
                continue
            if fragment:
                parser.feed(fragment)
            else:
                parser.close()
            at_row_boundary = False
            for _, element in parser.read_events():
                if element.tag.endswith("}row"):
                    row_number = int(element.get("r", row_number + 1))
                    at_row_boundary = b"<!" not in fragment
                    yield row_number, self._parsed_cells(element)
                    element.clear()

    def records(
        self, title: str, headers: Sequence[str], plain_row_pattern: re.Pattern
    ) -> Iterator[dict]:
        """Yield the rows below the header (the first non-empty row), or an error for a missing sheet or column."""
        if title not in self.sheets:
            yield {"problem": f"lacks the sheet {title!r}"}
            return
        rows = self._rows(title, plain_row_pattern)
        header_row_number, header_cells = next(
            (row for row in rows if any(text for text, *_ in row[1].values())), (0, {})
        )
        column_by_header = {
            text.strip(): column
            for column, (text, *_) in reversed(header_cells.items())
            if text
        }
        if missing := [name for name in headers if name not in column_by_header]:
            yield {
                "problem": f"lacks on the sheet {title!r} the columns: {', '.join(missing)}"
            }
            return
        selected_columns = [column_by_header[name] for name in headers]
        for row_number, cells in rows:
            texts, fills, borders = zip(
                *[cells.get(column, EMPTY_CELL) for column in selected_columns]
            )
            yield {
                "sheet": title,
                "row": row_number - header_row_number,
                "cells": texts,
                "fills": fills,
                "top_border": all(borders),
            }


class SheetExtractor:
    """Reads the same sheets from multiple workbooks. ``sheets`` maps each sheet title to the headers to read."""

    def __init__(self, sheets: Mapping[str, Sequence[str]]):
        self.sheets = [
            (title, headers, _compile_plain_row_pattern(len(headers)))
            for title, headers in sheets.items()
        ]
        self.styles, self.looks = None, {}

    def _looks_of(self, styles_xml: bytes) -> CellStyles:
        """Parse cell styles, caching the last result because workbooks from the same writer share a stylesheet."""
        if styles_xml != self.styles:
            self.styles, self.looks = styles_xml, _parse_cell_styles(
                ElementTree.fromstring(styles_xml)
            )
        return self.looks

    def records(self, file_system: FileSystem, path: str) -> Iterator[dict]:
        """Yield a workbook's data records and any error records."""
        try:
            with file_system.open_input_file(path) as file, zipfile.ZipFile(
                file
            ) as archive:
                workbook = _Workbook(archive, self._looks_of)
                for sheet in self.sheets:
                    yield from workbook.records(*sheet)
        except (
            zipfile.BadZipFile,
            ElementTree.ParseError,
            LookupError,
            ValueError,
        ) as error:
            yield {"problem": f"is damaged ({type(error).__name__})"}


class WorkbookReader(DataSourceReader):
    """Reads one workbook or all workbooks under a folder. The ``sheets`` option maps titles to the headers to read."""

    def __init__(self, options: Mapping[str, str]):
        self.location = Location.from_options(options)
        self.sheets = SheetExtractor(json.loads(options["sheets"]))
        self.min_partitions = int(options["min_partitions"])

    def partitions(self) -> list[InputPartition]:
        file_system, root = self.location.open()
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            entries = file_system.get_file_info(
                FileSelector(root, allow_not_found=True, recursive=True)
            )
            # Skip the "~$" lock files that spreadsheet applications create next to open workbooks.
            candidates = (
                file
                for file in entries
                if file.path.lower().endswith(SUFFIXES) and file.base_name[:2] != "~$"
            )
            files = sorted(
                (file for file in candidates if file.is_file),
                key=lambda file: -file.size,
            )
        num_partitions = (
            min(
                max(
                    sum(file.size for file in files) // PARTITION_BYTES,
                    self.min_partitions,
                ),
                len(files),
            )
            or 1
        )
        return [
            InputPartition([file.path for file in files[index::num_partitions]])
            for index in range(num_partitions)
        ]

    def _records(self, paths: Sequence[str]) -> Iterator[dict]:
        file_system, root = self.location.open()
        if not paths:
            yield {"file": "", "problem": "doesn't exist"}
        for path in paths:
            file_metadata = {"file": path[len(root) + 1 :]}
            yield from (
                file_metadata | record
                for record in self.sheets.records(file_system, path)
            )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        records = self._records(partition.value)
        while batch := list(islice(records, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, SCHEMA)


class WorkbookSource(DataSource):
    """Spark data source for reading workbooks."""

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self.options)
