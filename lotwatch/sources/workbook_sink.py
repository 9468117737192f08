"""Workbook sink that packages rows rendered and sorted by Spark into .xlsx files.

Parts and elements follow Office Open XML (ECMA-376). Identical rows produce byte-identical output.
"""

import json
import sys
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from html import escape
from itertools import chain, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from lotwatch.sources.file_sink import NamedFileWriter, SectionChunks, concat_chunks
from lotwatch.sources.sheet_files import sanitize_file_name

SUFFIX = ".xlsx"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Office Open XML namespaces and content type prefix.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
FROZEN_PANE = '<pane xSplit="2" ySplit="1" topLeftCell="C2" activePane="bottomRight" state="frozen"/>'

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def column_letters(index: int) -> str:
    """Convert a zero-based column index to its letters: A to Z, then AA."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_counted_element(tag: str, children: Sequence[str]) -> str:
    return f'<{tag} count="{len(children)}">{"".join(children)}</{tag}>'


def _build_styles_xml(palette: Sequence[str]) -> str:
    """Build the stylesheet.

    Style IDs are ``2 * fill + border``, where ``fill`` is a one-based palette index. The header style comes last.
    """
    patterns = [
        f'<patternFill patternType="{reserved}"/>' for reserved in ("none", "gray125")
    ]
    patterns += [
        f'<patternFill patternType="solid"><fgColor rgb="FF{rgb}"/></patternFill>'
        for rgb in palette
    ]
    top_borders = ("<top/>", '<top style="medium"><color rgb="FF000000"/></top>')
    cell_formats = [
        f'<xf numFmtId="1" fontId="0" fillId="{fill_id}" borderId="{border_id}" xfId="0"'
        ' applyNumberFormat="1" applyFill="1" applyBorder="1"/>'
        for fill_id in (0, *range(2, len(patterns)))
        for border_id in (0, 1)
    ]
    header_format = (
        '<xf numFmtId="0" fontId="1" fillId="0" borderId="0" xfId="0" applyFont="1" applyAlignment="1">'
        '<alignment horizontal="center" vertical="center" wrapText="1"/></xf>'
    )
    tables = {
        "fonts": [
            f'<font>{weight}<sz val="11"/><name val="Calibri"/></font>'
            for weight in ("", "<b/>")
        ],
        "fills": [f"<fill>{pattern}</fill>" for pattern in patterns],
        "borders": [
            f"<border><left/><right/>{top}<bottom/><diagonal/></border>"
            for top in top_borders
        ],
        "cellStyleXfs": ['<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>'],
        "cellXfs": [*cell_formats, header_format],
        "cellStyles": ['<cellStyle name="Normal" xfId="0" builtinId="0"/>'],
    }
    return f'<styleSheet xmlns="{SPREADSHEET_NS}">{"".join(_build_counted_element(*table) for table in tables.items())}</styleSheet>'


def _build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = [
        f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    ]
    return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _get_sheet_part_path(sheet_index: int) -> str:
    return f"worksheets/sheet{sheet_index + 1}.xml"


def _build_static_parts(num_sheets: int, palette: Sequence[str]) -> dict[str, str]:
    """Build the package parts that don't depend on row data, keyed by path."""
    parts = [
        *(("worksheet", _get_sheet_part_path(index)) for index in range(num_sheets)),
        ("styles", "styles.xml"),
    ]
    content_types = [
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>',
        '<Default Extension="xml" ContentType="application/xml"/>',
        f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT_TYPE_PREFIX}.sheet.main+xml"/>',
        *(
            f'<Override PartName="/xl/{target}" ContentType="{CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
            for part_type, target in parts
        ),
    ]
    return {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE_NS}/content-types">{"".join(content_types)}</Types>',
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": _build_styles_xml(palette),
    }


def _build_sheet_header_xml(
    headers: Sequence[str], widths: Sequence[int], header_style: int
) -> str:
    """Build the sheet XML that precedes the data rows. The header row and first two columns are frozen."""
    columns = [
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    ]
    cells = [
        f'<c r="{column_letters(index)}1" s="{header_style}" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for index, header in enumerate(headers)
    ]
    return (
        f'{XML_DECLARATION}<worksheet xmlns="{SPREADSHEET_NS}">'
        f'<sheetViews><sheetView workbookViewId="0">{FROZEN_PANE}</sheetView></sheetViews>'
        f'<cols>{"".join(columns)}</cols><sheetData><row r="1" ht="45" customHeight="1">{"".join(cells)}</row>'
    )


def _build_workbook_xml(titles: Sequence[str], cell_ranges: Sequence[str]) -> str:
    """Build the workbook XML listing each sheet and its autofilter range."""
    sheets = [
        f'<sheet name="{escape(title)}" sheetId="{n}" r:id="rId{n}"/>'
        for n, title in enumerate(titles, 1)
    ]
    range_refs = [
        "'{}'!{}".format(escape(title.replace("'", "''")), cell_range)
        for title, cell_range in zip(titles, cell_ranges)
    ]
    filters = [
        f'<definedName name="_xlnm._FilterDatabase" localSheetId="{sheet_index}" hidden="1">{range_ref}</definedName>'
        for sheet_index, range_ref in enumerate(range_refs)
    ]
    return (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><bookViews><workbookView/></bookViews>'
        f'<sheets>{"".join(sheets)}</sheets><definedNames>{"".join(filters)}</definedNames></workbook>'
    )


def _build_zip_entry(name: str, size: int = 0) -> zipfile.ZipInfo:
    """Create a ZIP entry with a fixed timestamp. The expected size determines whether ZIP64 is needed."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, size
    return entry


class WorkbookWriter(NamedFileWriter):
    """Writes each section as a worksheet, with one row per chunk. Empty sheets still get a header."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.titles, self.headers, widths = zip(*json.loads(options["sheets"]))
        palette = json.loads(options["palette"])
        self.frame = _build_static_parts(len(self.titles), palette)
        self.starts = [
            _build_sheet_header_xml(*columns, 2 * len(palette) + 2).encode()
            for columns in zip(self.headers, widths)
        ]

    def file_name(self, section: dict) -> str:
        name = sanitize_file_name(section["file_name"].removesuffix(SUFFIX)) + SUFFIX
        return name if section["task_id"] is None else f"{section['task_id']}/{name}"

    def _add_sheet(
        self,
        archive: zipfile.ZipFile,
        sheet_index: int,
        size: int = 0,
        batches: Iterable[SectionChunks] = (),
    ) -> str:
        """Stream a sheet into the archive and return its cell range."""
        last_row = 1
        with archive.open(
            _build_zip_entry(f"xl/{_get_sheet_part_path(sheet_index)}", size), "w"
        ) as member:
            member.write(self.starts[sheet_index])
            for _, rows in batches:
                member.write(concat_chunks(rows))
                last_row += len(rows) - rows.null_count
            cell_range = (
                f"$A$1:${column_letters(len(self.headers[sheet_index]) - 1)}${last_row}"
            )
            member.write(
                f'</sheetData><autoFilter ref="{cell_range.replace("$", "")}"/></worksheet>'.encode()
            )
        return cell_range

    def encode(self, batches: Iterator[SectionChunks], stream: pa.NativeFile) -> None:
        with zipfile.ZipFile(stream, "w") as archive:
            for name, part_xml in self.frame.items():
                archive.writestr(_build_zip_entry(name), XML_DECLARATION + part_xml)
            written_ranges = {}
            for sheet_index, sheet_batches in groupby(
                batches, lambda batch: batch[0]["sheet_no"]
            ):
                first_batch = next(sheet_batches)
                written_ranges[sheet_index] = self._add_sheet(
                    archive,
                    sheet_index,
                    first_batch[0]["size"] or 0,
                    chain([first_batch], sheet_batches),
                )
            cell_ranges = [
                written_ranges.get(sheet_index) or self._add_sheet(archive, sheet_index)
                for sheet_index in range(len(self.titles))
            ]
            archive.writestr(
                _build_zip_entry("xl/workbook.xml"),
                XML_DECLARATION + _build_workbook_xml(self.titles, cell_ranges),
            )


class WorkbookSink(DataSource):
    """Spark data source for writing .xlsx workbooks."""

    def writer(self, schema: StructType, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options)
