"""Workbooks read and written without the library, in the way that a spreadsheet program does."""

import posixpath
import re
import zipfile
from html import escape
from pathlib import Path
from string import ascii_uppercase
from types import SimpleNamespace
from xml.etree import ElementTree

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NAMESPACES = {"": MAIN_NS}


def open_workbook(path: Path) -> dict[str, SimpleNamespace]:
    """Check that all parts parse, are declared and can be reached, and give each sheet's grids and settings."""
    with zipfile.ZipFile(path) as archive:
        assert len(set(archive.namelist())) == len(archive.namelist())
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets = {
        link.get("Id"): posixpath.join("xl", link.get("Target"))
        for link in parts["xl/_rels/workbook.xml.rels"]
    }
    declared = {
        entry.get("PartName")[1:]
        for entry in parts["[Content_Types].xml"]
        if entry.get("PartName")
    }
    assert (
        declared
        == {parts["_rels/.rels"][0].get("Target"), *targets.values()}
        <= parts.keys()
    )
    formats, fills, borders = (
        parts["xl/styles.xml"].find(name, NAMESPACES)
        for name in ("cellXfs", "fills", "borders")
    )

    def value(cell):
        assert cell.find("f", NAMESPACES) is None
        if cell.get("t") == "inlineStr":
            return re.sub(
                "_x([0-9A-F]{4})_",
                lambda code: chr(int(code[1], 16)),
                cell.findtext("is/t", None, NAMESPACES),
            )
        return int(cell[0].text) if len(cell) else None

    def fill(cell):
        colour = fills[int(formats[int(cell.get("s"))].get("fillId"))].find(
            ".//fgColor", NAMESPACES
        )
        return None if colour is None else colour.get("rgb")[2:]

    def top(cell):
        return (
            borders[int(formats[int(cell.get("s"))].get("borderId"))]
            .find("top", NAMESPACES)
            .get("style")
        )

    def described(sheet):
        rows = sheet.find("sheetData", NAMESPACES)
        for number, row in enumerate(rows, 1):
            assert [cell.get("r") for cell in row] == [
                f"{letter}{number}" for letter in ascii_uppercase[: len(row)]
            ]
        grids = {
            f"{read.__name__}s": [list(map(read, row)) for row in rows]
            for read in (value, fill, top)
        }
        pane = sheet.find(".//pane", NAMESPACES).attrib
        area = sheet.find("autoFilter", NAMESPACES).get("ref")
        return SimpleNamespace(**grids, pane=pane, filtered=area)

    listed = parts["xl/workbook.xml"].find("sheets", NAMESPACES)
    return {
        sheet.get("name"): described(
            parts[targets[sheet.get(f"{{{RELATIONSHIPS_NS}}}id")]]
        )
        for sheet in listed
    }


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    links = [
        f'<Relationship Id="p{n}" Type="{RELATIONSHIPS_NS}/{a}" Target="{b}"/>'
        for n, (a, b) in enumerate(targets)
    ]
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package}">{"".join(links)}</Relationships>'


def save_workbook(path: Path, sheets: dict[str, list[list]]) -> str:
    """Save grids with shared texts in formatted runs, numeric cells, and nothing at all for blank cells and rows.

    Bytes stand for a cell's own markup.
    """
    texts = {}

    def cell(place, value):
        if isinstance(value, str):
            return (
                f'<c r="{place}" t="s"><v>{texts.setdefault(value, len(texts))}</v></c>'
            )
        return (
            value.decode()
            if isinstance(value, bytes)
            else f'<c r="{place}"><v>{value}</v></c>'
        )

    def row(number, values):
        filled = [
            (f"{letter}{number}", value)
            for letter, value in zip(ascii_uppercase, values)
            if value is not None
        ]
        return (
            f'<row r="{number}">{"".join(cell(*one) for one in filled)}</row>'
            if filled
            else ""
        )

    def item(text):
        runs = [
            re.sub("[\0-\x08\x0b-\x1f]", lambda c: f"_x{ord(c[0]):04X}_", run)
            for run in (text[:2], text[2:])
        ]
        formatted = "".join(
            f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(run)}</t></r>'
            for run in runs
        )
        return f"<si>{formatted}<rPh><t>a hint</t></rPh></si>"

    with zipfile.ZipFile(path, "w") as archive:
        for n, grid in enumerate(sheets.values()):
            rows = "".join(row(*numbered) for numbered in enumerate(grid, 1))
            archive.writestr(
                f"tabs/{n}.xml",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
        listed = "".join(
            f'<sheet name="{title}" r:id="p{n}"/>' for n, title in enumerate(sheets)
        )
        contents = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{listed}</sheets></workbook>'
        parts = [
            *(("worksheet", f"/tabs/{n}.xml") for n in range(len(sheets))),
            ("sharedStrings", "../texts.xml"),
        ]
        archive.writestr("xl/book.xml", contents)
        archive.writestr(
            "texts.xml", f'<sst xmlns="{MAIN_NS}">{"".join(map(item, texts))}</sst>'
        )
        archive.writestr("xl/_rels/book.xml.rels", _build_relationships_xml(parts))
        archive.writestr(
            "_rels/.rels", _build_relationships_xml([("officeDocument", "xl/book.xml")])
        )
    return str(path)
