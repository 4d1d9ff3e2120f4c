"""Test helpers that build and read ``.xlsx`` files independently of the code under test."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(rows: list, use_shared_strings: bool = True) -> bytes:
    """Build a workbook with ``rows`` in its first sheet. ``None`` omits a cell or a whole row."""
    shared_strings, rows_xml = [], ""
    for row_no, row in enumerate(rows, 1):
        cells = ""
        for col_index, value in enumerate(row or []):
            address = f"{chr(65 + col_index)}{row_no}"
            text = f'<t xml:space="preserve">{escape(str(value))}</t>'
            if isinstance(value, int | float):
                cells += f'<c r="{address}"><v>{value}</v></c>'
            elif value is not None and use_shared_strings:
                cells += f'<c r="{address}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(text)
            elif value is not None:
                cells += f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        rows_xml += f'<row r="{row_no}">{cells}</row>' if row else ""
    return pack_workbook(rows_xml, shared_strings)


def pack_workbook(rows_xml: str, shared_xml: list[str]) -> bytes:
    """Build a workbook from raw XML.

    The first sheet is stored as ``sheet2.xml``, after an empty ``sheet1.xml``, to catch readers
    that rely on file order.
    """

    def build_relationships(**targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_NS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_NS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_NS}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {_NS}>{''.join(f'<si>{s}</si>' for s in shared_xml)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def stock_workbook(*stock_rows: tuple) -> bytes:
    """Build a stock report: a banner, then ``(sku, warehouse, total, reserved, available)`` rows."""
    rows = [
        ["STOCK REPORT"],
        None,
        [None, "BANNER", *[None] * 7, "VES"],
        *[None] * 7,
        ["h"] * 19,
    ]
    for sku, warehouse, total, reserved, available in stock_rows:
        cells = {
            1: sku,
            2: "item",
            9: warehouse,
            13: total,
            16: reserved,
            18: available,
        }
        rows.append([cells.get(col_index) for col_index in range(19)])
    return make_workbook(rows)


def read_workbook(
    payload: bytes, sheet_index: int = 0
) -> tuple[str, dict[int, list]] | None:
    """Return a sheet's name and cells by row number, or ``None`` if the file is not a zip archive."""
    if not zipfile.is_zipfile(io.BytesIO(payload)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(payload))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data for e in node.getElementsByTagName(tag) for child in e.childNodes
        )

    sheet = find_elements("xl/workbook.xml", "sheet")[sheet_index]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(
        "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
    ):
        value = get_text(cell, "t") or get_text(cell, "v")
        if value := (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        ):
            letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters))
            )
            cells = rows.setdefault(int(row_no), [])
            cells += [None] * (column - 1 - len(cells)) + [value]
    return sheet.getAttribute("name"), rows
