"""Read and write a single ``.xlsx`` file, which is a zip archive of XML parts (ECMA-376).

This runs inside Spark tasks, one file at a time, and needs no spreadsheet library.
"""

import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MAX_SHEET_NAME = 31
# Parts of 2 GB or more require the ZIP64 extension, which some programs cannot read.
ZIP64_FROM_BYTES = 1 << 30
_STREAMING_THRESHOLD_BYTES = 1 << 20

# Exceptions that reading a truncated, encrypted or non-workbook file can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x((?!D[89A-F])[0-9A-F]{4})_")
_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")
_INVALID_SHEET_NAME_CHARS = re.compile(r"[\[\]:*?/\\]")

_SCHEMAS = "http://schemas.openxmlformats.org"
_SHEET_NS = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_PACKAGE_NS = f"{_SCHEMAS}/package/2006"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"


def iter_first_sheet_rows(payload: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each non-empty row in the first sheet.

    Cells run from column A to the last non-empty cell. Numbers are returned as their stored text.
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        ns = workbook.tag.removesuffix("workbook")
        rels = _read_relationships(archive, workbook_part)
        first_sheet = workbook.findall(f"{ns}sheets/{ns}sheet")[0]
        rel_id = {key.rpartition("}")[2]: value for key, value in first_sheet.items()}[
            "id"
        ]

        shared = []
        if "sharedStrings" in rels:
            shared = [
                _extract_text(si, ns)
                for si in _iter_elements(archive, rels["sharedStrings"], f"{ns}si")
            ]

        row_no = 0
        for row in _iter_elements(archive, rels[rel_id], f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no < 1 << 31:
                raise ValueError(f"No sheet has a row {row_no}")
            if cells := _parse_cells(row, ns, shared):
                yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching ``tag``. In-memory parsing is faster, but large parts must stream."""
    if archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    text = item.findtext(f"{ns}t", "")
    for run in item.findall(f"{ns}r"):
        text += run.findtext(f"{ns}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cells(
    row: ElementTree.Element, ns: str, shared: Sequence[str]
) -> list[str | None]:
    cells: list[str | None] = []
    column, value_tag = 0, f"{ns}v"
    for cell in row.findall(f"{ns}c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column = _column_number(address.rstrip("0123456789")) if address else column + 1
        if cell_type == "inlineStr":
            value = "".join(_extract_text(item, ns) for item in cell.findall(f"{ns}is"))
        else:
            value = cell.findtext(value_tag)
            if value and cell_type == "s":
                value = shared[int(value)]
        if value:
            cells += [None] * (column - len(cells))
            cells[column - 1] = value
    return cells


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    if not 1 <= number <= MAX_SHEET_COLUMNS:
        raise ValueError(f"No sheet has a column {letters}")
    return number


def column_letters(number: int) -> str:
    """Convert a 1-based column number to its letters: A, B, ... Z, AA."""
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(65 + remainder)


class WorkbookWriter:
    """Write sheets of serialized ``<row>`` elements to a zip stream, which need not be seekable."""

    def __init__(self, stream: BinaryIO):
        self.sheet_names: list[str] = []
        self._archive = zipfile.ZipFile(
            stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3
        )

    def add_sheet(
        self,
        title: str,
        headers: Sequence[str],
        widths: Sequence[int],
        row_count: int,
        rows_xml: Iterable[str],
        xml_bytes: int,
    ) -> None:
        """Add a sheet with a frozen, filterable header in row 1, followed by the data rows."""
        if len(headers) > MAX_SHEET_COLUMNS:
            raise ValueError(f"No sheet can hold the {len(headers)} columns of {title}")
        self.sheet_names.append(self._free_name(title))
        filter_range = f"A1:{column_letters(len(headers))}{row_count + 1}"
        with self._open(
            f"xl/worksheets/sheet{len(self.sheet_names)}.xml", xml_bytes
        ) as sheet:
            sheet.write(_sheet_header_xml(headers, widths))
            sheet.writelines(rows_xml)
            sheet.write(f'</sheetData><autoFilter ref="{filter_range}"/></worksheet>')

    def finish(self) -> None:
        for name, content in _build_package_parts(self.sheet_names).items():
            with self._open(name) as part:
                part.write(content)
        self._archive.close()

    def _open(self, part: str, size: int = 0) -> io.TextIOWrapper:
        stream = self._archive.open(part, "w", force_zip64=size > ZIP64_FROM_BYTES)
        return io.TextIOWrapper(stream, encoding="utf-8", newline="")

    def _free_name(self, title: str) -> str:
        sanitized = _INVALID_SHEET_NAME_CHARS.sub(
            "_", _INVALID_XML_CHARS.sub("_", title)
        )
        used_names = {name.casefold() for name in self.sheet_names}
        suffixes = itertools.chain([""], (f"~{n}" for n in itertools.count(2)))
        candidates = (
            sanitized[: MAX_SHEET_NAME - len(suffix)] + suffix for suffix in suffixes
        )
        return next(name for name in candidates if name.casefold() not in used_names)


def _sheet_header_xml(headers: Sequence[str], widths: Sequence[int]) -> str:
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{min(width, 255)}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    )
    header_cells = "".join(
        f'<c r="{column_letters(n)}1" t="inlineStr">'
        f'<is><t xml:space="preserve">{escape(_INVALID_XML_CHARS.sub("_", header))}</t></is></c>'
        for n, header in enumerate(headers, 1)
    )
    return (
        f'<worksheet xmlns="{_SHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        f'</sheetView></sheetViews><cols>{columns}</cols><sheetData><row r="1">{header_cells}</row>'
    )


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content type, workbook and relationship parts needed to locate the sheets."""

    def build_relationships(rel_type: str, *targets: str) -> str:
        rels_xml = "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'

    def build_content_type(part: str, part_type: str) -> str:
        media_type = (
            f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"
        )
        return f'<Override PartName="/xl/{part}" ContentType="{media_type}"/>'

    sheet_paths = [f"worksheets/sheet{n}.xml" for n in range(1, len(sheet_names) + 1)]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            + build_content_type("workbook.xml", "sheet.main")
            + "".join(build_content_type(path, "worksheet") for path in sheet_paths)
            + "</Types>"
        ),
        "_rels/.rels": build_relationships("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", *sheet_paths),
    }
