"""Parse an .xlsx file into rows of strings, the only step of reading a workbook that Spark cannot do natively.

This code runs on the executors. The rows are interpreted downstream, in DataFrame code.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Row = tuple[int, list[str | None]]

# Raised by corrupt, encrypted or non-xlsx archives. All reads are in memory, so OSError also indicates corruption.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Maximum sheet dimensions in the .xlsx format.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384


def column_letters_to_number(letters: str) -> int:
    """Convert column letters to a 1-based index: ``A`` is 1 and ``AB`` is 28."""
    number = sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
    if not 1 <= number <= _LAST_COLUMN:
        raise ValueError(f"No such column: {letters!r}")
    return number


class Workbook:
    """An open workbook. ``sheets`` maps each sheet name to its path in the archive, in workbook order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = self._xml("xl/workbook.xml")
        self._namespace = workbook_xml.tag[: workbook_xml.tag.find("}") + 1]
        self._columns: dict[str, int] = {}
        self._strings: list[str] = []
        paths_by_id = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            path = paths_by_id[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self._strings = [self._joined_runs(item) for item in self._xml(path)]
        self.sheets = {
            sheet.attrib["name"]: paths_by_id[rel_id]
            for sheet in workbook_xml.iter(f"{self._namespace}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }

    def rows(self, sheet_name: str) -> Iterator[Row]:
        """Yield the row number and cell values of each non-empty row. Empty cells are ``None``."""
        row_tag, cell_tag, value_tag = (
            self._namespace + name for name in ("row", "c", "v")
        )
        row_no = 0
        for _, row in ElementTree.iterparse(
            self._archive.open(self.sheets[sheet_name])
        ):
            if row.tag != row_tag:
                continue
            row_no, column, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                row_no, column = (
                    self._position(address) if address else (row_no, column + 1)
                )
                cell_type = cell.get("t")
                text = cell.findtext(value_tag)
                if cell_type == "s" and text:
                    text = self._strings[int(text)]
                elif cell_type == "inlineStr":
                    text = "".join(map(self._joined_runs, cell))
                if text:
                    cells[column] = text
            row.clear()
            if not 1 <= row_no <= _LAST_ROW:
                raise ValueError(f"No such row: {row_no}")
            if cells:
                yield row_no, [cells.get(column) for column in range(1, max(cells) + 1)]

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _joined_runs(self, item: ElementTree.Element) -> str:
        elements = [item, *item.findall(f"{self._namespace}r")]
        return "".join(
            element.findtext(f"{self._namespace}t", "") for element in elements
        )

    def _position(self, address: str) -> tuple[int, int]:
        letters = address.rstrip("0123456789")
        if letters not in self._columns:
            self._columns[letters] = column_letters_to_number(letters)
        return int(address[len(letters) :]), self._columns[letters]
