"""Read cell values from XLSX workbooks stored in a binary ``content`` column.

Spark has no reader for zipped XML, so this step runs in Python on the executors, in Arrow batches.
It only extracts raw values; filtering, casting and validation are left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, udf

from countyworks.operators.frames import evaluate_once

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Cell = tuple[str, int, int, str, bool]
_CELL_TYPE = "struct<sheet_name string, row_no int, column_no int, cell_value string, is_number boolean>"

# Exceptions raised when an archive or one of its parts is corrupt.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_cells(workbooks: DataFrame) -> DataFrame:
    """Replace ``content`` with ``cells`` (the non-empty cells of all sheets) and ``defect``.

    Row numbers are one-based, as displayed in the sheet, and column numbers are zero-based.
    """

    @udf(f"struct<cells array<{_CELL_TYPE}>, defect string>", useArrow=True)
    def decode_workbook(content: bytes):
        try:
            return {"cells": list(_read_cells(content)), "defect": None}
        except _CORRUPT_WORKBOOK_ERRORS as exc:
            return {"cells": None, "defect": f"unreadable workbook: {exc}"}

    return _decode_workbooks(workbooks, decode_workbook)


def parse_sheet(
    workbooks: DataFrame,
    sheet_name: str,
    skip_rows: int,
    column_indices: Sequence[int] = (),
) -> DataFrame:
    """Parse one sheet, replacing ``content`` with the ``header``, ``records`` and ``defect`` columns.

    Each non-empty row after the first ``skip_rows`` rows becomes a record that ends at its last non-empty cell. If
    zero-based ``column_indices`` are given, the UDF returns only those columns, and the indices are used as the header.
    """

    @udf("struct<records array<array<string>>, defect string>", useArrow=True)
    def decode_workbook(content: bytes):
        try:
            rows = groupby(_read_cells(content, sheet_name), key=itemgetter(1))
            row_values = (
                {cell[2]: cell[3] for cell in cells}
                for row_no, cells in rows
                if row_no > skip_rows
            )
            records = [
                [row.get(index) for index in column_indices or range(max(row) + 1)]
                for row in row_values
            ]
            return {"records": records, "defect": None}
        except _CORRUPT_WORKBOOK_ERRORS as exc:
            return {"records": None, "defect": f"unreadable workbook: {exc}"}

    header = lit([str(index) for index in column_indices]).cast("array<string>")
    return _decode_workbooks(workbooks, decode_workbook).withColumn("header", header)


def _decode_workbooks(workbooks: DataFrame, decode_udf) -> DataFrame:
    passthrough_columns = [name for name in workbooks.columns if name != "content"]
    return evaluate_once(workbooks, _decoded=decode_udf("content")).select(
        *passthrough_columns, "_decoded.*"
    )


def _read_cells(content: bytes, sheet_name: str | None = None) -> Iterator[Cell]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheets, shared_strings = _read_index(archive)
        if sheet_name is not None:
            if sheet_name not in sheets:
                raise ValueError(f"there is no sheet '{sheet_name}'")
            sheets = {sheet_name: sheets[sheet_name]}
        for name, part in sheets.items():
            row_no = 0
            for row in _iter_elements(archive, part, "row"):
                row_no, column_no = int(row.get("r", row_no + 1)), -1
                for cell in row.iterfind("{*}c"):
                    column_no = (
                        _parse_column_index(cell.attrib["r"])
                        if "r" in cell.attrib
                        else column_no + 1
                    )
                    if value := _cell_value(cell, shared_strings):
                        yield name, row_no, column_no, value, cell.get("t", "n") == "n"


def _read_index(archive: zipfile.ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive parts, and the workbook's shared strings."""
    parts, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if (
            relationship.get("Type", "").endswith("/sharedStrings")
            and part in archive.namelist()
        ):
            shared_strings = [
                _extract_rich_text(item) for item in _iter_elements(archive, part, "si")
            ]
    sheets = {
        sheet.attrib["name"]: parts[relationship_id]
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, relationship_id in sheet.items()
        if attribute.endswith("}id")
    }
    return sheets, shared_strings


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements matching ``tag`` in any namespace, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(_extract_rich_text(item) for item in cell.iterfind("{*}is"))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the plain text and rich text runs of a string item, excluding phonetic hints."""
    return "".join(
        element.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for element in item.iterfind(path)
    )


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as ``DE12``."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
