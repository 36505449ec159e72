"""Standard-library reference parsers for the file formats and datasets. Malformed files raise ``ValueError``."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timezone
from xml.dom import minidom

from countyworks.sources.tables import (
    CASE_COLUMNS,
    DEATH_COLUMNS,
    FACILITY_COLUMNS,
    INCOME_COLUMNS,
    PHYSICIAN_COLUMNS,
)
from tests.support.tables import read_rows

csv.field_size_limit(1 << 30)

NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")
EXTENDED_NULL_TOKENS = (*NULL_TOKENS, None, "n/a", "#N/A", "null", "nan")
RACE_FIELDS = [f"DP05_00{number}E" for number in (70, 71, 77, 78, 80, 79, 81, 82, 83)]


def require(condition) -> None:
    if not condition:
        raise ValueError("rejected")


def attempt(read, *arguments):
    """Return ``read(*arguments)``, or None if it raises ``ValueError``."""
    try:
        return read(*arguments)
    except ValueError:
        return None


def read_file_versions(location, table: str = "landed_files") -> list[dict]:
    """Return all landed file versions, oldest first, with their bytes in ``content``."""
    files = [
        {"content": file.get("body", "").encode(), **file}
        for file in read_rows(location, table)
    ]
    return sorted(files, key=lambda file: (file["landed_at"], file["file_id"]))


def current(files: list[dict]) -> dict[tuple, dict]:
    return {(file["bucket_name"], file["file_name"]): file for file in files}


def json_grid(content: bytes) -> tuple[list, list]:
    rows = json.loads(content.decode())
    require(
        isinstance(rows, list) and rows and all(isinstance(row, list) for row in rows)
    )
    require(
        all(
            len(row) == len(rows[0])
            and all(isinstance(cell, str | None) for cell in row)
            for row in rows
        )
    )
    require(None not in rows[0] and len(set(rows[0])) == len(rows[0]))
    return rows[0], rows[1:]


def csv_grid(content: bytes, missing=("",)) -> tuple[list, list]:
    # Replace lone carriage returns with a placeholder, since csv.reader would treat them as record terminators.
    text = re.sub("\r(?!\n)", "", content.decode("utf-8-sig"))
    try:
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except csv.Error as error:
        raise ValueError(error) from error
    rows = [[cell.replace("", "\r") for cell in row] for row in rows]
    require(rows and all(len(row) == len(rows[0]) for row in rows))
    return rows[0], [
        [None if cell in missing else cell for cell in row] for row in rows[1:]
    ]


def workbook_cells(content: bytes) -> dict[str, list[tuple]]:
    """Map each sheet name to its non-empty cells as ``(row, column, value, is_number)`` tuples."""
    require(zipfile.is_zipfile(io.BytesIO(content)))
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = []
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t")
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t" if cell_type == "inlineStr" else "v")
            )
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(letters[::-1])
                )
                - 1
            )
            if value:
                cells.append((int(row), column, value, cell_type in ("", "n")))
    return sheets


def typed(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if kind == "bigint":
        require(
            re.fullmatch(r"-?\d+", text, re.ASCII) and -(2**63) <= int(text) < 2**63
        )
        return int(text)
    if kind == "double":
        require(re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII))
        return float(text)
    if kind == "boolean":
        require(text.lower() in ("true", "false"))
        return text.lower() == "true"
    require(re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII))
    return date.fromisoformat(text)


def infer_type(values: list[str]) -> str:
    compatible_types = (
        data_type
        for data_type in ("bigint", "double", "boolean", "date")
        if values
        and all(attempt(typed, value, data_type) is not None for value in values)
    )
    return next(compatible_types, "string")


def commonly_typed(text: str, kind: str):
    """Cast a string like ``typed``, using the parsing rules for files without a declared schema."""
    if kind == "timestamp":
        require(
            re.fullmatch(
                r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?( UTC|Z)?", text, re.ASCII
            )
        )
        return datetime.fromisoformat(text.removesuffix(" UTC")).replace(
            tzinfo=timezone.utc
        )
    require(not re.fullmatch(r"0\d+", text))
    if kind in ("bigint", "double"):
        text = re.sub(
            r"(?<=\d)\.(?!\d)",
            ".0",
            re.sub(r"(?<!\d)\.(?=\d)", "0.", re.sub(r"^\+(?!-)", "", text)),
        )
    return typed(text, kind)


def infer_column(raw_values: list) -> tuple[str, list]:
    """Infer a column's type and return it with the cast values. String columns are left unchanged."""
    non_null_values = set(raw_values) - set(EXTENDED_NULL_TOKENS)
    for data_type in ("bigint", "double", "boolean", "date", "timestamp"):
        parsed = {
            text: attempt(commonly_typed, text, data_type) for text in non_null_values
        }
        if parsed and None not in parsed.values():
            return data_type, [parsed.get(text) for text in raw_values]
    return "string", raw_values


def normalized(name: str) -> str:
    return name.replace(" ", "_").replace("-", "_").lower()


def _select_typed_columns(header, records, columns: dict[str, str]) -> list[tuple]:
    record_dicts = (dict(zip(header, record)) for record in records)
    return [
        tuple(typed(record.get(name), data_type) for name, data_type in columns.items())
        for record in record_dicts
    ]


def _parse_strict_json(content: bytes, columns: dict[str, str]) -> list[tuple]:
    header, records = json_grid(content)
    require(sorted(header) == sorted(columns))
    return _select_typed_columns(header, records, columns)


def _select_unique_columns(header, records, columns: dict[str, str]) -> list[tuple]:
    require(all(header.count(name) == 1 for name in columns))
    return _select_typed_columns(header, records, columns)


def state_names(content):
    return _parse_strict_json(content, dict.fromkeys(["state", "NAME"], "string"))


def county_names(content):
    return _parse_strict_json(
        content, dict.fromkeys(["NAME", "state", "county"], "string")
    )


def population(content):
    rows = _parse_strict_json(
        content,
        dict.fromkeys(RACE_FIELDS, "bigint") | {"state": "string", "county": "string"},
    )
    require(all(None not in row[:9] for row in rows))
    return [(*row[:9], typed(str(sum(row[5:9])), "bigint"), *row[9:]) for row in rows]


def income(content):
    return _select_typed_columns(
        *json_grid(content),
        {name.upper(): data_type for name, data_type in INCOME_COLUMNS.items()},
    )


def adjacency(content):
    neighbors_by_county = defaultdict(list)
    for county, neighbor in _select_unique_columns(
        *csv_grid(content), dict.fromkeys(["fipscounty", "fipsneighbor"], "string")
    ):
        neighbors_by_county[county] += [neighbor] if neighbor else []
    return [
        (county, neighbors)
        for county, neighbors in neighbors_by_county.items()
        if county
    ]


def covid_deaths(content):
    header, records = csv_grid(content, NULL_TOKENS)
    header = [normalized(name) for name in header]
    require(len(set(header)) == len(header) and set(header) <= set(DEATH_COLUMNS))
    return _select_typed_columns(header, records, DEATH_COLUMNS)


def provisional_deaths(content):
    header, records = csv_grid(content)
    return _select_unique_columns(
        [normalized(name) for name in header], records, DEATH_COLUMNS
    )


def facilities(content):
    return _select_unique_columns(*csv_grid(content), FACILITY_COLUMNS)


def facility_descriptions(content):
    descriptions_by_id = defaultdict(set)
    columns = dict.fromkeys(["id", "name", "address", "fips"], "string")
    for facility_id, *description in _select_unique_columns(
        *csv_grid(content), columns
    ):
        descriptions_by_id[attempt(typed, facility_id, "bigint")].add(
            tuple(description)
        )
    return {
        facility_id: descriptions
        for facility_id, descriptions in descriptions_by_id.items()
        if facility_id is not None
    }


def cases(content):
    header, records = csv_grid(content)
    require(len(header) == 10)
    return _select_typed_columns(list(CASE_COLUMNS), records, CASE_COLUMNS)


def measure_rows(content):
    sheets = workbook_cells(content)
    rows = defaultdict(dict)
    require("Ranked Measure Data" in sheets)
    for row, column, value, _ in sheets["Ranked Measure Data"]:
        rows[row][column] = value
    return [cells for row, cells in rows.items() if row > 3]


def parse_measure_records(content):
    return [
        [cells.get(column) for column in (0, 1, 2, 108, 109, 110)]
        for cells in measure_rows(content)
    ]


def physicians(content):
    return _select_typed_columns(
        list(PHYSICIAN_COLUMNS), parse_measure_records(content), PHYSICIAN_COLUMNS
    )
