"""Build small XLSX files."""

import io
import zipfile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from the XML of each sheet's rows and of the shared string items."""
    entries = "".join(
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="s{index}" Target="/xl/tab{index}.xml"/>'
        for index in range(len(sheets))
    )
    relationships += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    for index, rows in enumerate(sheets.values()):
        parts[f"xl/tab{index}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
