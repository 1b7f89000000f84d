"""Helpers that serialize small tables to each of the six file formats. All content is synthetic."""

import csv
import html
import io
import json
import pickle
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def as_csv(header, rows, delimiter=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows([header, *rows])
    return buffer.getvalue().encode("utf-8-sig")


def as_json(header, rows):
    """Return column-oriented JSON with row labels whose lexicographic and numeric order differ."""
    labelled_rows = list(enumerate(rows, 9))[::-1]
    columns = {
        name: {label: row[i] for label, row in labelled_rows}
        for i, name in enumerate(header)
    }
    return json.dumps(columns).encode()


def as_parquet(header, rows):
    buffer = io.BytesIO()
    pq.write_table(
        pa.table([[row[i] for row in rows] for i in range(len(header))], header), buffer
    )
    return buffer.getvalue()


def as_pickle(header, rows):
    return pickle.dumps(pd.DataFrame(rows, columns=header))


def as_html(header, rows):
    def render_row(tag, cells):
        texts = ("" if cell is None else html.escape(str(cell)) for cell in cells)
        return "<tr>" + "".join(f"<{tag}>{text}</{tag}>" for text in texts) + "</tr>"

    table = render_row("th", header) + "".join(render_row("td", row) for row in rows)
    return (
        f"<table>{table}</table><table><tr><td>second table</td></tr></table>".encode()
    )


def as_xlsx(header, rows):
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{html.escape(value)}</t></si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    sheet_rows = [
        "<row>"
        + "".join(render_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(row))
        + "</row>"
        for row_no, row in enumerate([header, *rows], 1)
    ]
    return build_workbook("".join(sheet_rows), "".join(shared_strings))


def build_workbook(sheet_rows, shared_strings="", styles=""):
    """Build an XLSX workbook whose first sheet is not the first one stored in the archive."""
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="data" r:id="b"/><sheet name="notes" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        f'<Relationship Id="d" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
        "</Relationships>",
        "worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_rows}</sheetData>'
        "</worksheet>",
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


WRITERS = {
    "csv": as_csv,
    "parquet": as_parquet,
    "json": as_json,
    "xlsx": as_xlsx,
    "html": as_html,
    "pickle": as_pickle,
}
