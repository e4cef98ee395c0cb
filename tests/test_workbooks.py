"""Workbook decoding, header mapping and catalog loads on small workbooks written by the test.

Every workbook here is made up for the test: a few rows with shared and
inline strings, numbers, booleans, blank rows, sparse cells and dates given
as serial numbers or text.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from ledgerline.operators.budget import splice_midyear
from ledgerline.operators.recon import cleanse_entries

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref: str, value, shared: list[str]) -> str:
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("shared:"):
        shared.append(value[len("shared:"):])
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'


def xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook; ``None`` cells are left out, ``"shared:x"`` goes to the shared strings."""
    shared: list[str] = []
    parts = {}
    for i, rows in enumerate(sheets.values(), start=1):
        body = "".join(
            f'<row r="{r}">' + "".join(_cell(f"{chr(65 + c)}{r}", v, shared)
                                       for c, v in enumerate(row) if v is not None) + "</row>"
            for r, row in enumerate(rows, start=1))
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>'
    names = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{_MAIN}" xmlns:r="{_DOC_RELS}"><sheets>{names}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{_RELS}">{rels}</Relationships>'
    items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN}">{items}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


def _folder(scratch: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)
    return scratch


EXPENSE_SHEET = [
    ["shared:source_no", "acct_period", "exp_amt", "posted"],
    ["shared:D1", 45658, "1,250.50", True],          # serial 45658 is 2025-01-01
    [None, None, None, None],                         # blank row
    ["D2", "2025/2/1", 3, False],
    ["D3", "2025-02", None, None],                    # year-month text, sparse row
]


def test_midyear_actuals_stay_within_the_plan_year(spark):
    plan = spark.createDataFrame([(dt.date(2025, 3, 1), 1), (dt.date(2025, 7, 1), 2)], "date date, amount int")
    actuals = spark.createDataFrame([(dt.date(2023, 3, 1), 3), (dt.date(2025, 3, 1), 4), (dt.date(2025, 8, 1), 5)],
                                    "date date, amount int")
    spliced = splice_midyear(plan, actuals, dt.date(2025, 7, 1)).collect()
    assert sorted(r.amount for r in spliced) == [2, 4]
