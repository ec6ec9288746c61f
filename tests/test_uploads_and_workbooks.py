"""Stored feeds, pay from workbooks and small faults of uploads, worked out by hand."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile
from decimal import Decimal

import pytest
from payfold.plans.consolidation import usd_cost_bridge
from tests.rows import feed

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RATES = [(1, "USD\tx\tUSD\tx\tx\t1"), (2, "EUR\tx\tUSD\tx\tx\t1.5")]


def workbook(rows: list[list[str]]) -> bytes:
    """A made-up workbook with inline text cells."""
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in r) + "</row>" for r in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{rel}"><sheets><sheet r:id="a"/></sheets></workbook>')
        package = "http://schemas.openxmlformats.org/package/2006/relationships"
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{package}"><Relationship Id="a" Target="sheet.xml"/></Relationships>')
        zf.writestr("xl/sheet.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


HOST = ["PS Number", "Name", "Current Category", "Company Code", "Base BU", "Business Unit", "Country",
        "Assignment CTC", "Currency", "VC"]
RETAINER = ["PS No", "Currency", "Service Fee", "Frequency Service Fee"]


def host_row(number: str, cost: str) -> list[str]:
    return [number, "A", "B", "C", "D", "E", "IN", cost, "EUR", "0"]


@pytest.fixture(scope="module")
def uploads(spark):
    root = tempfile.mkdtemp(prefix="payfold-uploads-")
    locked = bytearray(workbook([["x"]]))
    for at in range(len(locked)):  # the flag of encrypted members, in both kinds of header
        for mark, place in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
            if locked[at:at + 4] == mark:
                locked[at + place] |= 1
    files = {
        "HostCountry_May_2025_A.xlsx": workbook([["t"], HOST, host_row("7", "10"), host_row("7", "20"), host_row("8", "30")]),
        "HostCountry_May_2025_B.xlsx": workbook([["t"], HOST, host_row("9", "40"), host_row("PS-9", "1")]),
        "HostCountry_May_2025_C.xlsx": workbook([["t"], HOST[:-1], host_row("5", "99")[:-1]]),
        "Retainers_May_2025_A.xlsx": workbook([["t"], ["t"], RETAINER, ["PS-8", "USD", "100", "Monthly"],
                                               ["8", "USD", "1", "Annual"], ["TBD", "USD", "5", "Annual"]]),
        "Other_May_2025_A.xlsx": workbook([["t"], ["t"], RETAINER, ["3", "USD", "100", "Monthly"]]),
        "Retainers_May_2025_B.xlsx": bytes(locked), "Retainers_May_2025_C.xlsx": b"not a workbook"}
    spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "file_name string, content binary").write.parquet(
        f"{root}/workbook_files.parquet")
    spark.createDataFrame(RATES, "line_no bigint, line string").write.parquet(f"{root}/fx_lines.parquet")
    return root


def test_bridge_keeps_all_decimals(spark):
    root = tempfile.mkdtemp(prefix="payfold-bridge-")
    spark.createDataFrame([(1, "EUR\tx\tUSD\tx\tx\t1.0123456789")], "line_no bigint, line string").write.parquet(
        f"{root}/fx_lines.parquet")
    pay = [feed(spark, "salary_feed", [dict(row_seq=i, employee_id=1, currency="EUR", ctc=c)], f"2025-0{i}")
           for i, c in ((1, "100.0001"), (2, "250.0002"))]
    pay[0].union(pay[1]).write.parquet(f"{root}/salary_feed.parquet")
    for name in ("host_feed", "overseas_feed", "retainer_feed"):
        feed(spark, name, []).write.parquet(f"{root}/{name}.parquet")
    row = usd_cost_bridge(spark, root, "2025-01", "2025-02").first()
    assert row.changed_usd == Decimal("150.0001") * Decimal("1.0123456789")
    assert row.opening_usd + row.changed_usd == row.closing_usd
