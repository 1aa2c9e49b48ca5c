"""Workbook ingestion on small workbooks written here (all cell values are made up for the tests)."""

import zipfile

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from meridian.plans.seeds import SHEET_NAMES, seed_workbook_table
from meridian.sources.workbook import sheet_rows, workbook_scan

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def write_workbook(path, sheets, shared):
    """A minimal .xlsx: ``sheets`` maps sheet names to worksheet XML bodies."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {REL}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PKG}>{rels}</Relationships>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        sst = "".join(f"<si><t>{t}</t></si>" for t in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Flag</t></is></c><c r="D1" t="s"><v>2</v></c></row>'
SHARED = ["Id", "Size", "Label", "big", "small"]


def test_cells_of_every_kind(scratch):
    body = HEADER + (
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2.5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="s"><v>3</v></c></row>'
        '<row r="3"><c r="A3"><v>2</v></c><c r="D3" t="s"><v>4</v></c></row>'
    )
    write_workbook(f"{scratch}/a.xlsx", {"Data": body, "Other": ""}, SHARED)
    with open(f"{scratch}/a.xlsx", "rb") as f:
        rows = list(sheet_rows(f.read(), "Data"))
    assert rows == [["Id", "Size", "Flag", "Label"], ["1", "2.5", "true", "big"], ["2", None, None, "small"]]


def test_folder_of_workbooks_becomes_one_typed_table(spark, scratch):
    body1 = HEADER + '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2.5</v></c><c r="D2" t="s"><v>3</v></c></row>'
    body2 = HEADER + '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="inlineStr"><is><t>n/a</t></is></c></row>'
    write_workbook(f"{scratch}/one.xlsx", {"Data": body1}, SHARED)
    write_workbook(f"{scratch}/two.xlsx", {"Data": body2}, SHARED)
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("not a workbook")
    df = workbook_scan(spark, scratch, "Data",
                       {"Id": LongType(), "Size": DoubleType(), "Flag": BooleanType(), "Label": StringType(),
                        "Missing": StringType()})
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 2.5, None, "big", None), (7, None, None, None, None)]


def test_seed_workbooks_of_a_table(spark, scratch):
    inline = lambda ref, text: f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    notes = f'<row r="1">{inline("A1", "Total Area")}</row><row r="2"><c r="A2"><v>9</v></c></row>'
    first = f'<row r="1">{inline("A1", "Class")}{inline("B1", "Total Area")}{inline("C1", "Shape Roundness")}</row>'
    write_workbook(f"{scratch}/a.xlsx", {"Notes": notes, "Seeds": first + f'<row r="2">{inline("A2", " High ")}<c r="C2"><v>0.123456789</v></c></row>' * 2}, [])
    with open(f"{scratch}/a.xlsx", "rb") as f:
        rows = [(1, "a.xlsx", bytearray(f.read()))]
    spark.createDataFrame(rows, "workbook_id long, file_name string, content binary").write.parquet(f"{scratch}/seed_workbooks.parquet")
    got = seed_workbook_table(spark, scratch)
    assert got.columns == list(SHEET_NAMES.values())
    assert [tuple(row) for row in got.collect()] == [(*[None] * 11, 0.123456789, " High ")] * 2
