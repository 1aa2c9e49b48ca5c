"""Ingesting a folder of spreadsheet workbooks (``.xlsx``) into one typed table.

Spark lists and reads the files (``binaryFile``), so the work spreads over files: every task decodes
whole workbooks with the standard library's ``zipfile`` and ``xml.etree`` inside ``mapInPandas`` and
streams the named sheet's rows out in batches.  Cell values are read as text (shared strings, inline
strings, numbers, booleans) and then cast by Spark to the requested types with ``try_cast``, so a
malformed cell becomes null instead of failing the job.  Formulas are read as their cached values;
styles and the older ``.xls`` format are not supported.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def sheet_rows(content: bytes, sheet: str) -> Iterator[list]:
    """Rows of the named sheet as lists of text values (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        rel_id = None
        for s in workbook.iter(f"{_MAIN}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{_REL}id")
        if rel_id is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        with z.open(sheet_path) as f:
            for _, el in ET.iterparse(f):
                if el.tag != f"{_MAIN}row":
                    continue
                values: list = []
                for c in el.iter(f"{_MAIN}c"):
                    i = _column_index(c.get("r")) if c.get("r") else len(values)
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        value = _text(c.find(f"{_MAIN}is"))
                    elif v is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "true" if v.text == "1" else "false"
                    else:
                        value = v.text
                    values.extend([None] * (i + 1 - len(values)))
                    values[i] = value
                yield values
                el.clear()


def workbook_scan(spark: SparkSession, path: str, sheet: str, columns: Mapping[str, DataType], batch_rows: int = 10000) -> DataFrame:
    """One typed table from the named sheet of every ``.xlsx`` file under ``path`` (see ``decode_workbooks``)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return decode_workbooks(files, sheet, columns, batch_rows=batch_rows)


def numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """``workbook_id`` and ``content`` of every ``.xlsx`` file under ``path``.

    The id is the number at the end of the file's name, or a hash of its path if there is none.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    number = F.regexp_extract("path", r"(\d+)\.xlsx$", 1).try_cast("bigint")
    return files.select(F.coalesce(number, F.xxhash64("path")).alias("workbook_id"), "content")


def decode_workbooks(files: DataFrame, sheet: str, columns: Mapping[str, DataType], content: str = "content", batch_rows: int = 10000,
                     keep: Sequence[str] = (), number: str | None = None) -> DataFrame:
    """One typed table from the named sheet of every workbook; ``content`` holds the bytes of one workbook per row.

    ``columns`` maps header names (first row of the sheet) to Spark types; columns missing from a
    workbook are null, extra columns are ignored.  Every row starts with the columns ``keep`` of its workbook and, if
    ``number`` names it, with its place below the header, from 1.
    """
    names = list(columns)
    lead = [files.schema[c] for c in keep] + ([StructField(number, IntegerType())] if number else [])
    text_schema = StructType([*lead, *[StructField(n, StringType()) for n in names]])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for *kept, workbook in pdf.itertuples(index=False, name=None):
                rows = sheet_rows(bytes(workbook), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                where = [header.index(n) if n in header else None for n in names]
                out: list[list] = []
                for k, r in enumerate(rows, 1):
                    cells = [r[i] if i is not None and i < len(r) else None for i in where]
                    out.append([*kept, *([k] if number else []), *cells])
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out, columns=text_schema.names, dtype=object)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=text_schema.names, dtype=object)

    # Ship this module's decoding code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    raw = files.select(*keep, F.col(content).alias("content")).where("content is not null").mapInPandas(decode, text_schema)
    return raw.select(*[f.name for f in lead], *[F.col(f"`{n}`").try_cast(t).alias(n) for n, t in columns.items()])
