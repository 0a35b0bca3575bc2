"""Reading one named sheet from many spreadsheet workbooks (.xlsx) as one table.

Workbooks are found with a ``binaryFile`` scan (path pattern, optionally recursive); each file's
bytes are parsed inside a task with the standard ``zipfile`` and ``xml`` modules, so files are read
in parallel. Cells come back as text and are cast to the requested schema by Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def sheet_rows(data: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of the named sheet as lists of cell texts (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        rid = None
        for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return []
        target = targets[rid].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        root = ElementTree.fromstring(z.read(path))
    out = []
    for row in root.find("m:sheetData", _NS).findall("m:row", _NS):
        cells = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            cells[_col_index(c.get("r"))] = val if val != "" else None
        width = max(cells) + 1 if cells else 0
        out.append([cells.get(i) for i in range(width)])
    return out


def read_workbooks(spark: SparkSession, pattern: str, sheet: str, schema: StructType | str, recursive: bool = False) -> DataFrame:
    """The named sheet of every workbook matching ``pattern``, first row as header, cast to ``schema``."""
    ship_package(spark)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = [f.name for f in schema.fields]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(pattern).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for content in pdf["content"]:
                table = sheet_rows(bytes(content), sheet)
                if not table:
                    continue
                header = [h.strip() if h else h for h in table[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in table[1:]:
                    rows.append([r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names])
            yield pd.DataFrame(rows, columns=names)

    text = files.mapInPandas(parse, ", ".join(f"`{n}` string" for n in names))
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
