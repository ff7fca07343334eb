"""Spreadsheet workbooks (``.xlsx``) read as Spark tables.

A folder of workbooks is read with the ``binaryFile`` source; each workbook is decoded
inside one task (``mapInPandas``) with the standard library's ``zipfile`` and XML parser,
so the folder is read in parallel, one task per workbook, and nothing passes through the
driver. A sheet is parsed row by row, so its length does not matter for memory. Cells come out as text and are typed on the JVM side with ``try_cast``: a cell
that does not fit its column becomes null, to be caught by the load rules.

Each row keeps its origin (``source_file``, ``sheet_row``) as its load order.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, IntegerType, LongType, ShortType, StructType, TimestampNTZType,
                               TimestampType)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Rows handed on together.
BATCH_ROWS = 10_000


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(book: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rel_id = None
    for s in wb.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{_NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return None


def _elements(book: zipfile.ZipFile, path: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements called ``name``, each dropped from the tree once it has been used."""
    with book.open(path) as part:
        parents = []
        for event, element in ElementTree.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{_NS['m']}}}{name}":
                yield element
                parents[-1].remove(element)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in _elements(book, "xl/sharedStrings.xml", "si")]


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """``(row_number, {column_index: text})`` for every stored row of ``sheet``.

    Shared and inline strings, numbers (as stored), booleans and cached formula values
    are returned as text; empty cells are absent. A row without a number follows the one before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        path = _sheet_path(book, sheet)
        if path is None:
            return
        strings = _shared_strings(book)
        number = 0
        for row in _elements(book, path, "row"):
            number = int(row.get("r", number + 1))
            cells: dict[int, str] = {}
            col = -1
            for c in row.iterfind("m:c", _NS):
                ref = c.get("r")
                col = _col_index(_REF.match(ref).group(1)) if ref else col + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    text = strings[int(v.text)] if kind == "s" else v.text
                cells[col] = text
            yield number, cells


def _decode(sheet: str, width: int, first_row: int, header: list[str] | None, fallbacks: dict[str, str]):
    columns = ["source_file", "sheet_row"] + [f"c{i}" for i in range(width)]

    def rows_of(path: str, content: bytes) -> Iterator[list]:
        positions: list[int | None] = list(range(width))
        for number, cells in sheet_rows(content, sheet):
            if header is not None and number == 1:
                names = {text.strip(): col for col, text in cells.items()}
                positions = [names.get(name, names.get(fallbacks.get(name))) for name in header]
            elif number >= first_row:
                yield [path, number] + [cells.get(p) if p is not None else None for p in positions]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = rows_of(path, content)
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(part, columns=columns)
    return run


def _typed(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
        serial = text.try_cast("double")
        # Spreadsheet date serials count days from 1899-12-30, as wall-clock time.
        epoch = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
        stamp = F.timestamp_add("SECOND", F.round(serial * 86400).cast("long"), epoch)
        value = F.coalesce(stamp, F.try_to_timestamp(text).cast("timestamp_ntz"))
        return value.cast(dtype)
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        # Spreadsheets store every number as a double: accept "7" and "7.0", not "7.5".
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast(dtype))
    return text.try_cast(dtype)


def _read(spark: SparkSession, folder: str, sheet: str, schema: StructType, header: bool,
          fallbacks: dict[str, str] | None, first_row: int) -> DataFrame:
    width = len(schema.fields)
    names = [f.name for f in schema.fields] if header else None
    raw_schema = "source_file string, sheet_row long, " + ", ".join(f"c{i} string" for i in range(width))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    raw = files.mapInPandas(_decode(sheet, width, first_row, names, fallbacks or {}), raw_schema)
    return raw.select("source_file", "sheet_row",
                      *[_typed(F.col(f"c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_sheet_positional(spark: SparkSession, folder: str, sheet: str, schema: StructType,
                          first_row: int = 2) -> DataFrame:
    """Sheet ``sheet`` of every workbook under ``folder``, columns by position from ``first_row``."""
    return _read(spark, folder, sheet, schema, header=False, fallbacks=None, first_row=first_row)


def read_sheet_by_header(spark: SparkSession, folder: str, sheet: str, schema: StructType,
                         fallbacks: dict[str, str] | None = None) -> DataFrame:
    """Sheet ``sheet`` of every workbook, columns found by their header (row 1) names.

    ``fallbacks`` maps a wanted column to another header used when the wanted column is
    absent from a workbook (decided per workbook, not per cell). Unknown headers are
    ignored, so extra columns such as passwords are never read.
    """
    return _read(spark, folder, sheet, schema, header=True, fallbacks=fallbacks, first_row=2)


ROSTER_FALLBACKS = {"full_name": "position"}
