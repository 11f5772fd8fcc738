"""Uploaded files: CSV with a header, folders of embedded database files and workbooks.

Embedded database files and workbooks cannot be split, so they are read with the
``binaryFile`` source, one file per row, and decoded on the executors in
``mapInPandas``: parallelism comes from the number of files, and nothing passes
through the driver. Each file must stay under the 2 GB binary-row limit.
"""

from __future__ import annotations

import os
import re
import sqlite3
import zipfile
from datetime import datetime, timedelta
from io import BytesIO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from merchlens.sources.sinks import CSV_OPTIONS, has_line_breaks
from merchlens.functions.shipping import ship_with_udfs

# Code run by Python workers ships with the UDFs that use it.
ship_with_udfs(__name__)


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             multi_line: bool | None = None) -> DataFrame:
    """A CSV file (or folder) with a header row; types inferred unless ``schema`` is given.

    Quoted fields may hold commas, doubled quotes and line breaks. One task reads each whole
    file if there are line breaks in fields (``multi_line``; found out by a pass over the
    lines unless given); otherwise large files are split. Leading and trailing blanks are
    kept. Inferred 32-bit integer columns are widened to BIGINT, the type ids and counts
    use everywhere else.
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if schema:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.select(*[F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, IntegerType)
                       else F.col(f.name) for f in df.schema.fields])


# --- embedded database files ---------------------------------------------------------------

def _sqlite_reader(table: str, columns: list[str], batch_rows: int):
    query = f'SELECT {", ".join(chr(34) + c + chr(34) for c in columns)} FROM "{table}"'

    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(bytes(content))
                    cur = con.execute(query)
                    name = os.path.basename(path)
                    while True:
                        rows = cur.fetchmany(batch_rows)
                        if not rows:
                            break
                        frame = pd.DataFrame.from_records(rows, columns=columns)
                        frame["source_file"] = name
                        yield frame
                finally:
                    con.close()

    return read


def read_sqlite_files(spark: SparkSession, path_glob: str, table: str, schema: str,
                      date_columns: tuple[str, ...] = (), batch_rows: int = 10000) -> DataFrame:
    """The same table read from every embedded database file matching ``path_glob``.

    ``schema`` declares the table's columns; ``date_columns`` hold ISO 'YYYY-MM-DD' text
    and are read back as DATE (NULL stays NULL). Adds ``source_file``, the file's base
    name. Every row of every file appears exactly once.
    """
    declared = StructType.fromDDL(schema)
    raw_fields = [StructField(f.name, StringType() if f.name in date_columns else f.dataType, True)
                  for f in declared.fields]
    raw_schema = StructType(raw_fields + [StructField("source_file", StringType(), True)])
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    rows = files.mapInPandas(_sqlite_reader(table, [f.name for f in declared.fields], batch_rows), raw_schema)
    return rows.select(*[F.col(c).try_cast("date").alias(c) if c in date_columns else F.col(c)
                         for c in [f.name for f in declared.fields]], "source_file")


# --- spreadsheet workbooks ---------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Built-in number formats that show a date or time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """The cell style indexes whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode") or "" for f in root.iterfind("m:numFmts/m:numFmt", _NS)}

    def shows_date(number: int) -> bool:
        if number not in own:
            return number in _DATE_FORMATS
        # Quoted text, escaped characters, and colours or conditions in brackets are no date parts.
        code = re.sub(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", own[number], flags=re.I)
        return bool(re.search("[ymdhs]", re.sub("general", "", code, flags=re.I), re.I))
    return {str(i) for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if shows_date(int(xf.get("numFmtId") or 0))}


def _day_text(number: float, from_1904: bool) -> str:
    """A day number as an ISO date, with the time to the millisecond if it has one.

    Day numbers from 1900 count a 29 February 1900 that never was, so those before it start a day later.
    """
    start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if number >= 60 else 31)
    moment = start + timedelta(milliseconds=round(number * 86_400_000))
    whole = moment.time() == datetime.min.time()
    return moment.date().isoformat() if whole else moment.isoformat(sep=" ", timespec="milliseconds")


def _cell_text(cell, shared: list[str], date_styles: set[str] = frozenset(), from_1904: bool = False) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in (None, "n") and cell.get("s") in date_styles:
        return _day_text(float(v.text), from_1904)
    return v.text


def workbook_sheets(content: bytes):
    """Yield (sheet name, row number, cell texts) for every row of an .xlsx workbook.

    Reads cell values, with the standard library. Numbers in cells with a date format become
    ISO dates, by the workbook's date system; other numbers stay as they are.
    """
    with zipfile.ZipFile(BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        settings = wb.find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        date_styles = _date_styles(z)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            member = target if target.startswith("xl/") else f"xl/{target}"
            row_tag = f"{{{_NS['m']}}}row"
            # Rows are streamed and released one at a time, so a large sheet is never
            # held as a whole element tree.
            with z.open(member) as fh:
                for _, row in ElementTree.iterparse(fh, events=("end",)):
                    if row.tag != row_tag:
                        continue
                    cells: dict[int, str | None] = {}
                    for c in row.findall("m:c", _NS):
                        letters = _CELL_REF.match(c.get("r")).group(1)
                        cells[_column_index(letters)] = _cell_text(c, shared, date_styles, from_1904)
                    width = max(cells) + 1 if cells else 0
                    yield sheet.get("name"), int(row.get("r")), [cells.get(i) for i in range(width)]
                    row.clear()


_CHUNK_ROWS = 10000


def _workbook_reader(batches):
    columns = ["source_file", "sheet", "row", "cells"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = os.path.basename(path)
            recs = []
            for sheet, r, cells in workbook_sheets(bytes(content)):
                recs.append((name, sheet, r, cells))
                if len(recs) >= _CHUNK_ROWS:
                    yield pd.DataFrame.from_records(recs, columns=columns)
                    recs = []
            if recs:
                yield pd.DataFrame.from_records(recs, columns=columns)


def read_workbook_cells(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every row of every sheet of the workbooks matching ``path_glob``, as cell texts."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(_workbook_reader,
                             "source_file STRING, sheet STRING, row BIGINT, cells ARRAY<STRING>")


def workbook_table(cells: DataFrame, sheet: str, schema: str) -> DataFrame:
    """One sheet's rows as a table: the first row of each file is its header.

    Values are matched to ``schema`` columns by header name and cast with ``try_cast``
    (unreadable values become NULL). Rows are tagged with ``source_file`` and ``sheet``.
    """
    declared = StructType.fromDDL(schema)
    rows = cells.where(F.col("sheet") == sheet)
    headers = (rows.groupBy("source_file").agg(F.min_by("cells", "row").alias("header"),
                                                F.min("row").alias("_first")))
    body = rows.join(headers, "source_file").where(F.col("row") > F.col("_first"))
    cols = []
    for f in declared.fields:
        pos = F.array_position("header", f.name)
        cols.append(F.when(pos > 0, F.try_element_at("cells", pos.cast("int"))).try_cast(f.dataType)
                    .alias(f.name))
    return body.select(*cols, "source_file", "sheet")


# --- external databases ----------------------------------------------------------------------

def read_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A table or a parenthesised query from a database over JDBC, split across tasks.

    With ``partition_column`` and bounds, Spark issues ``partitions`` range queries in
    parallel; filters and projections applied later are pushed into those queries.
    The JDBC driver for the database must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()

