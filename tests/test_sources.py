"""Readers over small files the tests write themselves."""

from __future__ import annotations

import csv
import datetime as dt
import os
import sqlite3

from merchlens.sources.files import read_csv, read_sqlite_files


def test_large_csv_without_line_breaks_is_split(spark, scratch):
    path = os.path.join(scratch, "large.csv")
    spark.range(200_000).selectExpr("id", "concat('a, ', id) AS label").coalesce(1).write.options(header=True).csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        df = read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 4
        assert df.where("label = concat('a, ', id)").count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_upload_infers_types_and_keeps_text(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    # Made-up upload rows: quotes, commas, a line break, padding, non-ASCII text, an empty field.
    rows = [["customer_id", "name", "country"], ["1", ' Zoë, "the" \n second ', "DE"],
            ["2", "", "  FR "], ["3000000000", "Ünal", ""]]
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh).writerows(rows)
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"customer_id": "bigint", "name": "string", "country": "string"}
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, ' Zoë, "the" \n second ', "DE"), (2, None, "  FR "), (3000000000, "Ünal", None)]


def test_embedded_database_files_read_every_row_once(spark, scratch):
    schema = "order_id BIGINT, status STRING, order_date DATE"
    # Made-up store files: a repeated row and a NULL date must come back as they are.
    for name, rows in {"north.db": [(1, "delivered", "2024-01-02"), (1, "delivered", "2024-01-02")],
                       "south.db": [(2, None, None), (3, "canceled", "2024-02-29")]}.items():
        con = sqlite3.connect(os.path.join(scratch, name))
        con.execute("CREATE TABLE orders (order_id INTEGER, status TEXT, order_date TEXT)")
        con.executemany("INSERT INTO orders VALUES (?, ?, ?)", rows)
        con.commit()
        con.close()
    df = read_sqlite_files(spark, f"{scratch}/*.db", "orders", schema, date_columns=("order_date",))
    got = sorted((r.order_id, r.status, r.order_date, r.source_file) for r in df.collect())
    assert got == [(1, "delivered", dt.date(2024, 1, 2), "north.db"), (1, "delivered", dt.date(2024, 1, 2), "north.db"),
                   (2, None, None, "south.db"), (3, "canceled", dt.date(2024, 2, 29), "south.db")]


def _tiny_workbook(path):
    """A made-up two-sheet .xlsx using shared strings, numbers and a gap in a row."""
    import zipfile
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="orders" sheetId="1" r:id="rId1"/><sheet name="notes" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>order_id</t></si><si><t>country</t></si>'
                   '<si><t>quantity</t></si><si><t>Österreich</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>2</v></c></row>'
                   '<row r="3"><c r="A3"><v>8</v></c><c r="C3"><v>5</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')


def test_workbook_sheets_become_tables(spark, scratch):
    from merchlens.sources.files import read_workbook_cells, workbook_table
    _tiny_workbook(os.path.join(scratch, "shop.xlsx"))
    cells = read_workbook_cells(spark, f"{scratch}/*.xlsx")
    assert sorted(r.sheet for r in cells.select("sheet").distinct().collect()) == ["notes", "orders"]
    table = workbook_table(cells, "orders", "order_id BIGINT, quantity BIGINT, country STRING")
    got = sorted(tuple(r) for r in table.collect())
    assert got == [(7, 2, "Österreich", "shop.xlsx", "orders"), (8, 5, None, "shop.xlsx", "orders")]


def test_date_cells_of_workbooks_read_as_dates():
    """The workbook is made up here: one row of numbers, some in cells with a date format."""
    import io
    import zipfile

    from merchlens.sources.files import workbook_sheets
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cells(date1904):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as z:
            z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><workbookPr date1904="{date1904}"/>'
                       '<sheets><sheet name="s" sheetId="1" r:id="a"/></sheets></workbook>')
            z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                       '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd hh:mm:ss.000"/>'
                       '<numFmt numFmtId="171" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                       '<xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>45292</v></c><c r="B1" s="1"><v>45292</v></c>'
                       '<c r="C1" s="2"><v>45292.25000001157</v></c><c r="D1" s="3"><v>45292</v></c><c r="E1" s="1"><v>59</v></c></row></sheetData></worksheet>')
        return [c for _, _, c in workbook_sheets(buffer.getvalue())][0]
    assert cells(0) == ["45292", "2024-01-01", "2024-01-01 06:00:00.001", "45292", "1900-02-28"]
    assert cells(1)[1] == "2028-01-02"
