"""Report files whose headings differ between months, and months that a check
refuses. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources import loaders, reports
from shelfwise.sources.tables import conform_to_schema

D = dt.date
LINES = {
    "a_google_books_2024_01.tsv": ["Transaction Date\tQty\tPrimary ISBN\tTitle\tCountry of Sale", '01/05/24\t2\t9781\t"Say ""so"""\tUS', "", "01/31/24\t-1\t\tB\t", "01/31/24"],
    "a_google_books_2024_02.tsv": ["\ufeffTitle\tCountry of Sale\tExtra\tPrimary ISBN\tQty\tTransaction Date", "C\tDE\tx\t9782\t5\t02/01/24"],
    "a_google_books_2024_03.tsv": ["Title\tQty\tTransaction Date", "C\t5\t03/01/24", "D\t5\t02/29/24"],
    "a_jstor_2024_01.tsv": ["Report_Name\tBook Usage", "Reporting_Period\t2024-01-01 to 2024-01-31", "", "Book Title\teISBN\tISBN\tReporting_Period_Total", "E\t9783\t9999\t7"],
    "a_jstor_2024_02.tsv": ["Report_Name\tBook Usage", "no table follows"],
    "a_jstor_collection_2024_01.csv": ['"Month, Year of monthdt",eisbn,book_title,entity_name,total_item_requests', 'January 2024,9784,"F, G",Peru,3'],
    "a_muse_2024_01.csv": ["isbn,title,year,month,usage", "9785,H,2024,1,4", "9785,H,2024,1,four"],
    "a_muse_2024_02.csv": ["isbn,title,year,month,usage", "9785,H,2024,,4"],
}
ROWS = [
    ("a_google_books_2024_01.tsv", 2, "9781", 'Say "so"', "US", 2),
    ("a_google_books_2024_01.tsv", 4, None, "B", None, -1),
    ("a_google_books_2024_01.tsv", 5, None, None, None, None),
    ("a_google_books_2024_02.tsv", 2, "9782", "C", "DE", 5),
    ("a_jstor_2024_01.tsv", 5, "9783", "E", None, 7),
    ("a_jstor_collection_2024_01.csv", 2, "9784", "F, G", "Peru", 3),
    ("a_muse_2024_01.csv", 2, "9785", "H", None, 4),
    ("a_muse_2024_01.csv", 3, "9785", "H", None, None),
]


def _lines(spark, files):
    rows = [("p", name, k, text) for name, lines in files.items() for k, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "partner string, file_name string, line_no bigint, text string")


def _loaded(frame):
    return sorted(map(tuple, frame.select("file_name", "line_no", "isbn", "title", "country", "value").collect()))


def _write(path, text, encoding):
    with open(path, "w", encoding=encoding, newline="") as file:
        file.write(text)


def test_google_books_folder_with_two_layouts(spark, scratch_dir):
    _write(f"{scratch_dir}/GoogleSalesTransactionReport_2024_01.csv", "Transaction Date\tId\tQty\tPublisher Revenue %\n01/02/24\ta\t3\t50%\n", "utf-16")
    _write(f"{scratch_dir}/GoogleSalesTransactionReport_2024_02.csv", 'Qty\tLine of Business\tId\tTransaction Date\n4\t"Re\ntail"\tb\t02/02/24\n', "utf-16")
    rows = reports.read_google_books_sales(spark, scratch_dir).accepted
    assert sorted((r.Id, r.Qty, r.Line_of_Business, r.Publisher_Revenue_Perc, r.release_date) for r in rows.collect()) == [
        ("a", 3, None, 50.0, D(2024, 1, 31)), ("b", 4, "Re\ntail", None, D(2024, 2, 29))]


def test_muse_and_collection_folders_with_two_layouts(spark, scratch_dir):
    muse, collection = os.path.join(scratch_dir, "muse"), os.path.join(scratch_dir, "a collection [1]")
    os.makedirs(muse)
    os.makedirs(collection)
    _write(f"{muse}/m_2024_01.csv", "isbn,year,month,usage\n9781,2024,1,5\n", "utf-8")
    _write(f"{muse}/m_2024_02.csv", "usage,isbns,month,year\n6,\"9782,9783\",2,2024\n", "utf-8")
    assert sorted((r.isbn or r.isbns, r.usage, r.file_month) for r in reports.read_muse_reports(spark, muse).collect()) == [("9781", 5, D(2024, 1, 31)), ("9782,9783", 6, D(2024, 2, 29))]
    _write(f"{collection}/c_1.csv", '\ufeffentity_name,eisbn,"Month, Year of monthdt",total_item_requests\nPeru,9781,January 2024,5\n', "utf-8")
    _write(f"{collection}/c_2.csv", '"Month, Year of monthdt",total_item_requests,eisbn,entity_name\nFebruary 2024,6,9782,Chile\n', "utf-8")
    rows = reports.read_jstor_collection(spark, collection.replace("[", "\\[").replace("]", "\\]")).accepted
    assert sorted((r.Country_Name, r.eISBN, r.Total_Item_Requests) for r in rows.collect()) == [("Chile", "9782", 6), ("Peru", "9781", 5)]


def test_quoted_titles_of_publisher_reports(spark, scratch_dir):
    _write(f"{scratch_dir}/j_2024_01.tsv", 'Book Title\tUsage Month\tTotal Item Requests\n"A ""new"" world"\t2024-01\t3\n', "utf-8")
    assert [r.Book_Title for r in reports.read_jstor_publisher_reports(spark, scratch_dir).collect()] == ['A "new" world']


def _muse(spark, rows):
    return conform_to_schema(spark.createDataFrame(rows, "isbn string, year bigint, month bigint, usage bigint, file_month date"), schemas.MUSE_REPORT)


JANUARY = [("9780000000001", 2024, 1, 1, D(2024, 1, 31)), ("9780000000001", 2024, 1, 2, D(2024, 1, 31))]


def test_late_lines_of_a_later_file_leave_their_month_complete(spark, scratch_dir):
    table = os.path.join(scratch_dir, "muse")
    loaders.load_muse_country(_muse(spark, JANUARY), table)
    february = [("9780000000001", 2024, 2, 3, D(2024, 2, 29)), ("9780000000001", 2024, 1, 4, D(2024, 2, 29))]
    loaders.load_muse_country(_muse(spark, february), table)
    january = spark.read.parquet(table).where("release_date = '2024-01-31'")
    assert sorted(r.usage for r in january.collect()) == [1, 2, 4]
    # February's file is corrected: its late line goes, and January keeps its own.
    loaders.load_muse_country(_muse(spark, february[:1]), table)
    assert sorted(r.usage for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_a_failing_muse_month_is_refused_while_others_load(spark, scratch_dir):
    country, institution, checks = (os.path.join(scratch_dir, n) for n in ("c", "i", "checks"))
    mixed = [("9780000000001", 2024, 2, 3, D(2024, 2, 29)), ("9780000000001", 2024, 1, 4, D(2024, 2, 29))]
    loaders.load_muse_months(_muse(spark, JANUARY + mixed), country, institution, checks)
    assert sorted(r.usage for r in spark.read.parquet(country).collect()) == sorted(r.usage for r in spark.read.parquet(institution).collect()) == [1, 2]
    assert {str(r.file_month): r.consistent for r in spark.read.parquet(checks).collect()} == {"2024-01-31": True, "2024-02-29": False}


def test_a_failing_sales_month_is_refused_while_others_load(spark, scratch_dir):
    table, quarantine, checks = (os.path.join(scratch_dir, n) for n in ("t", "q", "checks"))
    rows = [("a", D(2024, 1, 5), D(2024, 1, 31)), ("b", D(2024, 2, 5), D(2024, 2, 29)), ("c", D(2024, 3, 1), D(2024, 2, 29)), ("d", None, None)]
    sales = conform_to_schema(spark.createDataFrame(rows, "Id string, Transaction_Date date, release_date date"), schemas.GOOGLE_BOOKS_SALES)
    loaders.load_google_books_months(sales, table, quarantine, checks)
    assert [r.Id for r in spark.read.parquet(table).collect()] == ["a"]
    assert {r.n_outside for r in spark.read.parquet(checks).where("NOT ok").collect()} == {1}


@pytest.mark.parametrize("spoilt", ["2024-01-31", "2024-02-29"])
def test_a_month_left_without_rows_touches_no_other(spark, scratch_dir, spoilt):
    table = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([("a", D(2024, 1, 31)), ("b", D(2024, 2, 29))], "Id string, release_date date").withColumn("Transaction_Date", F.col("release_date"))
    sales = conform_to_schema(rows, schemas.GOOGLE_BOOKS_SALES)
    loaders.load_google_books_sales(sales, table, table + "_q")
    other = [f"{table}/release_date={m}" for m in ("2024-01-31", "2024-02-29") if m != spoilt][0]
    before = sorted(os.listdir(other))
    loaders.load_google_books_sales(sales.where(F.col("release_date") == spoilt).withColumn("Transaction_Date", F.lit(None).cast("date")), table, table + "_q")
    assert spark.read.parquet(table).count() == 1 and sorted(os.listdir(other)) == before
