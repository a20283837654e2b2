"""Report-file readers on small files written by the tests (made-up report
rows, with odd ones: blank lines, short lines, percent signs, a byte-order
mark, out-of-month lines, repeated headings)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shelfwise.sources import reports


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_heading_rule():
    assert reports.normalise_heading("Book Visits (BV)") == "Book_Visits_BV_"
    assert reports.normalise_heading("List Price [tax inclusive]") == "List_Price_tax_inclusive_"
    assert reports.normalise_heading("Publisher Revenue %") == "Publisher_Revenue_Perc"
    assert reports.normalise_heading("Non-Unique Buy Clicks") == "Non_Unique_Buy_Clicks"


def test_google_books_traffic_and_sales(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "gb")
    traffic = (
        "Primary ISBN\tTitle\tBook Visits (BV)\tBV with Pages Viewed\tNon-Unique Buy Clicks\t"
        "BV with Buy Clicks\tBuy Link CTR\tPages Viewed\n"
        "9780000000001\tA \"quoted\" title\t10\t5\t3\t2\t20.5%\t40\n"
        "9780000000002\tB\t0\t0\t0\t0\t0%\t0\n"
    )
    _write(folder, "GoogleBooksTrafficReport_2021_03.csv", traffic, "utf-16")
    rows = reports.read_google_books_traffic(spark, os.path.join(folder, "GoogleBooksTraffic*")).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.Primary_ISBN == "9780000000001"][0]
    assert first.Buy_Link_CTR == 20.5 and first.Book_Visits_BV_ == 10
    assert first.release_date == dt.date(2021, 3, 31)

    sales = (
        "Transaction Date\tId\tQty\tPrimary ISBN\tImprint Name\tTitle\tCountry of Sale\t"
        "Publisher Revenue %\tPublisher Revenue\n"
        "03/02/21\tA1\t1\t9780000000001\tImp\tT\tGB\t52.5%\t3.5\n"
        "04/01/21\tA2\t-1\t9780000000001\tImp\tT\tGB\t52.5%\t-3.5\n"
    )
    _write(folder, "GoogleSalesTransactionReport_2021_03.csv", sales, "utf-16")
    split = reports.read_google_books_sales(spark, os.path.join(folder, "GoogleSales*"))
    ok, bad = split.accepted.collect(), split.rejected.collect()
    assert [r.Id for r in ok] == ["A1"] and [r.Id for r in bad] == ["A2"]
    assert ok[0].Transaction_Date == dt.date(2021, 3, 2)
    assert ok[0].Publisher_Revenue_Perc == 52.5 and ok[0].Line_of_Business is None


def test_jstor_publisher_reports_with_and_without_preamble(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "jstor")
    new = (
        "Report_Name\tBook Usage by Country\n"
        "Reporting_Period\t2022-05-01 to 2022-05-31\n"
        "\n"
        "Country Name\tBook Title\teISBN\tUsage Type\tTotal Item Requests\tMay-2022\n"
        "France\tBook A\t9780000000001\tRequests\t7\t7\n"
        "Peru\tBook B\t9780000000002\n"
    )
    old = (
        "Country Name\tBook Title\teISBN\tUsage Month\tTotal Item Requests\n"
        "Chile\tBook C\t9780000000003\t2019-02\t4\n"
    )
    _write(folder, "new_country.tsv", new)
    _write(folder, "old_country.tsv", old)
    rows = {r.Book_Title: r for r in reports.read_jstor_publisher_reports(spark, folder).collect()}
    assert rows["Book A"].Total_Item_Requests == 7 and rows["Book A"].Usage_Month == "2022-05"
    assert rows["Book A"].release_date == dt.date(2022, 5, 31)
    assert rows["Book B"].Total_Item_Requests is None and rows["Book B"].Country_Name == "Peru"
    assert rows["Book C"].release_date == dt.date(2019, 2, 28)
    months = {os.path.basename(r.file): r.single_month for r in reports.jstor_report_months(spark, folder).collect()}
    assert months == {"new_country.tsv": True, "old_country.tsv": True}

    inst = (
        "Report_Name\tBook Usage by Institution\n"
        "Reporting_Period\t2022-05-01 to 2022-06-30\n"
        "\n"
        "Institution\tBook Title\teISBN\tReporting Period Total\n"
        "Uni\tBook A\t9780000000001\t3\n"
    )
    _write(os.path.join(scratch_dir, "inst"), "inst.tsv", inst)
    irow = reports.read_jstor_publisher_reports(spark, os.path.join(scratch_dir, "inst"), "Institution").first()
    assert irow.Institution == "Uni" and irow.Total_Item_Requests == 3
    check = reports.jstor_report_months(spark, os.path.join(scratch_dir, "inst")).first()
    assert check.single_month is False


def test_jstor_collection(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "coll")
    good = (
        "\ufeffentity_name,\"Month, Year of monthdt\",publisher,item_doi,book_title,authors,eisbn,total_item_requests\n"
        "Norway,September 2023,Pub,10.1/x,\"Title, with comma\",Ann,9780000000001,5\n"
    )
    bad = (
        "entity_name,\"Month, Year of monthdt\",publisher,item_doi,book_title,authors,eisbn,total_item_requests\n"
        "Norway,September 2023,Pub,10.1/y,T2,Bo,9780000000002,1\n"
        "Spain,October 2023,Pub,10.1/y,T2,Bo,9780000000002,2\n"
    )
    _write(folder, "a.csv", good)
    _write(folder, "b.csv", bad)
    split = reports.read_jstor_collection(spark, folder)
    ok = split.accepted.collect()
    assert len(ok) == 1 and ok[0].Country_Name == "Norway"
    assert ok[0].ISBN == ok[0].eISBN == "9780000000001" and ok[0].Usage_Month == "2023-09"
    assert ok[0].Book_Title == "Title, with comma" and ok[0].release_date == dt.date(2023, 9, 30)
    assert split.rejected.count() == 2


def test_fulcrum_pairs_items_and_nests_countries(spark, scratch_dir):
    def item(i, pub, instances):
        return {"IRUS_Item_ID": i, "ISBN": "978" + i, "Item": "T" + i, "Publisher": pub,
                "Authors": "A", "Performance_Instances": instances}

    counts = {"Total_Item_Investigations": 5, "Total_Item_Requests": 3,
              "Unique_Item_Investigations": 2, "Unique_Item_Requests": 1}
    totals = [item("1", "P", [{"Event_Month": "2022-04-01", "Metric_Type_Counts": counts}]),
              item("2", "Other", [{"Event_Month": "2022-04-01", "Metric_Type_Counts": counts}]),
              item("3", "P", [{"Event_Month": "2022-04-01", "Metric_Type_Counts": counts}])]
    country = [item("1", "P", [
        {"Country": {"Country": "Kenya", "Country_Code": "KE"}, "Metric_Type_Counts": counts},
        {"Country": {"Country": "Japan", "Country_Code": "JP"}, "Metric_Type_Counts": {"Total_Item_Requests": 1}},
    ]), item("2", "Other", [])]
    t = spark.read.json(spark.sparkContext.parallelize([json.dumps(x) for x in totals]))
    c = spark.read.json(spark.sparkContext.parallelize([json.dumps(x) for x in country]))
    split = reports.ingest_fulcrum(t, c, publishers=["P"])
    ok = split.accepted.collect()
    assert [r.proprietary_id for r in ok] == ["1"]
    assert ok[0].event_month == "2022-04" and ok[0].total_item_requests == 3
    assert ok[0].release_date == dt.date(2022, 4, 30)
    assert sorted((x.name, x.total_item_requests) for x in ok[0].country) == [("Japan", 1), ("Kenya", 3)]
    assert [r.proprietary_id for r in split.rejected.collect()] == ["3"]


def test_discovery_mapping_and_pairing(spark):
    sheet = spark.createDataFrame(
        [("9780000000001", "10", "2020-01-01", "First", 1), ("9780000000009", "10", "2020-02-01", "Later", 2),
         ("", "11", "2020-01-01", "No ISBN", 3), ("9780000000002", "12", "2030-01-01", "Future", 4),
         ("9780000000003", "13", "2020-01-01", "Third", 5)],
        "ISBN13 string, discovery_eprintid string, date string, title_list_title string, row long",
    )
    mapping = reports.discovery_mapping(sheet, dt.date(2025, 1, 1))
    assert {r.eprint_id: r.ISBN for r in mapping.collect()} == {"10": "9780000000009", "13": "9780000000003"}

    ts = {"format": "YYYY-MM", "from": "2023-01", "to": "2023-01"}
    rec = "struct<set:struct<value:string>,timescale:struct<format:string,`from`:string,`to`:string>," \
          "origin:struct<url:string,name:string>,records:array<struct<value:string,count:bigint>>>"
    totals = spark.createDataFrame(
        [({"value": "10"}, ts, {"url": "u", "name": "n"}, [{"value": None, "count": 9}]),
         ({"value": "13"}, ts, {"url": "u", "name": "n"}, [{"value": None, "count": 0}])], rec)
    country = spark.createDataFrame(
        [({"value": "10"}, ts, None, [{"value": "GB", "count": 5}, {"value": "FR", "count": 4}]),
         ({"value": "13"}, ts, None, None)], rec)
    split = reports.ingest_discovery(country, totals, mapping, F.lit(dt.date(2023, 1, 31)))
    rows = {r.eprint_id: r for r in split.accepted.collect()}
    assert rows["10"].ISBN == "9780000000009" and rows["10"].total_downloads == 9
    assert len(rows["10"].country) == 2 and rows["13"].country == []
    assert split.rejected.count() == 0


def test_ucl_sales_sheet(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ucl")
    sheet = (
        " ISBN ,Qty,Year,Month,Free/Paid/Return?,Country,Book,Qty\n"
        "9780000000001,3,2021,4, Paid ,UK,Book A,99\n"
        ",,,,,,,\n"
        "12345,1,,,gift,FR,Book B\n"
    )
    _write(folder, "ucl_sales_2021_05.csv", sheet)
    rows = reports.read_ucl_sales(spark, folder).orderBy("Title").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.ISBN13, a.Quantity, a.Sale_Type, a.release_date) == ("9780000000001", 3, "paid", dt.date(2021, 4, 30))
    assert (b.ISBN13, b.Sale_Type, b.Year, b.Month, b.release_date) == (None, None, 2021, 5, dt.date(2021, 5, 31))
    assert a.sheet_month == b.sheet_month == "202105"


def test_muse_reports_from_gzip_csv(spark, scratch_dir):
    import gzip

    folder = os.path.join(scratch_dir, "muse")
    os.makedirs(folder)
    text = (
        "Book_ID,ISBNs,Title,Year,Month,Type,Usage,Country,Country_ID,Institution,Institution_IDs\n"
        "b1,\"9780000000001, 0306406152\",A BOOK,2022,3,Full Book,4,Peru,PE,,\n"
        "b2,,Other,2022,3,chapter ,2,Chile,CL,Uni,7\n"
    )
    with gzip.open(os.path.join(folder, "muse_2022_03.csv.gz"), "wt") as f:
        f.write(text)
    rows = {r.book_id: r for r in reports.read_muse_reports(spark, folder).collect()}
    assert rows["b1"].isbns == "9780000000001, 0306406152" and rows["b1"].usage == 4
    assert rows["b1"].file_month == dt.date(2022, 3, 31) and rows["b1"].isbn is None
    assert rows["b2"].institution == "Uni" and rows["b2"].type == "chapter "


def test_irus_oapen_json_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "oapen")
    os.makedirs(folder)
    lines = [
        {"ISBN": "9780000000001", "version": "5", "total_item_requests": 3,
         "country": [{"name": "Peru", "code": "PE", "total_item_requests": 3}], "locations": [],
         "extra_field": "dropped"},
        {"ISBN": None, "version": "5", "country": None},
    ]
    with open(os.path.join(folder, "oapen_2023_11.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    rows = reports.read_irus_oapen(spark, folder).collect()
    assert len(rows) == 2 and all(r.release_date == dt.date(2023, 11, 30) for r in rows)
    first = [r for r in rows if r.ISBN][0]
    assert first.country[0].code == "PE" and first.locations == []
    assert "extra_field" not in rows[0].asDict()
