"""Monthly loads (quarantine, idempotent re-load, refusal) and the streaming
running totals (restart resumes, late rows update their month), on small
made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources import loaders
from shelfwise.sources.tables import conform_to_schema
from shelfwise.streaming.usage_totals import current_totals, run_usage_stream, stage_usage_rows

D = dt.date


def _sales(spark):
    rows = [
        (D(2021, 3, 2), "a", 2, "9780000000001", "Imp", "T", D(2021, 3, 31)),
        (D(2021, 3, 9), "b", -1, "9780000000001", "Imp", "T", D(2021, 3, 31)),
        (D(2021, 4, 1), "c", 5, None, "Imp", "T", D(2021, 3, 31)),   # dated after its month
        (D(2021, 4, 3), "d", 1, "9780000000002", "Imp", "U", D(2021, 4, 30)),
    ]
    df = spark.createDataFrame(
        rows, "Transaction_Date date, Id string, Qty bigint, Primary_ISBN string, "
              "Imprint_Name string, Title string, release_date date")
    return conform_to_schema(df, schemas.GOOGLE_BOOKS_SALES)


def test_sales_load_quarantines_and_reloads_idempotently(spark, scratch_dir):
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    sales = _sales(spark)
    for _ in range(2):
        loaders.load_google_books_sales(sales, table, quarantine)
    loaded = spark.read.parquet(table)
    assert sorted(r.Id for r in loaded.collect()) == ["a", "b", "d"]
    assert [r.Id for r in spark.read.parquet(quarantine).collect()] == ["c"]
    # a re-load of one month replaces only that month
    loaders.load_google_books_sales(sales.where(F.col("Id") == "d"), table, quarantine)
    assert sorted(r.Id for r in spark.read.parquet(table).collect()) == ["a", "b", "d"]


def test_strict_sales_load_refuses_before_writing(spark, scratch_dir):
    table = os.path.join(scratch_dir, "strict")
    with pytest.raises(loaders.LoadRefused):
        loaders.load_google_books_sales(_sales(spark), table, table + "_q", strict=True)
    assert not os.path.exists(table)


def test_jstor_load_quarantines_rows_missing_required_fields(spark, scratch_dir):
    df = spark.createDataFrame(
        [("Peru", "Book", "Hist", "2022-01", 3, D(2022, 1, 31)),
         ("Peru", None, "Hist", "2022-01", 1, D(2022, 1, 31)),
         (None, "Book", "Hist", "2022-01", None, D(2022, 1, 31))],
        "Country_Name string, Book_Title string, Disciplines string, Usage_Month string, "
        "Total_Item_Requests bigint, release_date date")
    table = os.path.join(scratch_dir, "j")
    split = loaders.load_jstor_country(df, table, table + "_q")
    assert spark.read.parquet(table).count() == 2
    assert spark.read.parquet(table + "_q").count() == 1
    assert split.accepted.count() + split.rejected.count() == df.count()


def test_oapen_load_keeps_null_and_empty_lists(spark, scratch_dir):
    df = spark.createDataFrame(
        [("978a", "5", D(2022, 1, 31), None), ("978b", "5", D(2022, 1, 31), []),
         ("978c", None, D(2022, 1, 31), [])],
        "ISBN string, version string, release_date date, "
        "country array<struct<name:string, code:string, title_requests:bigint, "
        "total_item_investigations:bigint, total_item_requests:bigint, "
        "unique_item_investigations:bigint, unique_item_requests:bigint>>")
    table = os.path.join(scratch_dir, "o")
    loaders.load_irus_oapen(df, table, table + "_q")
    got = {r.ISBN: r.country for r in spark.read.parquet(table).collect()}
    assert got == {"978a": None, "978b": []}


def _usage(spark, rows):
    df = spark.createDataFrame(
        rows, "eISBN string, Usage_Month string, Total_Item_Requests bigint, release_date date")
    return conform_to_schema(df.withColumn("Book_Title", F.lit("B")), schemas.JSTOR_COUNTRY)


def test_stream_resumes_and_late_rows_update_their_month(spark, scratch_dir):
    source, ckpt, sink = (os.path.join(scratch_dir, n) for n in ("src", "ckpt", "sink"))
    stage_usage_rows(_usage(spark, [("978a", "2022-01", 3, D(2022, 1, 31)),
                                    ("978a", "2022-01", 2, D(2022, 1, 31)),
                                    ("978b", "2022-01", 1, D(2022, 1, 31))]), source)
    run_usage_stream(spark, source, ckpt, sink)
    first = {(r.eISBN, r.Usage_Month): r.requests for r in current_totals(spark, sink).collect()}
    assert first == {("978a", "2022-01"): 5, ("978b", "2022-01"): 1}
    # a later release carries a late row for January and a February row
    stage_usage_rows(_usage(spark, [("978a", "2022-01", 4, D(2022, 2, 28)),
                                    ("978a", "2022-02", 7, D(2022, 2, 28))]), source)
    run_usage_stream(spark, source, ckpt, sink)
    rows = {(r.eISBN, r.Usage_Month): (r.requests, r.n_rows, r.last_release)
            for r in current_totals(spark, sink).collect()}
    assert rows[("978a", "2022-01")] == (9, 3, D(2022, 2, 28))
    assert rows[("978a", "2022-02")] == (7, 1, D(2022, 2, 28))
    assert rows[("978b", "2022-01")] == (1, 1, D(2022, 1, 31))
    # February is loaded again, corrected: it counts once
    stage_usage_rows(_usage(spark, [("978a", "2022-02", 6, D(2022, 2, 28))]), source)
    run_usage_stream(spark, source, ckpt, sink)
    rows = {(r.eISBN, r.Usage_Month): r.requests for r in current_totals(spark, sink).collect()}
    assert rows == {("978a", "2022-01"): 5, ("978a", "2022-02"): 6, ("978b", "2022-01"): 1}


def test_a_release_may_arrive_in_two_deliveries(spark, scratch_dir):
    source, ckpt, sink = (os.path.join(scratch_dir, n) for n in ("src", "ckpt", "sink"))
    for requests in (3, 4):
        rows = _usage(spark, [("978a", "2022-01", requests, D(2022, 1, 31))])
        rows.write.mode("append").partitionBy("release_date").parquet(source)
        run_usage_stream(spark, source, ckpt, sink)
    assert [(r.requests, r.n_rows) for r in current_totals(spark, sink).collect()] == [(7, 2)]


def test_corrected_and_spoilt_months_leave_nothing_old(spark, scratch_dir):
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    sales = _sales(spark)
    loaders.load_google_books_sales(sales, table, quarantine)
    march = sales.where(F.col("release_date") == D(2021, 3, 31))
    loaders.load_google_books_sales(march.withColumn("Transaction_Date", F.lit(D(2021, 3, 5))), table, quarantine)
    assert sorted(r.Id for r in spark.read.parquet(table).collect()) == ["a", "b", "c", "d"]
    assert spark.read.schema(sales.schema).parquet(quarantine).count() == 0
    loaders.load_google_books_sales(march.withColumn("Transaction_Date", F.lit(None).cast("date")), table, quarantine)
    assert [r.Id for r in spark.read.parquet(table).collect()] == ["d"]
    assert sorted(r.Id for r in spark.read.parquet(quarantine).collect()) == ["a", "b", "c"]
