"""Usage jobs: monthly loads and their checks, partner month metrics, release
bookkeeping and usage analytics over the partner tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise import schemas
from shelfwise.operators import metrics, usage
from shelfwise.plans.inputs import Inputs
from shelfwise.sources import loaders, muse, partitions, report_folders
from shelfwise.sources.tables import RELEASE_COLUMN, read_month_partitions, read_table


# -------------------------------------------------------------------- loads


def load_google_books_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales lines month by month; out-of-month lines are quarantined.
    Returns the loaded table."""
    inp = Inputs(spark, folder)
    table = inp.output("google_books_sales")
    loaders.load_google_books_sales(inp.sales, table, inp.output("google_books_sales_quarantine"))
    return read_month_partitions(spark, table, schemas.GOOGLE_BOOKS_SALES).select(
        "Transaction_Date", "Id", "Qty", "Primary_ISBN", "Country_of_Sale",
        "Publisher_Revenue", "Payment_Amount", "release_date",
    )


def google_books_sales_month_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per report month: lines dated outside the month. Months where ``ok`` is
    true are loaded; the others are refused, and the check's table lists them."""
    inp = Inputs(spark, folder)
    table, quarantine, checks = (inp.output("google_books_checked", name) for name in ("sales", "quarantine", "months"))
    loaders.load_google_books_months(inp.sales, table, quarantine, checks)
    return loaders.google_books_sales_month_check(inp.sales)


def load_jstor_country(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSTOR country usage month by month under the declared schema; rows
    missing required fields are quarantined and re-loaded months replaced."""
    inp = Inputs(spark, folder)
    table = inp.output("jstor_country")
    loaders.load_jstor_country(inp.jstor, table, inp.output("jstor_country_quarantine"))
    return read_month_partitions(spark, table, schemas.JSTOR_COUNTRY).select(
        "Country_Name", "Book_Title", "ISBN", "eISBN", "Usage_Type", "Usage_Month",
        "Total_Item_Requests", "release_date",
    )


def jstor_report_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSTOR release: the usage months its rows report and whether that is
    exactly the release month."""
    return loaders.jstor_report_month(Inputs(spark, folder).jstor)


def load_irus_oapen(spark: SparkSession, folder: str) -> DataFrame:
    """Load OAPEN item reports month by month. The written table keeps every
    column, the nested ``country`` and ``locations`` lists included (a NULL
    list stays NULL, an empty one empty); the returned frame shows the flat
    headline columns of the loaded rows."""
    inp = Inputs(spark, folder)
    table = inp.output("irus_oapen")
    loaders.load_irus_oapen(inp.oapen, table, inp.output("irus_oapen_quarantine"))
    return read_month_partitions(spark, table, schemas.IRUS_OAPEN).select(
        "ISBN", "book_title", "begin_date", "total_item_requests", "unique_item_requests",
        "version", "release_date",
    )


def _of_these_files(spark: SparkSession, table: str, schema: StructType, report: DataFrame) -> DataFrame:
    return read_month_partitions(spark, table, schema).join(report.select("file_month").distinct(), "file_month", "left_semi")


def ingest_muse_country(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape the lines of MUSE's monthly files to the country table, written by
    file and month of use; returns the rows of these files."""
    inp = Inputs(spark, folder)
    table = inp.output("muse_country")
    loaders.load_muse_country(inp.muse_report, table)
    return _of_these_files(spark, table, schemas.MUSE_COUNTRY, inp.muse_report).select(
        "book_id", "isbn", "title", "type", "usage", "country_id", "country", "release_date"
    )


def ingest_muse_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape the lines of MUSE's monthly files to the institution table, written
    by file and month of use; returns the rows of these files."""
    inp = Inputs(spark, folder)
    table = inp.output("muse_institution")
    loaders.load_muse_institution(inp.muse_report, table)
    return _of_these_files(spark, table, schemas.MUSE_INSTITUTION, inp.muse_report).select(
        "book_id", "isbn", "title", "type", "usage", "institution_ids", "institution", "release_date"
    )


def muse_report_month_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per MUSE monthly file: whether every line carries the file's year and
    month. Files that do are loaded; the others are refused, and the check's table lists them."""
    inp = Inputs(spark, folder)
    country, institution, checks = (inp.output("muse_checked", name) for name in ("country", "institution", "files"))
    loaders.load_muse_months(inp.muse_report, country, institution, checks)
    return muse.muse_report_month_check(inp.muse_report)


def load_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partners' monthly report files, whose headings change between
    months, and refuse files that hold lines of another month; returns the loaded rows."""
    inp = Inputs(spark, folder)
    rows = report_folders.load_report_folder(inp.table("report_lines"), inp.output("report_usage"), inp.output("report_files"))
    return rows.select("partner", "file_name", "line_no", "isbn", "title", "country", "value", "release_date")


# -------------------------------------------------------------- bookkeeping


def list_release_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per usage table: its loaded monthly releases, newest first, with row counts."""
    return partitions.release_counts(Inputs(spark, folder).usage_tables(), RELEASE_COLUMN)


def check_freshness(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Freshness of each usage table on ``run_date`` (default: today)."""
    return partitions.check_freshness(
        Inputs(spark, folder).usage_tables(), RELEASE_COLUMN, run_date or dt.date.today()
    )


# ------------------------------------------------------------ month metrics


def google_books_sales_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and month: Google Books units sold in total and per country of sale."""
    return metrics.google_books_sales_month(Inputs(spark, folder).sales)


def jstor_country_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per eISBN and month: JSTOR item requests in total and per country name."""
    return metrics.jstor_country_month(Inputs(spark, folder).jstor)


def jstor_book_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Per eISBN: descriptive JSTOR metadata, the largest value seen of each field."""
    return metrics.jstor_book_metadata(Inputs(spark, folder).jstor)


def muse_country_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISBN and month: MUSE full-book and chapter usage per country."""
    return metrics.muse_country_month(Inputs(spark, folder).muse_country)


def muse_institution_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISBN and month: MUSE full-book and chapter usage per institution."""
    return metrics.muse_institution_month(Inputs(spark, folder).muse_institution)


def irus_oapen_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and month: OAPEN totals of the five usage counts and the latest
    report version."""
    return metrics.irus_oapen_month(Inputs(spark, folder).oapen)


def irus_oapen_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, month and country name: OAPEN counts merged across report rows."""
    return metrics.irus_oapen_country_month(Inputs(spark, folder).oapen)


# ---------------------------------------------------------------- analytics


def late_usage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and release: rows reporting an earlier usage month than the release."""
    return usage.late_usage_rows(Inputs(spark, folder).usage_tables())


def top_books_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested JSTOR books of each release month."""
    return usage.top_books_per_month(Inputs(spark, folder).jstor)


def usage_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSTOR book and month: requests, the previous month's requests and the change."""
    return usage.usage_month_over_month(Inputs(spark, folder).jstor)


def approx_books_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct books read per JSTOR country name and month."""
    return usage.books_per_country(Inputs(spark, folder).jstor)


def approx_request_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of monthly requests per book, per release month."""
    return usage.approx_request_quantiles(Inputs(spark, folder).jstor)


def jstor_institution_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per eISBN and month: JSTOR item requests in total and per institution."""
    return metrics.jstor_institution_month(read_table(spark, folder, "jstor_institution")).select(
        "isbn13", "release_date", "total", "institutions"
    )


def google_analytics_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and month: web analytics downloads by format and part, views of the
    book's page, and each per country."""
    return metrics.google_analytics_month(read_table(spark, folder, "google_analytics"))


def irus_fulcrum_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and month: Fulcrum totals and its counts per country name."""
    reports = read_table(spark, folder, "item_reports")
    return metrics.irus_fulcrum_month(reports.where("partner = 'irus_fulcrum'"))


def worldreader_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per book and month: Worldreader's reads in total and per country."""
    rows = read_table(spark, folder, "item_reports").where("partner = 'worldreader'")
    return metrics.worldreader_month(rows.select(
        F.col("ISBN").alias("ISBN13"), "release_date", F.get("country.code", 0).alias("country_code"),
        F.get("country.name", 0).alias("country_name"), F.col("total_item_requests").alias("value"),
    ))
