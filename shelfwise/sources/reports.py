"""Ingest of partner report files into the usage tables' shapes.

Each reader takes a path (a file, a folder or a glob) holding any number of
monthly report files and returns rows shaped like the partner's usage table,
with ``release_date`` (the report month's last day) taken from the file name
or the report itself. Files are read by Spark's file sources, so a folder of
many months is read by many tasks at once; text is parsed with built-in
column functions only.

Heading rule shared by the reports: ``%`` becomes ``Perc`` and every run of
characters other than letters, digits and ``_`` becomes one ``_``
("Book Visits (BV)" -> "Book_Visits_BV_"). Headings may change their order, name
and number between files: each file is read by its own.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise import schemas
from shelfwise.sources.loaders import Split, split_rows
from shelfwise.sources.report_lines import by_headings, file_headings, text_lines

FILE = "_file"


def normalise_heading(name: str) -> str:
    """Column name of a report heading (see module docstring)."""
    return re.sub(r"[^0-9A-Za-z_]+", "_", name.replace("\ufeff", "").replace("%", "Perc"))


def normalised_heading_col(c: Column) -> Column:
    """:func:`normalise_heading` as a column expression."""
    return F.regexp_replace(F.replace(c, F.lit("%"), F.lit("Perc")), r"[^0-9A-Za-z_]+", "_")


def month_from_path(path: Column, pattern: str = r"(\d{4})_(\d{2})") -> Column:
    """Last day of the month named in a file path by ``pattern`` (groups:
    year, month); NULL when the path names no valid month."""
    y = F.regexp_extract(path, pattern, 1)
    m = F.regexp_extract(path, pattern, 2)
    return F.last_day(F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd"))


def _blank(c: str) -> Column:
    """NULL or only spaces."""
    return F.coalesce(F.trim(F.col(c)), F.lit("")) == ""


def strip_percent(c: Column) -> Column:
    """'12.5%' -> 12.5 (DOUBLE); unparsable text gives NULL."""
    return F.trim(F.regexp_replace(c, "%", "")).try_cast("double")


def conform_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Project text columns onto ``schema``: names match after
    :func:`normalise_heading` and ignoring case, values are converted with
    ``try_cast`` (bad text gives NULL, never an error), missing columns are
    NULL and unknown ones drop."""
    present = {normalise_heading(c).lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


# ------------------------------------------------- files with a heading row


def read_by_headings(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Delimited files with a heading row each, every value as text, and the
    file in ``_file``. Files with the same heading row are read together, each such group
    by its own headings, and united by name; a column that a file lacks is NULL there.

    Columns are named by :func:`normalise_heading`; of two that get one name the
    first is read. ``multiLine`` lets quoted fields span lines, and UTF-16 requires it:
    without it the last column of each line keeps a stray line-end byte."""
    options = {"encoding": encoding, "multiLine": True, "escape": '"'}
    whole = spark.read.options(sep="\u0001", quote="", **options).schema("heading string").csv(path)  # no report has this separator
    first = whole.select(F.col("_metadata.file_path").alias("file"), "heading", F.monotonically_increasing_id().alias("row"))
    layouts = first.groupBy("file").agg(F.min_by("heading", "row").alias("heading")).groupBy("heading").agg(F.collect_list("file").alias("files"))
    parts = []
    for layout in layouts.orderBy("heading").collect():  # one row for each layout
        files = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in layout["files"]]
        names = next(csv.reader([layout["heading"]], delimiter=sep))
        schema = StructType([StructField(f"c{k}", StringType()) for k in range(len(names))])
        raw = spark.read.options(sep=sep, header=True, enforceSchema=True, **options).schema(schema).csv(files)
        columns = {}
        for k, name in enumerate(names):
            columns.setdefault(normalise_heading(name).lower(), F.col(f"c{k}").alias(normalise_heading(name)))
        parts.append(raw.select(*columns.values(), F.col("_metadata.file_path").alias(FILE)))
    if not parts:
        return spark.createDataFrame([], f"{FILE} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _column(df: DataFrame, name: str) -> Column:
    """A column of the reports, NULL if no file has it."""
    return F.col(name) if name.lower() in {c.lower() for c in df.columns} else F.lit(None).cast("string")


# --------------------------------------------------------------- Google Books


def read_google_books_sales(spark: SparkSession, path: str) -> Split:
    """Sales transaction reports (``GoogleSalesTransactionReport_YYYY_MM``):
    dates ``MM/dd/yy``, percent signs stripped, a missing
    ``Line_of_Business`` column read as NULL. Lines dated outside their
    report month are rejected (accepted plus rejected is every line)."""
    df = read_by_headings(spark, path, "\t", "UTF-16")
    df = df.withColumns({
        "Transaction_Date": F.try_to_date(_column(df, "Transaction_Date"), "MM/dd/yy"),
        "Publisher_Revenue_Perc": strip_percent(_column(df, "Publisher_Revenue_Perc")),
        "release_date": month_from_path(F.col(FILE)),
    })
    rows = conform_text(df, schemas.GOOGLE_BOOKS_SALES)
    return split_rows(rows, F.last_day("Transaction_Date") == F.col("release_date"))


def read_google_books_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Traffic reports (``GoogleBooksTrafficReport_YYYY_MM``) as the traffic
    table: percent sign stripped from ``Buy_Link_CTR``, counts as BIGINT."""
    df = read_by_headings(spark, path, "\t", "UTF-16")
    df = df.withColumns({
        "Buy_Link_CTR": strip_percent(_column(df, "Buy_Link_CTR")),
        "release_date": month_from_path(F.col(FILE)),
    })
    return conform_text(df, schemas.GOOGLE_BOOKS_TRAFFIC)


# ---------------------------------------------------------- JSTOR publisher



def _jstor_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Data lines of JSTOR publisher reports, with ``columns`` by their normalised
    headings, and the period that a preamble states (NULL without one)."""
    lines = text_lines(spark, path)
    rows = by_headings(lines, {c: [c] for c in columns}, file_headings(lines, normalised_heading_col))
    stated = F.get(F.filter("preamble", lambda line: line.startswith("Reporting_Period\t")), 0)
    days = F.regexp_extract_all(stated, F.lit(r"\d{4}-\d{2}-\d{2}"), F.lit(0))
    return rows.withColumns({"period_start": F.try_to_date(F.get(days, 0)), "period_end": F.try_to_date(F.get(days, F.size(days) - 1))})


def jstor_report_months(spark: SparkSession, path: str) -> DataFrame:
    """Per JSTOR publisher report file: the first and last day it covers and
    whether that is exactly one calendar month. Reports with a preamble state
    the period; older reports without one are checked on their first and
    last ``Usage Month`` values."""
    rows = _jstor_lines(spark, path, ["Usage_Month"])
    usage = F.try_to_date("Usage_Month", "yyyy-MM")
    per_file = rows.groupBy("file").agg(
        F.first("period_start").alias("period_start"),
        F.first("period_end").alias("period_end"),
        F.min(usage).alias("first_usage"),
        F.max(usage).alias("last_usage"),
    )
    start = F.coalesce("period_start", "first_usage")
    end = F.coalesce("period_end", F.last_day("last_usage"))
    return per_file.select(
        "file", start.alias("period_start"), end.alias("period_end"),
        F.coalesce(F.last_day(start) == end, F.lit(False)).alias("single_month"),
    )


def read_jstor_publisher_reports(spark: SparkSession, path: str, entity: str = "Country_Name") -> DataFrame:
    """JSTOR publisher reports (TSV, optional preamble) as country rows
    (``entity="Country_Name"``) or institution rows (``"Institution"``).

    The per-month column (named like ``Jan-2020``) drops, a missing
    ``Usage_Month`` is filled from the report month, and the institution
    report's ``Reporting_Period_Total`` becomes ``Total_Item_Requests``.
    """
    schema = schemas.JSTOR_COUNTRY if entity == "Country_Name" else schemas.JSTOR_INSTITUTION
    names = [f.name for f in schema.fields if f.name != "release_date"]
    rows = _jstor_lines(spark, path, [*names, "Reporting_Period_Total"])
    release = F.coalesce("period_end", F.last_day(F.try_to_date("Usage_Month", "yyyy-MM")))
    out = rows.select(
        *[n for n in names if n not in ("Usage_Month", "Total_Item_Requests")],
        F.coalesce("Usage_Month", F.date_format(release, "yyyy-MM")).alias("Usage_Month"),
        F.coalesce("Total_Item_Requests", "Reporting_Period_Total").alias("Total_Item_Requests"),
        release.alias("release_date"),
    )
    return conform_text(out, schema)


# --------------------------------------------------------- JSTOR collection

_COLLECTION_MONTH = "Month_Year_of_monthdt"


def read_jstor_collection(spark: SparkSession, path: str, entity: str = "Country_Name") -> Split:
    """JSTOR collection CSV reports as country or institution rows with the
    publisher. Lower-case headings are renamed, a byte-order mark before
    ``entity_name`` is ignored and ``eISBN`` repeats ``ISBN``. A file must
    report exactly one month (``MMMM yyyy``): rows of files reporting
    several months are rejected."""
    df = read_by_headings(spark, path)
    df = df.withColumns({c: _column(df, c) for c in ("publisher", "item_doi", "entity_name", "book_title", "authors", "eisbn", "total_item_requests", _COLLECTION_MONTH)})
    months = df.groupBy(FILE).agg(
        F.count_distinct(_COLLECTION_MONTH).alias("n_months"),
        F.max(_COLLECTION_MONTH).alias("month_text"),
    )
    # One row per file: the month table is as small as the file list.
    joined = df.join(months, FILE)
    release = F.last_day(F.try_to_date(F.col("month_text"), "MMMM yyyy"))
    schema = schemas.JSTOR_COUNTRY_COLLECTION if entity == "Country_Name" else schemas.JSTOR_INSTITUTION_COLLECTION
    out = joined.select(
        F.col("publisher").alias("Publisher"),
        F.col("item_doi").alias("Book_ID"),
        F.date_format(release, "yyyy-MM").alias("Usage_Month"),
        F.col("entity_name").alias(entity),
        F.col("book_title").alias("Book_Title"),
        F.col("authors").alias("Authors"),
        F.col("eisbn").alias("ISBN"),
        F.col("eisbn").alias("eISBN"),
        F.col("total_item_requests").alias("Total_Item_Requests"),
        release.alias("release_date"),
        (F.col("n_months") == 1).alias("_single"),
    )
    split = split_rows(out, F.col("_single") & F.col("release_date").isNotNull())
    return Split(conform_text(split.accepted, schema), conform_text(split.rejected, schema))


# -------------------------------------------------------------- IRUS Fulcrum

_FULCRUM_METRICS = {
    "total_item_investigations": "Total_Item_Investigations",
    "total_item_requests": "Total_Item_Requests",
    "unique_item_investigations": "Unique_Item_Investigations",
    "unique_item_requests": "Unique_Item_Requests",
}


def ingest_fulcrum(totals: DataFrame, country: DataFrame, publishers: Sequence[str] | None = None) -> Split:
    """Pair Fulcrum totals and per-country item reports by ``IRUS_Item_ID``.

    Both inputs hold one item per row with ``Performance_Instances``. Items
    are kept only for ``publishers`` when given. Totals come from the totals
    item's first instance; the country list nests one entry per country
    instance. Items present on one side only are rejected (the reports must
    list the same items), so an empty ``rejected`` is the load's check.
    """
    if publishers:
        totals = totals.where(F.col("Publisher").isin(list(publishers)))
        country = country.where(F.col("Publisher").isin(list(publishers)))
    t = totals.select(
        F.col("IRUS_Item_ID").alias("id"), "ISBN", F.col("Item").alias("book_title"),
        F.col("Publisher").alias("publisher"), F.col("Authors").alias("authors"),
        F.get("Performance_Instances", 0).alias("first"), F.lit(True).alias("_t"),
    )
    c = country.select(
        F.col("IRUS_Item_ID").alias("id"), F.col("Performance_Instances").alias("instances"),
        F.lit(True).alias("_c"),
    )
    both = t.join(c, "id", "full_outer")
    counts = F.col("first.Metric_Type_Counts")
    month = F.try_to_date(F.substring(F.col("first.Event_Month"), 1, 7), "yyyy-MM")
    nested = F.transform(
        F.coalesce("instances", F.array()),
        lambda p: F.struct(
            p["Country"]["Country"].alias("name"), p["Country"]["Country_Code"].alias("code"),
            *[p["Metric_Type_Counts"][src].cast("long").alias(dst) for dst, src in _FULCRUM_METRICS.items()],
        ),
    )
    out = both.select(
        F.col("id").alias("proprietary_id"), "ISBN", "book_title", "publisher", "authors",
        F.date_format(month, "yyyy-MM").alias("event_month"),
        *[counts[src].cast("long").alias(dst) for dst, src in _FULCRUM_METRICS.items()],
        nested.alias("country"),
        F.last_day(month).alias("release_date"),
        (F.col("_t").isNotNull() & F.col("_c").isNotNull()).alias("_paired"),
    )
    split = split_rows(out, F.col("_paired"))
    return Split(split.accepted.drop("_paired"), split.rejected.drop("_paired"))


# ------------------------------------------------------------- UCL Discovery


def discovery_mapping(sheet: DataFrame, cutoff: dt.date, order_col: str = "row") -> DataFrame:
    """Eprint id -> ISBN13 and title from the mapping sheet (headings
    ``ISBN13``, ``discovery_eprintid``, ``date``, ``title_list_title``).

    Rows lacking an eprint id or ISBN drop, as do items dated after
    ``cutoff``; when an eprint id repeats, the row latest in ``order_col``
    (the sheet's row order) wins.
    """
    missing = [c for c in ("ISBN13", "discovery_eprintid", "date", "title_list_title") if c not in sheet.columns]
    if missing:
        raise ValueError(f"Mapping sheet lacks headings {missing}")
    kept = sheet.where(~_blank("discovery_eprintid") & ~_blank("ISBN13")).where(
        ~F.coalesce(F.try_to_date(F.substring("date", 1, 10)) > F.lit(cutoff), F.lit(False))
    )
    return kept.groupBy(F.col("discovery_eprintid").alias("eprint_id")).agg(
        F.max_by(F.struct(F.col("ISBN13"), F.col("title_list_title").alias("title")), F.col(order_col)).alias("m")
    ).select("eprint_id", F.col("m.ISBN13").alias("ISBN"), F.col("m.title").alias("title"))


def ingest_discovery(country: DataFrame, totals: DataFrame, mapping: DataFrame, release_date: Column) -> Split:
    """Pair country and total download records by eprint id (``set.value``)
    and attach ISBN and title from ``mapping``. A pair must exist on both
    sides with equal timescales, and the eprint must be mapped; other
    records are rejected. No country records give an empty list and
    ``total_downloads`` is the first totals record's count."""
    c = country.select(
        F.col("set.value").alias("eprint_id"), F.col("timescale").alias("c_timescale"),
        F.coalesce(F.col("records"), F.array()).alias("country"), F.lit(True).alias("_c"),
    )
    t = totals.select(
        F.col("set.value").alias("eprint_id"), "timescale", "origin",
        F.get("records", 0)["count"].cast("long").alias("total_downloads"), F.lit(True).alias("_t"),
    )
    pairs = t.join(c, "eprint_id", "full_outer").join(
        mapping.withColumn("_m", F.lit(True)), "eprint_id", "left"
    )
    ok = (
        F.col("_t").isNotNull() & F.col("_c").isNotNull() & F.col("_m").isNotNull()
        & F.coalesce(F.to_json("timescale") == F.to_json("c_timescale"), F.lit(False))
    )
    out = pairs.select(
        "ISBN", "eprint_id", "title", "timescale", "origin", "total_downloads",
        F.transform("country", lambda r: F.struct(r["value"].alias("value"), r["count"].cast("long").alias("count"))).alias("country"),
        release_date.alias("release_date"), ok.alias("_ok"),
    )
    split = split_rows(out, F.col("_ok"))
    return Split(split.accepted.drop("_ok"), split.rejected.drop("_ok"))


# ----------------------------------------------------------------- UCL Sales

# Sheet headings (trimmed, lower-cased) and the column each becomes.
UCL_SALES_HEADINGS = {
    "isbn": "ISBN13",
    "qty": "Quantity",
    "year": "Year",
    "month": "Month",
    "free/paid/return?": "Sale_Type",
    "country": "Country",
    "book": "Title",
}


def conform_sales_sheet(raw: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Name the columns of a sales sheet read positionally (``_c0``...).

    ``headings`` is the sheet's heading row. Headings are trimmed and
    lower-cased; a repeated heading keeps its first column; rows with every
    cell blank drop; short rows were already padded with NULLs by the
    reader. Raises when a required heading is missing."""
    seen: dict[str, int] = {}
    for i, h in enumerate(headings):
        seen.setdefault((h or "").strip().lower(), i)
    missing = [h for h in UCL_SALES_HEADINGS if h not in seen]
    if missing:
        raise ValueError(f"Sales sheet lacks headings {missing}")
    # Only the sheet's own cells count (not columns a folder layout adds).
    cells = [F.coalesce(F.trim(F.col(c)), F.lit("")) == "" for c in raw.columns if re.fullmatch(r"_c\d+", c)]
    all_blank = cells[0]
    for b in cells[1:]:
        all_blank = all_blank & b
    return raw.where(~all_blank).select(
        *[F.col(f"_c{seen[h]}").alias(name) for h, name in UCL_SALES_HEADINGS.items()],
        *([F.col(FILE)] if FILE in raw.columns else []),
    )


def clean_sales(df: DataFrame, sheet_date: Column) -> DataFrame:
    """Validate and complete sales rows. ``ISBN13`` must be 13 characters
    starting 978, else NULL; ``Sale_Type`` is trimmed, lower-cased and must
    be paid, return or free, else NULL; an empty year or month takes the
    sheet's; ``release_date`` is the month end of the row's own year and
    month; ``sheet_month`` is the sheet's ``yyyyMM``."""
    isbn = F.col("ISBN13")
    sale = F.lower(F.trim(F.col("Sale_Type")))
    year = F.when(_blank("Year"), F.year(sheet_date)).otherwise(F.trim("Year").try_cast("long"))
    month = F.when(_blank("Month"), F.month(sheet_date)).otherwise(F.trim("Month").try_cast("long"))
    out = df.select(
        F.when(isbn.startswith("978") & (F.length(isbn) == 13), isbn).alias("ISBN13"),
        "Title", "Country",
        F.trim("Quantity").try_cast("long").alias("Quantity"),
        F.when(sale.isin("paid", "return", "free"), sale).alias("Sale_Type"),
        year.alias("Year"), month.alias("Month"),
        F.date_format(sheet_date, "yyyyMM").alias("sheet_month"),
    )
    release = F.last_day(F.try_to_date(
        F.format_string("%04d-%02d-01", F.col("Year").cast("int"), F.col("Month").cast("int"))
    ))
    return conform_text(out.withColumn("release_date", release), schemas.UCL_SALES)


def read_ucl_sales(spark: SparkSession, path: str, headings: Sequence[str] | None = None) -> DataFrame:
    """UCL sales sheets exported as CSV (``..._YYYY_MM.csv``; the sheet month
    comes from the file name). Sheets read together share one heading row;
    it is read from the first line of the data unless given."""
    if headings is None:
        first = spark.read.text(path).first()
        if first is None:
            raise ValueError(f"No sales sheet rows under {path}")
        headings = next(csv.reader([first["value"].lstrip("\ufeff")]))
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": f"_c{i}", "type": "string", "nullable": True, "metadata": {}} for i in range(len(headings))
    ]})
    raw = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path).select(
        "*", F.col("_metadata.file_path").alias(FILE)
    )
    rows = conform_sales_sheet(raw, headings)
    return clean_sales(rows, month_from_path(F.col(FILE)))


# ---------------------------------------------------------------------- MUSE

def read_muse_reports(spark: SparkSession, path: str) -> DataFrame:
    """MUSE monthly report files (CSV with a heading row, gzip-compressed or
    not; ``..._YYYY_MM`` in the path names the file's month) as raw report
    lines with ``file_month``, the month end of the file. Either an ``isbn``
    or an ``isbns`` column may be present; missing columns are NULL.
    Reshaping into the country and institution tables is done by
    :mod:`shelfwise.sources.muse`."""
    df = read_by_headings(spark, path).withColumn("file_month", month_from_path(F.col(FILE)))
    return conform_text(df, schemas.MUSE_REPORT)


# ---------------------------------------------------------------- IRUS OAPEN


def read_irus_oapen(spark: SparkSession, path: str) -> DataFrame:
    """OAPEN item reports as JSON lines (``..._YYYY_MM`` in the path names the
    report month), read under the declared schema with the nested country
    and city lists; ``release_date`` is the report month's last day."""
    fields = [f for f in schemas.IRUS_OAPEN.fields if f.name != "release_date"]
    df = spark.read.schema(StructType(fields)).json(path)
    return df.withColumn("release_date", month_from_path(F.col("_metadata.file_path")))
