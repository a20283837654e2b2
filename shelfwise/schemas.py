"""Declared schemas of the usage tables the loaders write.

Loaders enforce these (never infer): unknown input fields are dropped, missing
ones become NULL, types are cast. INTEGER counts are ``LongType`` and money is
``DoubleType``, as in the partner reports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, L, D, DT = StringType(), LongType(), DoubleType(), DateType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GOOGLE_BOOKS_SALES = _struct(
    ("Transaction_Date", DT), ("Id", S), ("Product", S), ("Type", S), ("Preorder", S),
    ("Qty", L), ("Primary_ISBN", S), ("Imprint_Name", S), ("Title", S), ("Author", S),
    ("Original_List_Price_Currency", S), ("Original_List_Price", D),
    ("List_Price_Currency", S), ("List_Price_tax_inclusive_", D),
    ("List_Price_tax_exclusive_", D), ("Country_of_Sale", S),
    ("Publisher_Revenue_Perc", D), ("Publisher_Revenue", D), ("Payment_Currency", S),
    ("Payment_Amount", D), ("Currency_Conversion_Rate", D), ("Line_of_Business", S),
    ("release_date", DT),
)
GOOGLE_BOOKS_SALES_REQUIRED = ["Transaction_Date", "Id", "Imprint_Name", "Title", "release_date"]

GOOGLE_BOOKS_TRAFFIC = _struct(
    ("Primary_ISBN", S), ("Title", S), ("Book_Visits_BV_", L), ("BV_with_Pages_Viewed", L),
    ("Non_Unique_Buy_Clicks", L), ("BV_with_Buy_Clicks", L), ("Buy_Link_CTR", D),
    ("Pages_Viewed", L), ("release_date", DT),
)

JSTOR_COUNTRY = _struct(
    ("Country_Name", S), ("Book_Title", S), ("Book_ID", S), ("Authors", S), ("ISBN", S),
    ("eISBN", S), ("Copyright_Year", L), ("Disciplines", S), ("Usage_Type", S),
    ("Usage_Month", S), ("Total_Item_Requests", L), ("release_date", DT),
)
JSTOR_REQUIRED = ["Book_Title", "Disciplines", "Usage_Month", "release_date"]

JSTOR_INSTITUTION = _struct(
    ("Institution", S), ("Book_Title", S), ("Book_ID", S), ("Authors", S), ("ISBN", S),
    ("eISBN", S), ("Copyright_Year", L), ("Disciplines", S), ("Usage_Type", S),
    ("Usage_Month", S), ("Total_Item_Requests", L), ("release_date", DT),
)

JSTOR_COUNTRY_COLLECTION = StructType(JSTOR_COUNTRY.fields + [StructField("Publisher", S, True)])
JSTOR_INSTITUTION_COLLECTION = StructType(
    JSTOR_INSTITUTION.fields + [StructField("Publisher", S, True)]
)

_OAPEN_COUNTS = (
    ("title_requests", L), ("total_item_investigations", L), ("total_item_requests", L),
    ("unique_item_investigations", L), ("unique_item_requests", L),
)
OAPEN_COUNT_NAMES = [n for n, _ in _OAPEN_COUNTS]

IRUS_OAPEN = _struct(
    ("proprietary_id", S), ("URI", S), ("DOI", S), ("ISBN", S), ("book_title", S),
    ("grant", S), ("grant_number", S), ("publisher", S), ("begin_date", DT), ("end_date", DT),
    *_OAPEN_COUNTS,
    ("country", ArrayType(_struct(("name", S), ("code", S), *_OAPEN_COUNTS))),
    ("locations", ArrayType(_struct(
        ("latitude", D), ("longitude", D), ("city", S), ("country_name", S),
        ("country_code", S), *_OAPEN_COUNTS,
    ))),
    ("version", S), ("release_date", DT),
)
IRUS_OAPEN_REQUIRED = ["version", "release_date"]

_FULCRUM_COUNTS = (
    ("total_item_investigations", L), ("total_item_requests", L),
    ("unique_item_investigations", L), ("unique_item_requests", L),
)
FULCRUM_COUNT_NAMES = [n for n, _ in _FULCRUM_COUNTS]

IRUS_FULCRUM = _struct(
    ("proprietary_id", S), ("ISBN", S), ("book_title", S), ("publisher", S), ("authors", S),
    ("event_month", S), *_FULCRUM_COUNTS,
    ("country", ArrayType(_struct(("name", S), ("code", S), *_FULCRUM_COUNTS))),
    ("release_date", DT),
)

# Raw MUSE report lines, as read from the monthly files.
MUSE_REPORT = _struct(
    ("book_id", S), ("isbn", S), ("isbns", S), ("title", S), ("year", L), ("month", L),
    ("type", S), ("usage", L), ("country", S), ("country_id", S), ("institution", S),
    ("institution_ids", S), ("file_month", DT),
)

MUSE_COUNTRY = _struct(
    ("book_id", S), ("isbn", S), ("title", S), ("type", S), ("usage", L),
    ("country_id", S), ("country", S), ("file_month", DT), ("release_date", DT),
)
MUSE_INSTITUTION = _struct(
    ("book_id", S), ("isbn", S), ("title", S), ("type", S), ("usage", L),
    ("institution_ids", S), ("institution", S), ("file_month", DT), ("release_date", DT),
)

UCL_DISCOVERY = _struct(
    ("ISBN", S), ("eprint_id", S), ("title", S),
    ("timescale", _struct(("format", S), ("from", S), ("to", S))),
    ("origin", _struct(("url", S), ("name", S))),
    ("total_downloads", L),
    ("country", ArrayType(_struct(("value", S), ("count", L)))),
    ("release_date", DT),
)

UCL_SALES = _struct(
    ("ISBN13", S), ("Title", S), ("Country", S), ("Quantity", L), ("Sale_Type", S),
    ("Year", L), ("Month", L), ("release_date", DT), ("sheet_month", S),
)

# Pilot and simple partners: one summed value per ISBN and month.
GENERIC_PARTNER = _struct(("ISBN13", S), ("month", DT), ("value", L), ("release_date", DT))
