"""What DOI records and usage partners say about a catalogue book itself: its
DOI objects and chapters, and each partner's title, author and imprint texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.crossref import BOOK_TYPES, CHAPTER_TYPE, clean_doi_text, normalised_isbn_list

#: Per partner: the column holding the ISBN, and the descriptive fields with their source columns.
PARTNER_FIELDS = {
    "google_books_sales": ("Primary_ISBN", {"Imprint_Name": "Imprint_Name", "Title": "Title", "Author": "Author"}),
    "jstor_country": ("eISBN", {c: c for c in (
        "Book_Title", "Book_ID", "Authors", "ISBN", "eISBN", "Copyright_Year", "Disciplines", "Usage_Type")}),
    "muse_country": ("isbn", {"Book_Title": "title"}),
    "irus_oapen": ("ISBN", {"book_title": "book_title", "publisher": "publisher"}),
}


def doi_objects(xref: DataFrame, isbns: DataFrame) -> DataFrame:
    """Per ISBN13 of ``isbns`` that a dated book or monograph record names: those
    records as ``crossref_objects``, and the chapters naming it, by DOI."""
    year, month = F.get("issued.date_parts", 0), F.coalesce(F.get("issued.date_parts", 1), F.lit(13).cast("bigint"))
    rows = (
        xref.where((F.size(F.coalesce("issued.date_parts", F.array())) > 0) & F.col("type").isin(*BOOK_TYPES, CHAPTER_TYPE))
        .select(
            clean_doi_text(F.col("DOI")).alias("doi"), "title", "type", "publisher", year.alias("published_year"),
            F.concat(year.cast("string"), F.lit("-"), month.cast("string")).alias("published_year_month"),
            normalised_isbn_list(F.col("ISBN")).alias("work_isbns"),
        )
        .select("*", F.explode("work_isbns").alias("ISBN13"))
        .join(isbns, "ISBN13", "left_semi")
    )
    book = F.struct("doi", "title", "type", "publisher", "published_year", "published_year_month", "work_isbns")

    def listed(where: Column, entry: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(where, entry)))

    return rows.groupBy("ISBN13").agg(
        listed(F.col("type") != CHAPTER_TYPE, book).alias("crossref_objects"),
        listed(F.col("type") == CHAPTER_TYPE, F.struct("doi", "title", "type")).alias("chapters"),
    ).where(F.size("crossref_objects") > 0)


def partner_texts(rows: DataFrame, partner: str, isbns: DataFrame) -> DataFrame:
    """Per ISBN13 of ``isbns`` in a partner's rows: a struct with the largest value of each field."""
    isbn, fields = PARTNER_FIELDS[partner]
    own = rows.select(F.col(isbn).alias("ISBN13"), *[F.col(c).alias(f"_{n}") for n, c in fields.items()])
    largest = F.struct(*[F.max(f"_{n}").alias(n) for n in fields])
    return own.join(isbns, "ISBN13", "left_semi").groupBy("ISBN13").agg(largest.alias(partner))


def book_partner_metadata(isbns: DataFrame, xref: DataFrame, partners: dict[str, DataFrame]) -> DataFrame:
    """Per ISBN13 of ``isbns`` (distinct): DOI objects and chapters (empty lists
    when there are none), and one struct per partner (NULL without rows)."""
    objects = doi_objects(xref, isbns)
    out = isbns.join(objects, "ISBN13", "left")
    for name in PARTNER_FIELDS:
        out = out.join(partner_texts(partners[name], name, isbns), "ISBN13", "left")
    lists = [F.coalesce(c, F.array().cast(objects.schema[c].dataType)).alias(c) for c in ("crossref_objects", "chapters")]
    return out.select("ISBN13", *lists, *PARTNER_FIELDS)
