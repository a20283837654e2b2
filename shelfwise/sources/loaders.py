"""Monthly loads of partner usage reports into month-partitioned tables.

Each loader splits incoming rows into accepted rows and a quarantine of
rejects (same columns), enforces the declared schema, and writes accepted
rows with dynamic partition overwrite so a re-loaded month replaces the old
copy. Month checks that must stop a load (Google Books lines dated outside
their report month, MUSE files carrying another period) are computed with one
aggregation before anything is written: months that fail are refused and listed, the others load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise import schemas
from shelfwise.functions.dates import month_end_of_text
from shelfwise.sources import muse
from shelfwise.sources.tables import conform_to_schema, read_month_partitions, replace_months, required_ok, write_month_partitions


@dataclass(frozen=True)
class Split:
    """Accepted rows and rejected rows of one load."""

    accepted: DataFrame
    rejected: DataFrame


def split_rows(df: DataFrame, keep: Column) -> Split:
    """Split ``df`` by a condition; a NULL condition counts as a reject, so
    accepted plus rejected is always the input as a multiset."""
    ok = F.coalesce(keep, F.lit(False))
    return Split(df.where(ok), df.where(~ok))


def _write(split: Split, rows: DataFrame, table: str, quarantine: str) -> None:
    """Replace every month of ``rows`` in both tables: a corrected month leaves
    no old rejects, a spoilt one no old rows."""
    replace_months(split.accepted, rows, table)
    replace_months(split.rejected, rows, quarantine)


class LoadRefused(RuntimeError):
    """A monthly check failed; nothing was written."""


def passing_months(rows: DataFrame, check: DataFrame, month: str, ok: str, checks: str) -> DataFrame:
    """The rows of months that pass a check, which has one row for each ``month``
    and says in ``ok`` whether it passes. Its outcome is kept in the table
    ``checks``, where a month that is checked again replaces its entry."""
    write_month_partitions(check, checks, month)
    passed = read_month_partitions(rows.sparkSession, checks, check.schema).where(ok).select(month)
    return rows.join(passed, month, "left_semi")


# --------------------------------------------------------------- Google Books


def in_report_month(transaction_date: str = "Transaction_Date", release: str = "release_date") -> Column:
    """Line dated inside the calendar month ending on its release date."""
    return F.last_day(F.col(transaction_date)) == F.col(release)


def google_books_sales_month_check(sales: DataFrame) -> DataFrame:
    """Per report month: all lines, lines dated outside the month (or
    undated), and ``ok`` when there are none."""
    outside = ~F.coalesce(in_report_month(), F.lit(False))
    per_month = sales.groupBy("release_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(outside).alias("n_outside"),
    )
    return per_month.withColumn("ok", F.col("n_outside") == 0)


def split_google_books_sales(sales: DataFrame) -> Split:
    """In-month lines under the declared schema, and the out-of-month rejects."""
    conformed = conform_to_schema(sales, schemas.GOOGLE_BOOKS_SALES)
    return split_rows(conformed, in_report_month())


def load_google_books_sales(sales: DataFrame, table: str, quarantine: str, strict: bool = False) -> Split:
    """Load Google Books sales lines into ``table`` partitioned by month.

    Out-of-month and undated lines go to ``quarantine`` (a NULL month lands in
    the default partition), so accepted plus rejected is the input. With
    ``strict`` a batch holding any out-of-month line is refused before writing.
    """
    if strict:
        bad = google_books_sales_month_check(sales).where(~F.col("ok"))
        failing = bad.select("release_date", "n_outside").limit(20).collect()
        if failing:
            raise LoadRefused(f"Sales lines dated outside their report month: {failing}")
    split = split_google_books_sales(sales)
    _write(split, sales, table, quarantine)
    return split


def load_google_books_months(sales: DataFrame, table: str, quarantine: str, checks: str) -> Split:
    """Load the months whose lines all lie within them, and refuse the others
    whole (see :func:`passing_months`); what a refused month had loaded before stays."""
    good = passing_months(sales, google_books_sales_month_check(sales), "release_date", "ok", checks)
    return load_google_books_sales(good, table, quarantine)


# ---------------------------------------------------------------------- JSTOR


def split_jstor_country(jstor: DataFrame, schema: StructType = schemas.JSTOR_COUNTRY) -> Split:
    """Rows with every required field, under the declared schema, and rejects."""
    conformed = conform_to_schema(jstor, schema)
    return split_rows(conformed, required_ok(schemas.JSTOR_REQUIRED))


def load_jstor_country(jstor: DataFrame, table: str, quarantine: str) -> Split:
    """Load JSTOR country usage; re-loaded months replace the old copy.
    Repeated source lines are kept: de-duplicating is not the loader's task."""
    split = split_jstor_country(jstor)
    _write(split, jstor, table, quarantine)
    return split


def jstor_report_month(jstor: DataFrame) -> DataFrame:
    """Per release: the usage months its rows report, and whether it covers
    exactly one month matching the release."""
    per_release = jstor.groupBy("release_date").agg(
        F.min("Usage_Month").alias("first_month"),
        F.max("Usage_Month").alias("last_month"),
        F.count_distinct("Usage_Month").alias("n_months"),
    )
    single = F.col("n_months") == 1
    matches = single & F.coalesce(
        month_end_of_text("first_month") == F.col("release_date"), F.lit(False)
    )
    return per_release.select(
        "release_date", "first_month", "last_month", "n_months",
        single.alias("single"), matches.alias("matches_release"),
    )


# ----------------------------------------------------------------- IRUS OAPEN


def split_irus_oapen(oapen: DataFrame) -> Split:
    """Rows with version and release date, nested lists kept as they are."""
    conformed = conform_to_schema(oapen, schemas.IRUS_OAPEN)
    return split_rows(conformed, required_ok(schemas.IRUS_OAPEN_REQUIRED))


def load_irus_oapen(oapen: DataFrame, table: str, quarantine: str) -> Split:
    """Load OAPEN item reports with nested country and city lists."""
    split = split_irus_oapen(oapen)
    _write(split, oapen, table, quarantine)
    return split


# ----------------------------------------------------------------------- MUSE


#: MUSE tables keep the month of the file apart from the month of use.
MUSE_PARTITIONS = ("file_month", "release_date")


def load_muse_country(report: DataFrame, table: str) -> None:
    """Load the country rows of monthly files. A file replaces what it loaded
    before, in whatever months its lines were used, and nothing of other files."""
    replace_months(conform_to_schema(muse.muse_country(report), schemas.MUSE_COUNTRY), report, table, MUSE_PARTITIONS)


def load_muse_institution(report: DataFrame, table: str) -> None:
    """Load the institution rows of monthly files, as :func:`load_muse_country` does."""
    replace_months(conform_to_schema(muse.muse_institution(report), schemas.MUSE_INSTITUTION), report, table, MUSE_PARTITIONS)


def load_muse_months(report: DataFrame, country_table: str, institution_table: str, checks: str) -> None:
    """Load both usage tables from the files whose lines all carry the file's
    month, and refuse the others whole (see :func:`passing_months`)."""
    good = passing_months(report, muse.muse_report_month_check(report), "file_month", "consistent", checks)
    load_muse_country(good, country_table)
    load_muse_institution(good, institution_table)
