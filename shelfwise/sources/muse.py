"""Project MUSE monthly reports: reshape raw lines to the country and
institution usage tables, and check each monthly file's period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_end


def line_isbns(isbns: Column | str = "isbns", isbn: Column | str = "isbn") -> Column:
    """ISBNs of one report line: ``isbns`` split on commas when present, else
    ``isbn`` alone; pieces trimmed; only 13-character pieces; repeats dropped."""
    many = F.col(isbns) if isinstance(isbns, str) else isbns
    one = F.col(isbn) if isinstance(isbn, str) else isbn
    pieces = F.when(many.isNotNull(), F.split(many, ",")).otherwise(F.array(one))
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    return F.array_distinct(F.filter(trimmed, lambda p: F.length(p) == 13))


def _explode_isbns(report: DataFrame) -> DataFrame:
    return report.select(
        "*", F.explode(line_isbns()).alias("_isbn"),
        month_end("year", "month").alias("_release"),
    )


def muse_country(report: DataFrame) -> DataFrame:
    """One row per report line and distinct valid ISBN, for the country table."""
    return _explode_isbns(report).select(
        "book_id", F.col("_isbn").alias("isbn"), "title", "type", "usage",
        "country_id", "country", "file_month", F.col("_release").alias("release_date"),
    )


def muse_institution(report: DataFrame) -> DataFrame:
    """One row per report line and distinct valid ISBN, for the institution table.
    Lines without an institution still yield rows (institution NULL)."""
    return _explode_isbns(report).select(
        "book_id", F.col("_isbn").alias("isbn"), "title", "type", "usage",
        "institution_ids", "institution", "file_month", F.col("_release").alias("release_date"),
    )


def muse_report_month_check(report: DataFrame) -> DataFrame:
    """Per monthly file: lines, distinct (year, month) periods (a NULL counts as
    its own value) and whether the file is consistent with its month."""
    period = F.struct(F.col("year"), F.col("month"))
    per_file = report.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.to_json(period)).alias("n_periods"),
        F.min(month_end("year", "month")).alias("_end"),
    )
    return per_file.select(
        "file_month", "n_lines", "n_periods",
        ((F.col("n_periods") == 1) & F.coalesce(F.col("_end") == F.col("file_month"), F.lit(False)))
        .alias("consistent"),
    )
