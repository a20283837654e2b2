"""Usage analytics over partner reports: rankings, month-over-month change,
approximate distinct counts and quantiles, and late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_end_of_text, months_between_ends


def jstor_book_month_requests(jstor: DataFrame) -> DataFrame:
    """Per (release_date, eISBN) with a non-NULL eISBN: summed requests."""
    return jstor.where(F.col("eISBN").isNotNull()).groupBy("release_date", "eISBN").agg(
        F.sum("Total_Item_Requests").alias("requests")
    )


def top_books_per_month(jstor: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested books of each release month (ties by eISBN).

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so each task forwards at most ``k`` rows per month.
    """
    per_book = jstor_book_month_requests(jstor)
    w = Window.partitionBy("release_date").orderBy(F.col("requests").desc_nulls_last(), F.col("eISBN").asc())
    return per_book.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "release_date", F.col("rank").cast("int").alias("rank"), "eISBN", "requests"
    )


def usage_month_over_month(jstor: DataFrame) -> DataFrame:
    """Per book and month: requests, the previous calendar month's requests
    (NULL when that month has no row) and the change.

    After the per-month aggregation a book has at most one row per month, so
    the window per book is bounded by the number of months.
    """
    per_book = jstor_book_month_requests(jstor)
    w = Window.partitionBy("eISBN").orderBy("release_date")
    prev_date = F.lag("release_date").over(w)
    prev_req = F.lag("requests").over(w)
    expected = F.last_day(F.add_months(F.col("release_date"), -1))
    out = per_book.select(
        "eISBN", "release_date", "requests",
        F.when(prev_date == expected, prev_req).alias("prev_requests"),
    )
    return out.withColumn("change", F.col("requests") - F.col("prev_requests"))


def books_per_country(jstor: DataFrame) -> DataFrame:
    """Per country name and month: distinct books and rows. Counted in two
    steps, so that a country with very many rows is spread over its books."""
    per_book = (
        jstor.where(F.col("eISBN").isNotNull() & F.col("Country_Name").isNotNull())
        .groupBy("Country_Name", "release_date", "eISBN")
        .count()
    )
    return per_book.groupBy("Country_Name", "release_date").agg(
        F.count(F.lit(1)).alias("n_books"), F.sum("count").alias("n_rows")
    )


def approx_request_quantiles(jstor: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per release month: number of books and approximate quartiles of the
    books' monthly requests (relative rank error about 1/``accuracy``)."""
    per_book = jstor_book_month_requests(jstor)
    q = F.percentile_approx("requests", [0.25, 0.5, 0.75], accuracy)
    return per_book.groupBy("release_date").agg(
        F.count(F.lit(1)).alias("n_books"), q.alias("q")
    ).select(
        "release_date", "n_books",
        F.col("q")[0].cast("bigint").alias("q25"), F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def usage_month_columns() -> Mapping[str, Column]:
    """Month end of the usage period of each partner's rows."""
    return {
        "jstor_country": month_end_of_text("Usage_Month"),
        "irus_oapen": F.last_day(F.col("end_date")),
        "google_books_sales": F.last_day(F.col("Transaction_Date")),
    }


def late_usage_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per partner and release: rows, rows reporting an earlier usage month
    than the release, and the largest lag in months among them (0 if none)."""
    parts = []
    for name, usage in usage_month_columns().items():
        rows = tables[name].select("release_date", usage.alias("usage_month"))
        late = F.coalesce(F.col("usage_month") < F.col("release_date"), F.lit(False))
        lag = F.when(late, months_between_ends("release_date", "usage_month"))
        parts.append(
            rows.groupBy("release_date").agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
                F.coalesce(F.max(lag), F.lit(0)).cast("bigint").alias("max_lag_months"),
            ).select(F.lit(name).alias("partner"), "release_date", "n_rows", "n_late", "max_lag_months")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
