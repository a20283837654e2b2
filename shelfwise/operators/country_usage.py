"""Monthly usage per book and country, for every partner that reports countries.

Partners name a country by its code or by a text of their own. One table of
(partner, name) to country answers for all of them, so that a partner more is a
few more rows there and not another join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import metrics
from shelfwise.operators.partners import PartnerError


@dataclass(frozen=True)
class CountryFeed:
    """Where a partner's figures by country come from: its table, the columns of the country
    list that its country texts equal, and its ``entries`` as (partner, ISBN13, release_date, country, value)."""

    table: str
    names: tuple[str, ...]
    entries: Callable[[DataFrame], DataFrame]


def _rows(df: DataFrame, isbn: str, country: Column | str, value: Column | str, partner: Column, release: str = "release_date") -> DataFrame:
    text, figure = (F.col(c) if isinstance(c, str) else c for c in (country, value))
    return df.select(partner.alias("partner"), F.col(isbn).alias("ISBN13"), F.col(release).alias("release_date"), text.cast("string").alias("country"), figure.cast("bigint").alias("value"))


def _of_columns(name: str, isbn: str, country: str, value: str, release: str = "release_date") -> Callable[[DataFrame], DataFrame]:
    return lambda df: _rows(df, isbn, country, value, F.lit(name), release)


def _of_elements(df: DataFrame) -> DataFrame:
    """Item reports nest their countries. Those of several partners name theirs."""
    partner = F.col("partner") if "partner" in df.columns else F.lit("irus_oapen")
    each = df.select(partner.alias("partner"), "ISBN", "release_date", F.explode("country").alias("c"))
    return _rows(each, "ISBN", "c.code", "c.total_item_requests", F.col("partner"))


def _of_muse(muse_country: DataFrame) -> DataFrame:
    each = metrics.muse_country_month(muse_country).select("isbn13", "release_date", F.explode("countries").alias("c"))
    usage = F.coalesce("c.book_usage", F.lit(0)) + F.coalesce("c.chapter_usage", F.lit(0))
    return _rows(each, "isbn13", "c.country", usage, F.lit("muse_report"))


def _of_analytics(df: DataFrame) -> DataFrame:
    counted = F.col("publication_format").isin(*metrics.GA_FORMATS) & F.col("publication_whole_or_part").isin(*metrics.GA_PARTS)
    each = df.where((F.col("publication_type") == "book") & counted).select("publication_id", "release_date", F.explode("page_views.country").alias("c"))
    return _rows(each, "publication_id", "c.name", "c.value", F.lit("google_analytics"))


#: By usage table.
COUNTRY_FEEDS = {
    feed.table: feed
    for feed in (
        CountryFeed("google_books_sales", ("alpha2",), _of_columns("google_books_sales", "Primary_ISBN", "Country_of_Sale", "Qty")),
        CountryFeed("jstor_country", ("alpha2", "jstor_name"), _of_columns("jstor_country", "eISBN", "Country_Name", "Total_Item_Requests")),
        CountryFeed("muse_country", ("muse_name",), _of_muse),
        CountryFeed("irus_oapen", ("alpha2",), _of_elements),
        CountryFeed("item_reports", ("alpha2",), _of_elements),
        CountryFeed("google_analytics", ("google_analytics_name",), _of_analytics),
    )
}

_REQUIRED = {"name", "table", "country_column"}
_DEFAULTS = {"isbn_column": "ISBN13", "value_column": "value", "release_column": "release_date", "country_names": ("alpha2",)}


def country_feed(partner: Mapping[str, object]) -> CountryFeed:
    """A partner described by a dictionary: ``name``, ``table`` and
    ``country_column``, and where they differ from the defaults ``isbn_column`` (ISBN13),
    ``value_column`` (value), ``release_column`` (release_date) and ``country_names``,
    the columns of the country list that its countries equal (alpha2)."""
    if wrong := (_REQUIRED - set(partner)) | (set(partner) - _REQUIRED - set(_DEFAULTS)):
        raise PartnerError(f"Missing or unknown entries in the partner dictionary: {sorted(wrong)}")
    p = _DEFAULTS | dict(partner)
    return CountryFeed(p["table"], tuple(p["country_names"]), _of_columns(p["name"], p["isbn_column"], p["country_column"], p["value_column"], p["release_column"]))


def partner_country_usage(isbns: DataFrame, countries: DataFrame, tables: Mapping[str, DataFrame], feeds: Sequence[CountryFeed]) -> DataFrame:
    """Per partner, book of ``isbns``, month and country of the list: the summed
    figure, NULL without any. Texts match exactly; an entry that equals names of
    several countries counts for each of them once."""
    names, rows = [], []
    for number, feed in enumerate(feeds):
        texts = F.array_distinct(F.array(*feed.names))
        names.append(countries.select(F.lit(number).alias("feed"), "alpha2", F.col("wikipedia_name").alias("country_name"), F.explode(texts).alias("country")))
        rows.append(feed.entries(tables[feed.table]).withColumn("feed", F.lit(number)))
    keys = ["partner", "ISBN13", "release_date", "feed", "country"]
    # Summed by country text first: fewer rows meet the country list and the catalogue.
    entries = reduce(DataFrame.unionByName, rows).where("ISBN13 IS NOT NULL AND release_date IS NOT NULL").groupBy(*keys).agg(F.sum("value").alias("value"))
    found = entries.join(isbns.select("ISBN13").distinct(), "ISBN13", "left_semi").join(reduce(DataFrame.unionByName, names), ["feed", "country"])
    return found.groupBy("partner", "ISBN13", "release_date", "alpha2", "country_name").agg(F.sum("value").alias("value"))
