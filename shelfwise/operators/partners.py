"""Usage platforms ("partners") and how each feeds the book tables.

A :class:`PartnerSpec` says which table a platform's usage lives in, which
column holds the ISBN, how to reshape raw rows if needed, which headline
values it adds to the per-book month metrics, and its nested month metrics.
New platforms are added by name from the built-in registry or from a plain
dictionary (one figure, with or without a breakdown), without touching the core jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import metrics
from shelfwise.sources import muse


def _identity(df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class PartnerSpec:
    """How one usage platform feeds the analysis."""

    name: str
    table: str
    isbn_column: str
    title_column: str | None
    # Headline values per raw row, summed per (ISBN, month) in book_metrics.
    month_values: Callable[[], dict[str, Column]]
    # Nested month metrics table: isbn13, release_date, ...
    month_metrics: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = _identity
    release_column: str = "release_date"
    # Export flags: which exports carry this platform's headline values.
    in_book_metrics: bool = True
    in_author: bool = True
    in_subject: bool = True

    def rows(self, df: DataFrame) -> DataFrame:
        """Raw rows after reshaping, with ``isbn13`` and ``release_date``, keeping
        only rows that form a month metric (non-NULL ISBN and month)."""
        prepared = self.prepare(df)
        return prepared.withColumn("isbn13", F.col(self.isbn_column)).withColumn(
            "release_date", F.col(self.release_column)
        ).where(F.col("isbn13").isNotNull() & F.col("release_date").isNotNull())

    def value_rows(self, df: DataFrame, *kept: str) -> DataFrame:
        """(isbn13, release_date, ``kept`` columns, headline values) per raw row."""
        vals = self.month_values()
        return self.rows(df).select("isbn13", "release_date", *kept, *[c.alias(n) for n, c in vals.items()])


def _muse_split(kind: str) -> Column:
    return F.when(F.col("type") == kind, F.col("usage")).otherwise(F.lit(0))


def _analytics_books(df: DataFrame) -> DataFrame:
    return df.where(F.col("publication_type") == "book")


def _analytics_downloads() -> Column:
    """Page views by country of one row, if it counts a whole or partial download."""
    download = F.col("publication_format").isin(*metrics.GA_FORMATS) & F.col("publication_whole_or_part").isin(*metrics.GA_PARTS)
    values = F.filter(F.col("page_views.country.value"), lambda v: v.isNotNull())
    return F.when(download & (F.size(values) > 0), F.aggregate(values, F.lit(0).cast("bigint"), lambda total, v: total + v))


BUILT_IN: dict[str, PartnerSpec] = {
    "google_books_sales": PartnerSpec(
        "google_books_sales", "google_books_sales", "Primary_ISBN", "Title",
        lambda: {"gb_qty": F.col("Qty")}, metrics.google_books_sales_month,
    ),
    "jstor_country": PartnerSpec(
        "jstor_country", "jstor_country", "eISBN", "Book_Title",
        lambda: {"jstor_requests": F.col("Total_Item_Requests")}, metrics.jstor_country_month,
    ),
    "irus_oapen": PartnerSpec(
        "irus_oapen", "irus_oapen", "ISBN", "book_title",
        lambda: {"oapen_requests": F.col("total_item_requests")}, metrics.irus_oapen_month_nested,
    ),
    "muse_country": PartnerSpec(
        "muse_country", "muse_report", "isbn", "title",
        lambda: {"muse_book_usage": _muse_split("full book"),
                 "muse_chapter_usage": _muse_split("chapter")},
        metrics.muse_country_month, prepare=muse.muse_country,
        in_author=False, in_subject=False,
    ),
    "google_books_traffic": PartnerSpec(
        "google_books_traffic", "google_books_traffic", "Primary_ISBN", "Title",
        lambda: {"gb_views": F.col("Book_Visits_BV_")}, metrics.google_books_traffic_month,
    ),
    "jstor_institution": PartnerSpec(
        "jstor_institution", "jstor_institution", "eISBN", "Book_Title",
        lambda: {"jstor_institution_requests": F.col("Total_Item_Requests")},
        metrics.jstor_institution_month, in_book_metrics=False, in_author=False, in_subject=False,
    ),
    "muse_institution": PartnerSpec(
        "muse_institution", "muse_report", "isbn", "title",
        lambda: {"muse_institution_usage": F.col("usage")}, metrics.muse_institution_month,
        prepare=muse.muse_institution, in_book_metrics=False, in_author=False, in_subject=False,
    ),
    "irus_fulcrum": PartnerSpec(
        "irus_fulcrum", "irus_fulcrum", "ISBN", "book_title",
        lambda: {"fulcrum_requests": F.col("total_item_requests")}, metrics.irus_fulcrum_month,
    ),
    "ucl_discovery": PartnerSpec(
        "ucl_discovery", "ucl_discovery", "ISBN", "title",
        lambda: {"discovery_downloads": F.col("total_downloads")}, metrics.ucl_discovery_month,
        in_author=False, in_subject=False,
    ),
    "google_analytics": PartnerSpec(
        "google_analytics", "google_analytics", "publication_id", "title",
        lambda: {"analytics_downloads": _analytics_downloads()}, metrics.google_analytics_month, prepare=_analytics_books,
    ),
    "internet_archive": PartnerSpec(
        "internet_archive", "internet_archive", "ISBN13", "title",
        lambda: {"internet_archive": F.col("value")}, metrics.simple_partner_month,
    ),
    "worldreader": PartnerSpec(
        "worldreader", "worldreader", "ISBN13", "title",
        lambda: {"worldreader": F.col("value")}, metrics.worldreader_month,
    ),
}

# The four platforms of the standard analysis.
DEFAULT_PARTNERS = ["google_books_sales", "jstor_country", "irus_oapen", "muse_country"]

_BESPOKE_REQUIRED = {"name", "table"}
_BESPOKE_OPTIONAL = {"isbn_column", "value_column", "title_column", "release_column", "metric_name", "breakdown_column"}


class PartnerError(ValueError):
    """A partner could not be built from the given name or dictionary."""


def partner_from_name(name: str) -> PartnerSpec:
    """A built-in platform by name."""
    if not name:
        raise PartnerError("A partner name is required")
    try:
        return BUILT_IN[name]
    except KeyError:
        raise PartnerError(f"Unknown partner {name!r}; known: {sorted(BUILT_IN)}") from None


def bespoke_partner(spec: Mapping[str, str]) -> PartnerSpec:
    """A platform with one figure, from a dictionary.

    Required keys: ``name``, ``table``. Optional: ``isbn_column`` (default
    ISBN13), ``value_column`` (default value), ``title_column``,
    ``release_column`` (default release_date), ``metric_name`` (default the
    name), ``breakdown_column`` (country, say; by default there is none). Missing or unknown keys raise :class:`PartnerError`.
    """
    missing = _BESPOKE_REQUIRED - set(spec)
    if missing:
        raise PartnerError(f"Partner dictionary lacks {sorted(missing)}")
    unknown = set(spec) - _BESPOKE_REQUIRED - _BESPOKE_OPTIONAL
    if unknown:
        raise PartnerError(f"Partner dictionary has unknown keys {sorted(unknown)}")
    isbn_col = spec.get("isbn_column", "ISBN13")
    value_col = spec.get("value_column", "value")
    metric = spec.get("metric_name", spec["name"])
    release_col = spec.get("release_column", "release_date")
    breakdown_col = spec.get("breakdown_column")

    def month_metrics(df: DataFrame) -> DataFrame:
        dated = df.withColumn("release_date", F.col(release_col))
        if breakdown_col:
            return metrics.breakdown_month(dated, isbn_col, value_col, breakdown_col)
        return metrics.simple_partner_month(dated, isbn_col, value_col)

    return PartnerSpec(
        name=spec["name"], table=spec["table"], isbn_column=isbn_col,
        title_column=spec.get("title_column"),
        month_values=lambda: {metric: F.col(value_col).cast("bigint")},
        month_metrics=month_metrics,
        release_column=release_col,
    )


def resolve_partners(entries: list[str | Mapping[str, str] | PartnerSpec]) -> list[PartnerSpec]:
    """Partner specs from names, dictionaries or specs; names must be unique."""
    out: list[PartnerSpec] = []
    for e in entries:
        if isinstance(e, PartnerSpec):
            out.append(e)
        elif isinstance(e, str):
            out.append(partner_from_name(e))
        else:
            out.append(bespoke_partner(e))
    names = [p.name for p in out]
    if len(names) != len(set(names)):
        raise PartnerError(f"Partner names repeat: {names}")
    return out


def metric_columns(specs: list[PartnerSpec]) -> list[str]:
    """Headline metric columns of the given partners, in order."""
    cols: list[str] = []
    for s in specs:
        for c in s.month_values():
            if c not in cols:
                cols.append(c)
    return cols
