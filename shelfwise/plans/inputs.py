"""Input tables of one analysis run, read lazily from a folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.context import table_path
from shelfwise.functions.dates import month_end
from shelfwise.operators.partners import PartnerSpec
from shelfwise.sources import muse
from shelfwise.sources.tables import read_table


class Inputs:
    """The catalogue, DOI metadata, partner usage and lookup tables stored as
    ``<folder>/<name>.parquet``. Each table is read once per object. With
    ``until``, usage of later months is left out."""

    def __init__(self, spark: SparkSession, folder: str, until: dt.date | None = None):
        self.until = until
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def usage(self, name: str) -> DataFrame:
        """A partner's usage table, up to the last month wanted."""
        rows = self.table(name)
        if self.until is None:
            return rows
        month = month_end("year", "month") if name == "muse_report" else F.col("release_date")
        return rows.where(month <= F.lit(self.until))

    def output(self, *parts: str) -> str:
        """Path of a table this run writes (see :mod:`shelfwise.context`)."""
        return table_path(self.spark, self.folder, *parts)

    @cached_property
    def onix(self) -> DataFrame:
        return self.table("onix_product")

    @cached_property
    def crossref(self) -> DataFrame:
        return self.table("crossref_metadata")

    @cached_property
    def jstor(self) -> DataFrame:
        return self.usage("jstor_country")

    @cached_property
    def oapen(self) -> DataFrame:
        return self.usage("irus_oapen")

    @cached_property
    def muse_report(self) -> DataFrame:
        return self.usage("muse_report")

    @cached_property
    def sales(self) -> DataFrame:
        return self.usage("google_books_sales")

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("country_lookup")

    @cached_property
    def subject_lookups(self) -> dict[str, DataFrame]:
        return {s: self.table(f"{s}_lookup") for s in ("bic", "bisac", "thema")}

    @cached_property
    def muse_country(self) -> DataFrame:
        return muse.muse_country(self.muse_report)

    @cached_property
    def muse_institution(self) -> DataFrame:
        return muse.muse_institution(self.muse_report)

    def tables_of(self, specs: Iterable[PartnerSpec]) -> dict[str, DataFrame]:
        """Raw input of the given partners, keyed by partner name."""
        return {spec.name: self.table(spec.table) for spec in specs}

    def partner_tables(self) -> dict[str, DataFrame]:
        """Raw input of each default partner, keyed by partner name."""
        return {
            "google_books_sales": self.sales,
            "jstor_country": self.jstor,
            "irus_oapen": self.oapen,
            "muse_country": self.muse_report,
        }

    def usage_tables(self) -> dict[str, DataFrame]:
        """The four loaded usage tables keyed by table name."""
        return {
            "google_books_sales": self.sales,
            "jstor_country": self.jstor,
            "irus_oapen": self.oapen,
            "muse_report": self.muse_report,
        }
