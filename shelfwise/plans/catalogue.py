"""Catalogue jobs: conditioning, conforming, grouping into works and
families, DOI metadata and catalogue quality. Each job takes the Spark
session and the folder holding the input tables and returns a DataFrame;
jobs that must leave a table behind write it under the run's output folder
and return what they wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.context import keeps_no_stages
from shelfwise.operators import crossref, onix, onix_feed, quality, works
from shelfwise.plans.inputs import Inputs
from shelfwise.sources.partitions import write_snapshot


def _write_and_read(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ conditioning


def normalise_related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: related products grouped by identifier value."""
    return onix.normalise_related(Inputs(spark, folder).onix)


def dedupe_related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per record and related ISBN13: relation codes after removing
    self-references and repeats (last entry wins)."""
    return onix.dedupe_related(Inputs(spark, folder).onix)


@keeps_no_stages
def elevate_related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Related editions raised to products, appended to the conditioned
    catalogue written under ``onix_with_raised``."""
    inp = Inputs(spark, folder)
    raised = onix.elevate_related(inp.onix).checkpoint()
    catalogue, _ = onix.condition_onix(inp.onix, onix.ConditionOptions(validate=False, elevate_related=False))
    catalogue = catalogue.unionByName(onix.raised_products(catalogue, raised))
    catalogue.write.mode("overwrite").parquet(inp.output("onix_with_raised"))
    return raised


def fill_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per record and contributor: display names filled from their parts."""
    return onix.fill_person_names(Inputs(spark, folder).onix)


def collapse_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per record with keywords: one ';'-separated keyword text."""
    return onix.collapse_keywords(Inputs(spark, folder).onix)


def _snapshot(df: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Write a dated snapshot and return it as read back."""
    write_snapshot(df, path, day)
    written = df.sparkSession.read.schema(df.withColumn("snapshot_date", F.lit(day)).schema).parquet(path)
    return written.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")


def ingest_onix_feed(spark: SparkSession, folder: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Flatten a publisher's feed, written as the catalogue snapshot of
    ``snapshot_date`` (default: today); returns that snapshot."""
    inp = Inputs(spark, folder)
    flat = onix_feed.flatten_feed(inp.table("onix_feed"), inp.table("onix_codes"))
    return _snapshot(flat, inp.output("onix_feed_snapshots"), snapshot_date or dt.date.today())


@keeps_no_stages
def condition_onix_feed(spark: SparkSession, folder: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Flatten a publisher's feed and condition it: related products cleaned and
    raised to records, names filled, keywords collapsed. Written as the conditioned
    snapshot of ``snapshot_date`` (default: today); returns that snapshot."""
    inp = Inputs(spark, folder)
    flat = onix_feed.flatten_feed(inp.table("onix_feed"), inp.table("onix_codes"))
    conditioned, _ = onix.condition_onix(flat, onix.ConditionOptions(validate=False, keyword_separator="; "))
    return _snapshot(conditioned, inp.output("onix_conditioned_snapshots"), snapshot_date or dt.date.today())


@keeps_no_stages
def condition_onix(spark: SparkSession, folder: str) -> DataFrame:
    """Run all conditioning steps; write the conditioned catalogue and the
    rejects; return the conditioned catalogue."""
    inp = Inputs(spark, folder)
    good, rejects = onix.condition_onix(inp.onix)
    rejects.write.mode("overwrite").parquet(inp.output("onix_rejects"))
    return _write_and_read(good, spark, inp.output("onix_conditioned"))


def split_invalid_onix(spark: SparkSession, folder: str) -> DataFrame:
    """Write catalogue records failing validation (and all records sharing
    their RecordReference) to a reject table; return the valid records."""
    inp = Inputs(spark, folder)
    good, rejects = onix.split_invalid(inp.onix)
    rejects.write.mode("overwrite").parquet(inp.output("onix_invalid"))
    return good


# -------------------------------------------------------------- conforming


def conform_onix_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per product record: display title, subtitle, publication year and strict
    publication date."""
    return onix.conform_titles(Inputs(spark, folder).onix)


def conform_onix_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Per product record: subject codes split by scheme and the cleaned keyword list."""
    return onix.conform_subjects(Inputs(spark, folder).onix)


def top_level_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: distinct top-level BIC, BISAC and Thema codes."""
    return onix.top_level_subjects(Inputs(spark, folder).onix)


def subject_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each product subject code with its name from the code lists; unknown codes drop."""
    inp = Inputs(spark, folder)
    return onix.subject_names(inp.onix, inp.subject_lookups)


def dedupe_books(spark: SparkSession, folder: str) -> DataFrame:
    """One conformed book record per ISBN13 (a stated order decides which record)."""
    return onix.dedupe_books(Inputs(spark, folder).onix)


# ---------------------------------------------------------------- grouping


def dedupe_products(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue record per ISBN13; surplus records are reported as errors."""
    return works.dedupe_products(Inputs(spark, folder).onix)


def product_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """GTIN-13 and proprietary product ids mapped to the ISBN13 of the record
    carrying them."""
    return works.product_id_lookup(Inputs(spark, folder).onix)


def preferred_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's preferred product identifier and its type (ISBN13, GTIN_13,
    DOI, then proprietary id)."""
    return works.preferred_product_id(Inputs(spark, folder).onix)


@keeps_no_stages
def work_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ISBN -> work id, written as the ``onix_workid_isbn`` table."""
    inp = Inputs(spark, folder)
    return _write_and_read(works.work_ids(inp.onix), spark, inp.output("onix_workid_isbn"))


@keeps_no_stages
def work_family_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ISBN -> family id, written as the ``onix_workfamilyid_isbn`` table."""
    inp = Inputs(spark, folder)
    return _write_and_read(works.family_ids(inp.onix), spark, inp.output("onix_workfamilyid_isbn"))


@keeps_no_stages
def work_grouping_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Grouping problems, written as the ``onix_workid_isbn_errors`` table."""
    inp = Inputs(spark, folder)
    return _write_and_read(works.grouping_errors(inp.onix), spark, inp.output("onix_workid_isbn_errors"))


def work_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of works and of families by how many ISBNs they hold."""
    g = works.group_works(Inputs(spark, folder).onix)
    return works.work_size_distribution(g.works, g.families)


# --------------------------------------------------------------------- DOI


def crossref_filter_isbn(spark: SparkSession, folder: str) -> DataFrame:
    """DOI records naming catalogue ISBNs, written once for reuse."""
    inp = Inputs(spark, folder)
    filtered = crossref.filter_crossref(inp.crossref, inp.onix)
    return _write_and_read(filtered, spark, inp.output("crossref_metadata_filtered"))


def conform_doi(spark: SparkSession, folder: str) -> DataFrame:
    """DOI records cleaned: upper-cased trimmed DOI, publication year and month from
    the issued date parts."""
    return crossref.conform_doi(Inputs(spark, folder).crossref)


def doi_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Per DOI record: its ISBNs normalised to ISBN-13."""
    return crossref.doi_isbns(Inputs(spark, folder).crossref)


def book_doi_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised ISBN: DOIs of its book-level records and of its chapters."""
    return crossref.book_doi_links(Inputs(spark, folder).crossref)


def doi_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned DOIs of the catalogue with their registrant prefix."""
    return crossref.doi_prefixes(Inputs(spark, folder).onix)


# ----------------------------------------------------------------- quality


def invalid_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records whose ISBN13 is not a valid ISBN-13."""
    return quality.invalid_isbns(Inputs(spark, folder).onix)


def onix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the catalogue: row count and the number of records lacking
    each key field."""
    return quality.onix_profile(Inputs(spark, folder).onix)


def normalised_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ISBN text in the partner and DOI tables, normalised."""
    inp = Inputs(spark, folder)
    texts = (
        inp.jstor.select(F.col("eISBN").alias("raw"))
        .unionByName(inp.jstor.select(F.col("ISBN").alias("raw")))
        .unionByName(inp.oapen.select(F.col("ISBN").alias("raw")))
        .unionByName(inp.muse_report.select(F.col("isbn").alias("raw")))
        .unionByName(inp.sales.select(F.col("Primary_ISBN").alias("raw")))
        .unionByName(inp.crossref.select(F.explode("ISBN").alias("raw")))
    )
    return quality.normalised_isbns(texts)


def unmatched_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Partner ISBNs matching no work or family of the catalogue, with a title,
    per partner."""
    inp = Inputs(spark, folder)
    return quality.unmatched_isbns(inp.usage_tables(), works.catalogue_nodes(inp.onix))


def jstor_isbn_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSTOR release: usage rows whose eISBN is missing, invalid or valid."""
    return quality.jstor_isbn_quality(Inputs(spark, folder).jstor)
