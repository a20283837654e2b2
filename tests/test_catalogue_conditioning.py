"""Conditioning of a catalogue and what is built on it. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import country_usage, metrics, onix
from shelfwise.operators.partners import PartnerError, resolve_partners
from shelfwise.operators.product import nested_months
from shelfwise.plans import books, catalogue, usage_jobs
from shelfwise.plans.inputs import Inputs

RELATED = "array<struct<ProductRelationCodes:array<string>,ISBN13:string,GTIN_13:string,DOI:string,PID_Proprietary:string>>"
SCHEMA = (
    "RecordReference string, ISBN13 string, GTIN_13 string, PID_Proprietary string, Doi string, ProductForm string,"
    "Subjects array<struct<SubjectSchemeIdentifier:string,SubjectCode:string,SubjectHeadingText:array<string>>>,"
    f"Contributors array<struct<PersonName:string,PersonNameInverted:string,NamesBeforeKey:string,KeyNames:string>>, RelatedProducts {RELATED}"
)
ALTERNATIVE, PRINT, ELECTRONIC = "Alternative format", "Epublication based on (print product)", "Electronic version available as"


def _related(code, isbn=None, gtin=None, doi=None, pid=None):
    return ([code], isbn, gtin, doi, pid)


def _record(reference, isbn, related=(), subjects=(), contributors=()):
    return (reference, isbn, "g", "p", "d", "BB", list(subjects), list(contributors), list(related))


RECORDS = [
    _record("b", "1", [_related(ALTERNATIVE, "1", "1"), _related("Replaces", "7", "8"), _related(PRINT, "7"), _related(ALTERNATIVE, "2")]),
    _record("a", "2", [_related(ALTERNATIVE, "7"), _related("Replaces", "9")],
            [("BIC", "H", None), ("Keywords", None, ["x, y", None]), (None, "Q", None), ("Keywords", None, ["z"])], [("", None, "Ann", "Lee")]),
    _record("c", None, [_related(ALTERNATIVE, "6")]),
]


def test_conditioned_catalogue(spark):
    done, rejects = onix.condition_onix(spark.createDataFrame(RECORDS, SCHEMA), onix.ConditionOptions(keyword_separator="; "))
    found = {r.RecordReference: r for r in done.collect()}
    assert rejects.count() == 0 and sorted(found) == ["a", "a_7", "b", "c"]
    assert [tuple(x) for x in found["b"].RelatedProducts] == [
        ([ALTERNATIVE], None, "1", None, None), ([PRINT], "7", None, None, None), (["Replaces"], None, "8", None, None), ([ALTERNATIVE], "2", None, None, None)]
    raised = found["a_7"]
    assert (raised.ISBN13, raised.GTIN_13, raised.Doi, raised.PID_Proprietary, raised.ProductForm) == ("7", None, None, None, "BB")
    assert [tuple(x) for x in raised.RelatedProducts] == [([ALTERNATIVE], "2", None, None, None)]
    for record in (found["a"], raised):
        assert [(s.SubjectSchemeIdentifier, s.SubjectHeadingText) for s in record.Subjects] == [("BIC", None), ("Keywords", ["x; y; z"]), (None, None)]
        assert tuple(record.Contributors[0])[:2] == ("Ann Lee", "Lee, Ann")


def test_a_value_in_two_entries_keeps_the_codes_of_both(spark):
    rows = {r.RecordReference: r.related for r in onix.normalise_related(spark.createDataFrame([*RECORDS, _record("e", "5")], SCHEMA)).collect()}
    assert [(e.IDValue, e.id_types, e.ProductRelationCodes, e.position) for e in rows["b"]][:3] == [
        ("1", ["ISBN13", "GTIN_13"], [ALTERNATIVE], 0), ("7", ["ISBN13"], ["Replaces", PRINT], 1), ("8", ["GTIN_13"], ["Replaces"], 1)]
    assert rows["e"] == []


def test_invalid_records_go_with_all_that_share_their_reference(spark):
    rows = [_record("a", "1"), ("b", None, None, None, None, "BB", [], [], []), _record("b", "2"), (None, "3", None, None, None, "BB", [], [], [])]
    good, rejects = onix.split_invalid(spark.createDataFrame(rows, SCHEMA))
    assert [r.ISBN13 for r in good.collect()] == ["1"] and rejects.count() == 3


def test_downloads_of_web_analytics_are_whole_or_partial_files(spark):
    month = dt.date(2024, 1, 31)
    kinds = [("whole", "PDF", 1), ("part", "HTML", 2), ("(citation)", "PDF", 4), ("Table of contents", "PDF", 8), ("whole", "Video", 16)]
    rows = spark.createDataFrame(
        [("book", "978", part, kind, ([("Peru", n)],), month) for part, kind, n in kinds] + [("journal", "978", "whole", "PDF", ([("Peru", 32)],), month)],
        "publication_type string, publication_id string, publication_whole_or_part string, publication_format string, page_views struct<country:array<struct<name:string,value:bigint>>>, release_date date")
    (found,) = metrics.google_analytics_month(rows).collect()
    assert (found.downloads_total, found.views_total, found.downloads_pdf_book, found.downloads_html_chapter, found.downloads_epub_book) == (3, 4, 1, 2, None)


def test_a_dictionary_partner_joins_the_country_export(spark):
    month = dt.date(2024, 1, 31)
    countries = spark.createDataFrame([("PE", "Peru", "Peru"), ("CL", "Chile", "Peru")], "alpha2 string, wikipedia_name string, jstor_name string")
    rows = spark.createDataFrame([("1", "Peru", 2, month), ("1", "PE", 3, month), ("1", "Mars", 9, month), ("0", "PE", 9, month), (None, "PE", 9, month)], "ISBN13 string, place string, value int, release_date date")
    feed = country_usage.country_feed({"name": "pilot", "table": "t", "country_column": "place", "country_names": ["alpha2", "jstor_name"]})
    isbns = spark.createDataFrame([("1",), ("1",)], "ISBN13 string")
    found = country_usage.partner_country_usage(isbns, countries, {"t": rows}, [feed]).collect()
    assert sorted((r.partner, r.alpha2, r.country_name, r.value) for r in found) == [("pilot", "CL", "Chile", 2), ("pilot", "PE", "Peru", 5)]
    with pytest.raises(PartnerError, match="country_column"):
        country_usage.country_feed({"name": "pilot", "table": "t"})


def test_onboarding_gives_the_usage_of_catalogue_books(spark, tiny_dir):
    found = books.onboard_publisher(spark, tiny_dir)
    isbns = catalogue.condition_onix_feed(spark, tiny_dir).select(F.col("ISBN13").alias("isbn")).distinct()
    usage = usage_jobs.load_report_folder(spark, tiny_dir)
    known = usage.join(isbns, "isbn", "left_semi")
    expected = {(r.partner, r.isbn, r.release_date): r["sum(value)"] for r in known.groupBy("partner", "isbn", "release_date").sum("value").collect()}
    assert {(r.partner, r.ISBN13, r.release_date): r.value for r in found.collect()} == expected and expected
    assert found.where("work_id IS NULL OR work_family_id IS NULL").count() == 0
    unknown = spark.read.parquet(os.path.join(Inputs(spark, tiny_dir).output("onboarding", "unknown_isbns")))
    assert unknown.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0] == usage.where("isbn IS NOT NULL").join(isbns, "isbn", "left_anti").count()


def test_book_table_describes_books(spark, tiny_dir):
    table = books.book_product(spark, tiny_dir)
    described = {r.ISBN13: r for r in books.book_partner_metadata(spark, tiny_dir).collect()}
    rows = table.select("ISBN13", "crossref_objects", "chapters", "metadata").collect()
    assert rows and all((r.crossref_objects, r.chapters) == (described[r.ISBN13].crossref_objects, described[r.ISBN13].chapters) for r in rows)
    assert all(r.metadata.jstor_country == described[r.ISBN13].jstor_country for r in rows)


def test_discovery_downloads_join_the_book_table(spark):
    month = dt.date(2024, 1, 31)
    rows = spark.createDataFrame([("1", "T", 5, [("PE", 2), ("XX", 3)], month), ("1", "T", 4, [("PE", 4)], month), ("2", "U", 7, [], month)],
                                 "ISBN string, title string, total_downloads bigint, country array<struct<value:string,count:bigint>>, release_date date")
    (found,) = nested_months(resolve_partners(["ucl_discovery"]), {"ucl_discovery": rows}).collect()
    assert found.months[0].ucl_discovery.total_downloads == 5
    assert [(c.country_code, c["count"]) for c in found.months[0].ucl_discovery.countries] == [("PE", 6), ("XX", 3)]
