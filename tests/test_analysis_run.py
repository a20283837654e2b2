"""The monthly analysis run writes the exports its partners support."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from shelfwise.context import run_together
from shelfwise.operators.partners import BUILT_IN, PartnerError, resolve_partners
from shelfwise.operators.product import matched_book_metrics, nested_months
from shelfwise.plans.books import (
    MUSE_PILOT,
    all_partner_analysis,
    book_metrics,
    dictionary_partner_breakdown,
    onix_analysis_run,
)
from shelfwise.plans.inputs import Inputs

ALWAYS = {
    "book_metrics", "book_list", "book_metrics_author", "book_metrics_subject_bic",
    "book_metrics_subject_bisac", "book_metrics_subject_thema", "book_metrics_country",
}


def test_default_run_writes_every_export(spark, tiny_dir):
    got = {r.export: r.n_rows for r in onix_analysis_run(spark, tiny_dir).collect()}
    assert set(got) == ALWAYS | {"book_metrics_city", "book_metrics_institution", "book_institution_list"}
    assert got["book_list"] > 0 and got["book_metrics"] > 0


def test_exports_follow_the_partners(spark, tiny_dir):
    got = {r.export for r in onix_analysis_run(spark, tiny_dir, ["google_books_sales", "jstor_country"]).collect()}
    assert got == ALWAYS
    country = spark.read.parquet(Inputs(spark, tiny_dir).output("run", "book_metrics_country"))
    assert country.where("muse_book_usage IS NOT NULL OR oapen_requests IS NOT NULL").count() == 0
    assert country.where("jstor_requests > 0").count() > 0
    matched = spark.read.parquet(Inputs(spark, tiny_dir).output("run", "jstor_country_matched"))
    assert matched.count() == Inputs(spark, tiny_dir).jstor.count() and "release_date" in matched.columns


def test_partner_rows_are_prepared_once(spark, tiny_dir):
    prepared = []
    muse = BUILT_IN["muse_country"]
    counted = replace(muse, prepare=lambda rows: prepared.append(1) or muse.prepare(rows))
    onix_analysis_run(spark, tiny_dir, [counted], run="prepared_once")
    assert len(prepared) == 1


def test_metrics_of_matched_rows_need_no_join(spark, tiny_dir):
    onix_analysis_run(spark, tiny_dir, ["jstor_country"], run="matched_rows")
    path = Inputs(spark, tiny_dir).output("matched_rows", "jstor_country_matched")
    rows = spark.read.parquet(path).where("work_id IS NOT NULL")
    found = matched_book_metrics(resolve_partners(["jstor_country"]), {"jstor_country": rows})
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    known = ["ISBN13", "release_date", "work_id", "work_family_id", "jstor_requests"]
    whole = book_metrics(spark, tiny_dir).where("jstor_requests IS NOT NULL").select(known)
    found = found.where("jstor_requests IS NOT NULL").select(known)
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).isEmpty()


def test_independent_tables_are_written_side_by_side(spark):
    both = Barrier(2, timeout=20)
    run_together(spark, [both.wait, both.wait])
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1 / 0, lambda: None])


def test_unknown_partner_is_refused(spark, tiny_dir):
    with pytest.raises(ValueError):
        onix_analysis_run(spark, tiny_dir, ["jstor_country", "no_such_platform"])


def test_months_that_lost_their_usage_leave_the_book_metrics(spark, tiny_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    for name in os.listdir(tiny_dir):
        spark.read.parquet(f"{tiny_dir}/{name}").write.parquet(f"{folder}/{name}")
    assert book_metrics(spark, folder).where("release_date > '2022-01-31'").count() > 0
    for name, month in (("jstor_country", "release_date"), ("irus_oapen", "release_date"),
                        ("muse_report", "file_month"), ("google_books_sales", "release_date")):
        early = spark.read.parquet(f"{tiny_dir}/{name}.parquet").where(F.col(month) <= "2022-01-31")
        early.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    again = book_metrics(spark, folder)
    assert again.count() > 0 and again.where("release_date > '2022-01-31'").count() == 0


def test_a_dictionary_partner_may_name_its_own_columns(spark):
    """Rows made up for the test."""
    rows = spark.createDataFrame(
        [("978a", 2, "2022-01-31"), ("978a", 3, "2022-01-31"), ("978b", 1, "2022-02-28")], "book string, loans bigint, month string"
    ).withColumn("month", F.to_date("month"))
    (spec,) = resolve_partners([{
        "name": "library", "table": "library", "isbn_column": "book", "value_column": "loans", "release_column": "month",
    }])
    months = nested_months([spec], {"library": rows})
    assert months.count() == 2
    assert {(r.isbn13, r.library) for r in spec.value_rows(rows).collect()} == {("978a", 2), ("978a", 3), ("978b", 1)}


def test_leaving_a_partner_out_changes_no_other(spark, tiny_dir):
    two = all_partner_analysis(spark, tiny_dir, ["google_analytics", "jstor_country"]).collect()
    one = all_partner_analysis(spark, tiny_dir, ["jstor_country"]).collect()
    assert sorted(r for r in two if r.partner == "jstor_country") == sorted(one) and len(two) > len(one) > 0
    with pytest.raises(PartnerError, match="no_such_platform"):
        all_partner_analysis(spark, tiny_dir, ["no_such_platform"])


def test_a_dictionary_partner_reaches_the_exports(spark, tiny_dir):
    dictionary_partner_breakdown(spark, tiny_dir)
    for export in ("book_metrics", "book_metrics_author", "book_metrics_subject_bic"):
        table = spark.read.parquet(Inputs(spark, tiny_dir).output("muse_pilot", export))
        assert table.where("muse_pilot > 0").count() > 0
    with pytest.raises(PartnerError, match="breakdown_column"):
        dictionary_partner_breakdown(spark, tiny_dir, {k: v for k, v in MUSE_PILOT.items() if k != "breakdown_column"})
