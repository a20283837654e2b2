"""Each job that has SQL stating its result is compared with that SQL run by
DuckDB over the same input tables, on the smallest table set and on the set
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_rows, sql_names
from shelfwise.plans import books, catalogue, usage_jobs
from shelfwise.streaming import usage_totals

JOBS = {
    "load_google_books_sales": usage_jobs.load_google_books_sales,
    "google_books_sales_month_check": usage_jobs.google_books_sales_month_check,
    "load_jstor_country": usage_jobs.load_jstor_country,
    "book_metrics_event": books.book_metrics_event,
    "jstor_institution_month_metrics": usage_jobs.jstor_institution_month_metrics,
    "approx_books_per_country": usage_jobs.approx_books_per_country,
    "jstor_report_month": usage_jobs.jstor_report_month,
    "ingest_muse_country": usage_jobs.ingest_muse_country,
    "ingest_muse_institution": usage_jobs.ingest_muse_institution,
    "muse_report_month_check": usage_jobs.muse_report_month_check,
    "load_irus_oapen": usage_jobs.load_irus_oapen,
    "list_release_partitions": usage_jobs.list_release_partitions,
    "check_freshness": usage_jobs.check_freshness,
    "dedupe_related_products": catalogue.dedupe_related_products,
    "elevate_related_products": catalogue.elevate_related_products,
    "fill_person_names": catalogue.fill_person_names,
    "collapse_keywords": catalogue.collapse_keywords,
    "conform_onix_titles": catalogue.conform_onix_titles,
    "conform_onix_subjects": catalogue.conform_onix_subjects,
    "onix_profile": catalogue.onix_profile,
    "invalid_isbns": catalogue.invalid_isbns,
    "dedupe_products": catalogue.dedupe_products,
    "product_id_lookup": catalogue.product_id_lookup,
    "preferred_product_id": catalogue.preferred_product_id,
    "work_ids": catalogue.work_ids,
    "work_family_ids": catalogue.work_family_ids,
    "work_grouping_errors": catalogue.work_grouping_errors,
    "work_size_distribution": catalogue.work_size_distribution,
    "normalised_isbns": catalogue.normalised_isbns,
    "jstor_isbn_quality": catalogue.jstor_isbn_quality,
    "crossref_filter_isbn": catalogue.crossref_filter_isbn,
    "conform_doi": catalogue.conform_doi,
    "doi_isbns": catalogue.doi_isbns,
    "book_doi_links": catalogue.book_doi_links,
    "doi_prefixes": catalogue.doi_prefixes,
    "match_partner_jstor": books.match_partner_jstor,
    "unmatched_isbns": catalogue.unmatched_isbns,
    "recover_unmatched_usage": books.recover_unmatched_usage,
    "dedupe_books": catalogue.dedupe_books,
    "top_level_subjects": catalogue.top_level_subjects,
    "subject_names": catalogue.subject_names,
    "google_books_sales_month_metrics": usage_jobs.google_books_sales_month_metrics,
    "jstor_country_month_metrics": usage_jobs.jstor_country_month_metrics,
    "jstor_book_metadata": usage_jobs.jstor_book_metadata,
    "muse_country_month_metrics": usage_jobs.muse_country_month_metrics,
    "muse_institution_month_metrics": usage_jobs.muse_institution_month_metrics,
    "irus_oapen_month_metrics": usage_jobs.irus_oapen_month_metrics,
    "irus_oapen_country_month": usage_jobs.irus_oapen_country_month,
    "unique_releases": books.unique_releases,
    "book_list": books.book_list,
    "book_metrics": books.book_metrics,
    "book_metrics_author": books.book_metrics_author,
    "book_metrics_subject_bic": books.book_metrics_subject_bic,
    "book_metrics_subject_bisac": books.book_metrics_subject_bisac,
    "book_metrics_subject_thema": books.book_metrics_subject_thema,
    "book_metrics_country": books.book_metrics_country,
    "book_metrics_city": books.book_metrics_city,
    "usage_stream_totals": usage_totals.usage_stream_totals,
    "late_usage_rows": usage_jobs.late_usage_rows,
    "top_books_per_month": usage_jobs.top_books_per_month,
    "usage_month_over_month": usage_jobs.usage_month_over_month,
    "work_usage_totals": books.work_usage_totals,
    "ingest_onix_feed": catalogue.ingest_onix_feed,
    "book_partner_metadata": books.book_partner_metadata,
    "book_metrics_summaries": books.book_metrics_summaries,
    "irus_fulcrum_month_metrics": usage_jobs.irus_fulcrum_month_metrics,
    "worldreader_month_metrics": usage_jobs.worldreader_month_metrics,
    "all_partner_analysis": books.all_partner_analysis,
    "all_partner_country_usage": books.all_partner_country_usage,
    "dictionary_partner_breakdown": books.dictionary_partner_breakdown,
}

FOLDERS = ["sf0.001", "odd"]


def test_every_sql_file_has_a_job():
    assert set(sql_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(set(JOBS) & set(sql_names())))
def test_job_matches_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {folder}")
    df = JOBS[name](spark, path)
    rows = df.collect()
    cols, sql_rows = duckdb_rows(path, name)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    report = compare(rows, sql_rows)
    assert report is None, report
