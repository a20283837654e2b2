"""Physical plans of the join-heavy jobs: no nested-loop or cartesian joins,
no Python functions, and scans read only the columns a job needs."""

from __future__ import annotations

import os
import re

import pytest

from shelfwise.operators.partners import resolve_partners
from shelfwise.operators.product import nested_months
from shelfwise.plans import books, catalogue, usage_jobs
from shelfwise.plans.inputs import Inputs

JOBS = {
    "book_metrics_country": books.book_metrics_country,
    "book_metrics_city": books.book_metrics_city,
    "crossref_filter_isbn": catalogue.crossref_filter_isbn,
    "unmatched_isbns": catalogue.unmatched_isbns,
    "jstor_country_month_metrics": usage_jobs.jstor_country_month_metrics,
    "top_books_per_month": usage_jobs.top_books_per_month,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loops_or_python(spark, tiny_dir, name):
    plan = _plan(JOBS[name](spark, tiny_dir))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_month_metrics_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(usage_jobs.jstor_country_month_metrics(spark, tiny_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    read = {c.split(":")[0] for c in schemas[0].split(",")}
    assert read == {"Country_Name", "eISBN", "Total_Item_Requests", "release_date"}
    assert "Book_Title" not in read and os.path.basename(tiny_dir) == "sf0.001"


def test_nested_months_travel_once(spark, tiny_dir):
    specs = resolve_partners(["google_books_sales", "jstor_country"])
    merged, _, _ = _plan(nested_months(specs, Inputs(spark, tiny_dir).partner_tables())).partition("Union")
    assert merged.count("Exchange") == 1
