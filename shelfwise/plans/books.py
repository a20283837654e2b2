"""Book-level jobs: matching partners to works, the book tables and every
export, plus the monthly analysis run that writes them all and publishes
undated latest copies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import book_metadata, crossref, exports, onix, product, works
from shelfwise.context import keeps_no_stages, materialize, run_together
from shelfwise.operators.country_usage import COUNTRY_FEEDS, country_feed, partner_country_usage
from shelfwise.operators.partners import BUILT_IN, DEFAULT_PARTNERS, PartnerError, metric_columns, resolve_partners
from shelfwise.operators.title_match import recover_usage
from shelfwise.plans.catalogue import condition_onix_feed
from shelfwise.plans.inputs import Inputs
from shelfwise.plans.usage_jobs import load_report_folder
from shelfwise.sources.partitions import publish_latest
from shelfwise.sources.tables import read_month_partitions, read_table, replace_table


@dataclass
class BookContext:
    """Shared pieces of the book jobs for one input folder."""

    inp: Inputs
    ids: DataFrame
    records: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, folder: str) -> "BookContext":
        inp = Inputs(spark, folder)
        g = works.group_works(inp.onix)
        ids = g.ids
        return cls(inp, ids, product.book_records(inp.onix))

    def metrics(self, partners=None) -> DataFrame:
        specs = resolve_partners(partners or DEFAULT_PARTNERS)
        return product.book_metrics(specs, self.inp.partner_tables(), self.ids)


@keeps_no_stages
def match_partner_jstor(spark: SparkSession, folder: str) -> DataFrame:
    """JSTOR rows with work and family ids by eISBN, written as the matched
    partner table."""
    inp = Inputs(spark, folder)
    g = works.group_works(inp.onix)
    ids = g.ids.withColumnRenamed("ISBN13", "eISBN")
    matched = inp.jstor.join(ids, "eISBN", "left").select(
        "eISBN", "Country_Name", "Usage_Month", "Total_Item_Requests", "release_date",
        "work_id", "work_family_id",
    )
    path = inp.output("jstor_country_matched")
    matched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recover_unmatched_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage whose ISBN is missing or unknown, summed per partner and title, with the
    catalogue book whose title is most similar."""
    inp = Inputs(spark, folder)
    return recover_usage(inp.usage_tables(), product.book_records(inp.onix).select("ISBN13", "title"))


def unique_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct release months over the month metrics of the standard partners."""
    inp = Inputs(spark, folder)
    return product.unique_releases(
        product.usage_keys(resolve_partners(DEFAULT_PARTNERS), inp.partner_tables())
    )


def book_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue book: ids, display title, year, publisher and whether any
    partner reports usage for it."""
    ctx = BookContext.build(spark, folder)
    keys = product.usage_keys(resolve_partners(DEFAULT_PARTNERS), ctx.inp.partner_tables())
    return product.book_list(ctx.records, ctx.ids, keys)


@keeps_no_stages
def book_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-book month metrics, written partitioned by release month and
    published as an undated latest copy; returns the latest copy."""
    ctx = BookContext.build(spark, folder)
    dated = ctx.inp.output("book_metrics_dated")
    replace_table(ctx.metrics(), dated)
    latest = publish_latest(spark, {"book_metrics": dated}, ctx.inp.output("latest"))
    return spark.read.parquet(latest["book_metrics"]).select(
        "ISBN13", "release_date", "work_id", "work_family_id", "gb_qty", "jstor_requests",
        "oapen_requests", "muse_book_usage", "muse_chapter_usage",
    )


def _metrics_without_works(inp: Inputs) -> DataFrame:
    """Per-book month metrics for exports that name no work: grouping the
    catalogue into works, the dearest step, is left out."""
    none = F.lit(None).cast("string")
    ids = _catalogue_isbns(inp).select("ISBN13", none.alias("work_id"), none.alias("work_family_id"))
    return product.book_metrics(resolve_partners(DEFAULT_PARTNERS), inp.partner_tables(), ids)


def book_metrics_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per author name and month: number of book rows and summed partner metrics."""
    inp = Inputs(spark, folder)
    return exports.book_metrics_author(_metrics_without_works(inp), product.book_records(inp.onix))


def _subject(spark: SparkSession, folder: str, scheme: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return exports.book_metrics_subject(
        _metrics_without_works(inp), product.book_records(inp.onix), inp.subject_lookups[scheme], scheme
    )


def book_metrics_subject_bic(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level BIC subject and month: books and summed partner metrics, with the
    subject name (NULL for codes missing from the code list)."""
    return _subject(spark, folder, "bic")


def book_metrics_subject_bisac(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level BISAC subject and month: books and summed partner metrics, with
    the subject name."""
    return _subject(spark, folder, "bisac")


def book_metrics_subject_thema(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level Thema subject and month: books and summed partner metrics, with
    the subject name."""
    return _subject(spark, folder, "thema")


def _catalogue_isbns(inp: Inputs) -> DataFrame:
    return works.catalogue_nodes(inp.onix).select(F.col("node").alias("ISBN13"))


def book_metrics_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue book, month and country of the country list: each partner's
    usage, matched by the name or code that partner uses for the country."""
    inp = Inputs(spark, folder)
    return exports.book_metrics_country(
        _catalogue_isbns(inp), inp.countries, inp.sales, inp.jstor, inp.muse_country, inp.oapen
    )


def book_metrics_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue book, month and city: OAPEN usage merged across report rows,
    with the city's coordinates."""
    inp = Inputs(spark, folder)
    return exports.book_metrics_city(_catalogue_isbns(inp), inp.oapen)


def book_metrics_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue book, month and institution: JSTOR requests; the list of
    distinct institutions is written beside it."""
    ctx = BookContext.build(spark, folder)
    out = exports.book_metrics_institution(ctx.ids, ctx.inp.table("jstor_institution"))
    path = ctx.inp.output("book_metrics_institution")
    out.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    exports.institution_list(written).write.mode("overwrite").parquet(ctx.inp.output("book_institution_list"))
    return written


def book_metrics_event(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue book, month and referring event: views and downloads that
    web analytics counts."""
    return exports.book_metrics_event(
        read_table(spark, folder, "onix_product"), read_table(spark, folder, "google_analytics")
    )


def work_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per work family and month: usage summed across every partner and every
    edition in the family."""
    return product.work_usage_totals(BookContext.build(spark, folder).metrics())


def book_product(spark: SparkSession, folder: str) -> DataFrame:
    """The nested per-book table: catalogue fields, ids, subjects, DOI objects,
    how partners describe the book, and its monthly metrics."""
    ctx = BookContext.build(spark, folder)
    specs = resolve_partners(DEFAULT_PARTNERS)
    subjects = onix.subject_names(ctx.inp.onix, ctx.inp.subject_lookups)
    links = crossref.book_doi_links(ctx.inp.crossref)
    months = product.nested_months(specs, ctx.inp.partner_tables())
    return product.book_product(ctx.records, ctx.ids, subjects, links, months, book_partner_metadata(spark, folder))


def book_partner_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue book: its DOI objects and chapters, and how each usage
    partner describes it."""
    inp = Inputs(spark, folder)
    partners = dict(inp.partner_tables(), muse_country=inp.muse_country)
    return book_metadata.book_partner_metadata(_catalogue_isbns(inp), inp.crossref, partners)


@keeps_no_stages
def book_metrics_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly summaries for dashboards, by publisher, by publication year, and by BIC
    subject and year. Each is written as a table of its own; returns all."""
    inp = Inputs(spark, folder)
    metrics_df, records = materialize(_metrics_without_works(inp), "metrics"), product.book_records(inp.onix)
    written = []
    for name in exports.SUMMARIES:
        summary, path = exports.book_metrics_summary(metrics_df, records, name), inp.output("summaries", name)
        summary.write.mode("overwrite").parquet(path)
        written.append(spark.read.schema(summary.schema).parquet(path))
    return reduce(DataFrame.unionByName, written)


def partner_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Book month metrics for partners given by name and by dictionary: the
    four standard platforms by name, plus the JSTOR report registered a
    second time from a dictionary as a one-figure feed of item requests."""
    ctx = BookContext.build(spark, folder)
    specs = resolve_partners(DEFAULT_PARTNERS + [{
        "name": "jstor_requests_feed", "table": "jstor_country", "isbn_column": "eISBN",
        "value_column": "Total_Item_Requests", "title_column": "Book_Title",
    }])
    tables = dict(ctx.inp.partner_tables(), jstor_requests_feed=ctx.inp.jstor)
    return product.book_metrics(specs, tables, ctx.ids)


ANALYSIS_PARTNERS = [*DEFAULT_PARTNERS, "jstor_institution"]

EXPORTS = [
    "book_list", "book_metrics", "book_metrics_author", "book_metrics_subject_bic",
    "book_metrics_subject_bisac", "book_metrics_subject_thema", "book_metrics_country",
    "book_metrics_city", "book_metrics_institution", "book_institution_list",
]


@keeps_no_stages
def onix_analysis_run(
    spark: SparkSession, folder: str, partners: Sequence[str | Mapping[str, str]] | None = None, run: str = "run"
) -> DataFrame:
    """The monthly analysis run: group works, filter DOI data, match partners,
    build and write the book table, write the exports, publish latest copies.

    ``partners`` names built-in platforms or describes others by dictionary
    (default: the standard four and JSTOR institutions). Exports follow the
    partners present: the city export needs OAPEN and the institution exports
    need JSTOR institutions. Tables go to a folder named ``run``. Each shared stage is written once
    and re-read by the stages after it. Returns one row per written export with
    its row count.
    """
    inp = Inputs(spark, folder)
    specs = resolve_partners(partners or ANALYSIS_PARTNERS)
    names = {spec.name for spec in specs}
    tables = inp.tables_of(specs)
    out = partial(inp.output, run)
    g = works.group_works(inp.onix)
    ids = g.ids
    records = product.book_records(inp.onix)
    first = {
        "onix_workid_isbn": g.works, "onix_workfamilyid_isbn": g.families, "onix_workid_isbn_errors": g.errors,
        "crossref_filtered": crossref.filter_crossref(inp.crossref, inp.onix), "book_records": records,
    }
    built_in = {spec.name for spec in specs if spec is BUILT_IN.get(spec.name)}
    prepared = {spec.name: spec.prepare(tables[spec.name]) for spec in specs}
    for spec in specs:
        rows = prepared[spec.name].withColumn("isbn13", F.col(spec.isbn_column)).withColumn("release_date", F.col(spec.release_column))
        first[f"{spec.name}_matched"] = rows.join(ids.withColumnRenamed("ISBN13", "isbn13"), "isbn13", "left")

    def write(frames: Mapping[str, DataFrame]) -> list[Callable[[], None]]:
        return [partial(df.write.mode("overwrite").parquet, out(name)) for name, df in frames.items()]

    run_together(spark, write(first))
    records = spark.read.parquet(out("book_records"))
    # The stages below are about catalogue books: they read the matched rows, which are prepared and carry the ids.
    matched = {name: spark.read.parquet(out(f"{name}_matched")).where(F.col("work_id").isNotNull()) for name in names}
    tables = {name: rows.select(*prepared[name].columns) for name, rows in matched.items()}
    specs = [replace(spec, prepare=lambda rows: rows) for spec in specs]

    def chosen_rows(name: str, rows: DataFrame) -> DataFrame:
        if name in built_in:
            return tables[name]
        if name not in names:
            return rows.where(F.lit(False))
        isbn = BUILT_IN[name].isbn_column
        return rows.join(records.select(F.col("ISBN13").alias(isbn)), isbn, "left_semi")

    by_book = {
        "book_product": product.book_product(
            records, ids, onix.subject_names(inp.onix, inp.subject_lookups),
            crossref.book_doi_links(inp.crossref),
            product.nested_months(specs, tables),
        ),
        "book_metrics_country": exports.book_metrics_country(
            None, inp.countries,
            chosen_rows("google_books_sales", inp.sales), chosen_rows("jstor_country", inp.jstor),
            chosen_rows("muse_country", inp.muse_country), chosen_rows("irus_oapen", inp.oapen)),
    }
    if "irus_oapen" in names:
        by_book["book_metrics_city"] = exports.book_metrics_city(records.select("ISBN13"), inp.oapen)
    if "jstor_institution" in names:
        by_book["book_metrics_institution"] = exports.matched_book_metrics_institution(matched["jstor_institution"])
    run_together(spark, [partial(replace_table, product.matched_book_metrics(specs, matched), out("book_metrics")), *write(by_book)])

    metrics_df = spark.read.parquet(out("book_metrics"))
    by_subject = metric_columns([s for s in specs if s.in_subject])
    summed = {
        "book_list": product.book_list(records, ids, metrics_df),  # it has every month with usage
        "book_metrics_author": exports.book_metrics_author(metrics_df, records, metric_columns([s for s in specs if s.in_author])),
        "book_metrics_subject_bic": exports.book_metrics_subject(metrics_df, records, inp.subject_lookups["bic"], "bic", by_subject),
        "book_metrics_subject_bisac": exports.book_metrics_subject(metrics_df, records, inp.subject_lookups["bisac"], "bisac", by_subject),
        "book_metrics_subject_thema": exports.book_metrics_subject(metrics_df, records, inp.subject_lookups["thema"], "thema", by_subject),
    }
    if "jstor_institution" in names:
        summed["book_institution_list"] = exports.institution_list(spark.read.parquet(out("book_metrics_institution")))
    run_together(spark, write(summed))
    dated = {name: out(name) for name in EXPORTS if name == "book_metrics" or name in by_book or name in summed}
    publish_latest(spark, dated, out("latest"))
    rows = [(name, spark.read.parquet(path).count()) for name, path in dated.items()]
    return spark.createDataFrame(rows, "export string, n_rows long")


#: The usage tables that the analysis can take, and the partner that reads each.
USAGE_PARTNERS = {
    "google_books_sales": "google_books_sales", "jstor_country": "jstor_country", "jstor_institution": "jstor_institution",
    "muse_report": "muse_country", "irus_oapen": "irus_oapen", "google_analytics": "google_analytics",
}


def all_partner_analysis(spark: SparkSession, folder: str, partners: Sequence[str] = tuple(USAGE_PARTNERS)) -> DataFrame:
    """Run the analysis over the chosen usage tables; per partner, catalogue book
    and month, the partner's figure (NULL when its rows hold none)."""
    unknown = sorted(set(partners) - set(USAGE_PARTNERS))
    if unknown:
        raise PartnerError(f"Unknown partners {unknown}; known: {sorted(USAGE_PARTNERS)}")
    onix_analysis_run(spark, folder, [USAGE_PARTNERS[name] for name in partners], run="all_partners")
    inp, figures = Inputs(spark, folder), []
    for name in partners:
        spec = BUILT_IN[USAGE_PARTNERS[name]]
        rows = spark.read.parquet(inp.output("all_partners", f"{spec.name}_matched"))
        values = list(spec.month_values().values())
        value = F.when(F.coalesce(*values).isNotNull(), reduce(Column.__add__, [F.coalesce(v, F.lit(0)) for v in values]))
        figures.append(
            rows.where(F.col("work_id").isNotNull() & F.col("release_date").isNotNull())
            .groupBy(F.lit(name).alias("partner"), F.col("isbn13").alias("ISBN13"), "release_date", "work_id", "work_family_id")
            .agg(F.sum(value).alias("value"))
        )
    return reduce(DataFrame.unionByName, figures)


#: MUSE usage by country, described by nothing but a dictionary.
MUSE_PILOT = {
    "name": "muse_pilot", "table": "muse_report", "isbn_column": "isbn", "release_column": "file_month",
    "breakdown_column": "country", "value_column": "usage",
}


def dictionary_partner_breakdown(spark: SparkSession, folder: str, partner: Mapping[str, str] = MUSE_PILOT) -> DataFrame:
    """Add a partner described by a dictionary to the book table and its exports;
    per catalogue book and month, its figure in total and by breakdown.

    The dictionary must have the entries of ``MUSE_PILOT``, and no others.
    """
    wrong = sorted(set(partner) ^ set(MUSE_PILOT))
    if wrong:
        raise PartnerError(f"Missing or unknown entries in the partner dictionary: {wrong}")
    onix_analysis_run(spark, folder, [*DEFAULT_PARTNERS, partner], run=partner["name"])
    inp, name = Inputs(spark, folder), partner["name"]
    books = spark.read.parquet(inp.output(name, "book_product")).select("ISBN13", F.explode("months").alias("m"))
    return books.where(F.col(f"m.{name}").isNotNull()).select(
        F.lit(name).alias("partner"), "ISBN13", F.col("m.month").cast("date").alias("release_date"), f"m.{name}.total", f"m.{name}.breakdown"
    )


@keeps_no_stages
def all_partner_country_usage(spark: SparkSession, folder: str, partners: Sequence[str | Mapping[str, object]] = tuple(COUNTRY_FEEDS)) -> DataFrame:
    """Per partner, catalogue book, month and country: the partner's figure,
    written by month. ``partners`` names usage tables or describes others by
    dictionary (see :func:`shelfwise.operators.country_usage.country_feed`)."""
    inp = Inputs(spark, folder)
    if unknown := [p for p in partners if isinstance(p, str) and p not in COUNTRY_FEEDS]:
        raise PartnerError(f"No usage by country for {unknown}; known: {sorted(COUNTRY_FEEDS)}")
    feeds = [COUNTRY_FEEDS[p] if isinstance(p, str) else country_feed(p) for p in partners]
    tables = {feed.table: inp.muse_country if feed.table == "muse_country" else inp.table(feed.table) for feed in feeds}
    usage, path = partner_country_usage(inp.onix, inp.countries, tables, feeds), inp.output("partner_country_usage")
    replace_table(usage, path)
    return read_month_partitions(spark, path, usage.schema).select("partner", "ISBN13", "release_date", "alpha2", "country_name", "value")


@keeps_no_stages
def onboard_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Take a new publisher from its catalogue feed and delivered report files to
    monthly usage per partner and book, with work and family ids.

    Leaves the conditioned catalogue, the ids, the usage by month, the list of
    refused files, and the usage ISBNs that the catalogue lacks (``unknown_isbns``)."""
    out = partial(Inputs(spark, folder).output, "onboarding")
    catalogue = condition_onix_feed(spark, folder)
    usage = load_report_folder(spark, folder)
    works.group_works(catalogue).ids.write.mode("overwrite").parquet(out("work_ids"))
    ids = spark.read.parquet(out("work_ids"))
    per_book = usage.where("isbn IS NOT NULL").groupBy("partner", F.col("isbn").alias("ISBN13"), "release_date").agg(F.sum("value").alias("value"), F.count("*").alias("n_lines"))
    per_book = materialize(per_book, "usage-per-isbn")
    unknown = per_book.join(ids, "ISBN13", "left_anti").groupBy("partner", "ISBN13").agg(F.sum("n_lines").alias("n_lines"), F.sum("value").alias("value"))
    unknown.write.mode("overwrite").parquet(out("unknown_isbns"))
    replace_table(per_book.join(ids, "ISBN13").select("partner", "ISBN13", "release_date", "work_id", "work_family_id", "value"), out("usage"))
    return read_month_partitions(spark, out("usage"), "partner string, ISBN13 string, work_id string, work_family_id string, value bigint, release_date date").select(
        "partner", "ISBN13", "release_date", "work_id", "work_family_id", "value"
    )
