"""Per-partner month metrics: one row per (ISBN, release month).

Each platform's report rows are summed per (ISBN, month) and, where the
platform reports a breakdown (country, institution, city), nested as a sorted
list of per-element sums. Nesting is done relationally: a first ``groupBy`` on
(ISBN, month, element) and a second on (ISBN, month) that collects the already
summed elements. Both aggregations run map-side first, so a book holding a
third of all rows still ships at most one partial row per task and key, and a
collected list is bounded by the number of distinct elements (countries,
institutions), never by the number of report rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import FULCRUM_COUNT_NAMES, OAPEN_COUNT_NAMES


def nested_breakdown(
    rows: DataFrame,
    keys: Sequence[str],
    element: str,
    element_alias: str,
    sums: dict[str, Column],
    list_alias: str,
    extra_element_fields: dict[str, Column] | None = None,
) -> DataFrame:
    """Two-level aggregation: sum ``sums`` per (keys, element), then collect one
    struct per element into ``list_alias`` sorted by element (NULL first).

    ``extra_element_fields`` are aggregate expressions computed per element
    alongside the sums (e.g. ``max(code)``).
    """
    extra = extra_element_fields or {}
    per_element = rows.groupBy(*keys, element).agg(
        *[agg.alias(name) for name, agg in sums.items()],
        *[agg.alias(name) for name, agg in extra.items()],
    )
    fields = [F.col(element).alias(element_alias)]
    fields += [F.col(n) for n in extra]
    fields += [F.col(n) for n in sums]
    return per_element.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(list_alias)
    )


def _sum(c: str) -> Column:
    return F.sum(F.col(c))


# ---------------------------------------------------------------- Google Books


def google_books_sales_month(sales: DataFrame) -> DataFrame:
    """Units sold per (ISBN, month): total ``qty`` and a per-country list.

    Refunds count negatively, repeated lines each time, NULL Qty is ignored.
    """
    rows = sales.where(F.col("Primary_ISBN").isNotNull()).select(
        F.col("Primary_ISBN").alias("isbn13"), "release_date",
        F.col("Country_of_Sale").alias("country"), F.col("Qty").alias("qty"),
    )
    per_country = rows.groupBy("isbn13", "release_date", "country").agg(F.sum("qty").alias("qty"))
    return per_country.groupBy("isbn13", "release_date").agg(
        F.sum("qty").alias("qty"),
        F.sort_array(F.collect_list(F.struct("country", "qty"))).alias("countries"),
    )


TRAFFIC_COUNTS = [
    "Book_Visits_BV_", "BV_with_Pages_Viewed", "Non_Unique_Buy_Clicks",
    "BV_with_Buy_Clicks", "Buy_Link_CTR", "Pages_Viewed",
]


def google_books_traffic_month(traffic: DataFrame) -> DataFrame:
    """Per (ISBN, month): sums of the six traffic figures. The click-through
    rate is summed as the platform's own reports do, not averaged."""
    return (
        traffic.where(F.col("Primary_ISBN").isNotNull())
        .groupBy(F.col("Primary_ISBN").alias("isbn13"), "release_date")
        .agg(*[F.sum(c).alias(c) for c in TRAFFIC_COUNTS])
    )


# ---------------------------------------------------------------------- JSTOR


def jstor_country_month(jstor: DataFrame) -> DataFrame:
    """Per (eISBN, month): item requests per exact country name text and total."""
    rows = jstor.where(F.col("eISBN").isNotNull()).select(
        F.col("eISBN").alias("isbn13"), "release_date", "Country_Name", "Total_Item_Requests"
    )
    per_country = rows.groupBy("isbn13", "release_date", "Country_Name").agg(
        F.sum("Total_Item_Requests").alias("requests")
    )
    return per_country.groupBy("isbn13", "release_date").agg(
        F.sum("requests").alias("total"),
        F.sort_array(
            F.collect_list(F.struct(F.col("Country_Name").alias("country_name"), "requests"))
        ).alias("countries"),
    )


def jstor_institution_month(jstor_institution: DataFrame) -> DataFrame:
    """Per (eISBN, month): item requests per institution and total."""
    rows = jstor_institution.where(F.col("eISBN").isNotNull()).select(
        F.col("eISBN").alias("isbn13"), "release_date", "Institution", "Total_Item_Requests"
    )
    per_inst = rows.groupBy("isbn13", "release_date", "Institution").agg(
        F.sum("Total_Item_Requests").alias("requests")
    )
    return per_inst.groupBy("isbn13", "release_date").agg(
        F.sum("requests").alias("total"),
        F.sort_array(
            F.collect_list(F.struct(F.col("Institution").alias("institution"), "requests"))
        ).alias("institutions"),
    )


JSTOR_METADATA_COLUMNS = ["Book_Title", "Book_ID", "Authors", "ISBN", "Copyright_Year", "Disciplines"]


def jstor_book_metadata(jstor: DataFrame) -> DataFrame:
    """Per eISBN, each descriptive column's largest non-NULL value."""
    return (
        jstor.where(F.col("eISBN").isNotNull())
        .groupBy(F.col("eISBN").alias("isbn13"))
        .agg(*[F.max(c).alias(c) for c in JSTOR_METADATA_COLUMNS])
    )


# ----------------------------------------------------------------------- MUSE


def _muse_usage_split() -> dict[str, Column]:
    usage = F.col("usage")
    return {
        "book_usage": F.sum(F.when(F.col("type") == "full book", usage).otherwise(F.lit(0))),
        "chapter_usage": F.sum(F.when(F.col("type") == "chapter", usage).otherwise(F.lit(0))),
    }


def muse_country_month(muse_country: DataFrame) -> DataFrame:
    """Per (ISBN, month): full-book and chapter usage per country.

    Only the exact type texts 'full book' and 'chapter' count; other
    spellings count in neither sum.
    """
    rows = muse_country.where(F.col("release_date").isNotNull()).withColumnRenamed("isbn", "isbn13")
    return nested_breakdown(
        rows, ["isbn13", "release_date"], "country", "country", _muse_usage_split(), "countries"
    )


def muse_institution_month(muse_institution: DataFrame) -> DataFrame:
    """Per (ISBN, month): full-book and chapter usage per institution."""
    rows = muse_institution.where(F.col("release_date").isNotNull()).withColumnRenamed(
        "isbn", "isbn13"
    )
    return nested_breakdown(
        rows, ["isbn13", "release_date"], "institution", "institution",
        _muse_usage_split(), "institutions",
    )


# ------------------------------------------------------------------ IRUS OAPEN


def irus_oapen_month(oapen: DataFrame) -> DataFrame:
    """Per (ISBN, month): the five usage counts summed and the latest version."""
    return (
        oapen.where(F.col("ISBN").isNotNull())
        .groupBy(F.col("ISBN").alias("isbn13"), "release_date")
        .agg(F.max("version").alias("version"), *[F.sum(c).alias(c) for c in OAPEN_COUNT_NAMES])
    )


def irus_oapen_country_month(oapen: DataFrame) -> DataFrame:
    """Per (ISBN, month, country name): counts merged across report rows, with
    the largest code seen for the name. Two names sharing a code stay apart."""
    elements = (
        oapen.where(F.col("ISBN").isNotNull())
        .select(F.col("ISBN").alias("isbn13"), "release_date", F.explode("country").alias("c"))
        .select("isbn13", "release_date", "c.*")
    )
    return elements.groupBy("isbn13", "release_date", "name").agg(
        F.max("code").alias("code"), *[F.sum(c).alias(c) for c in OAPEN_COUNT_NAMES]
    )


def irus_oapen_month_nested(oapen: DataFrame) -> DataFrame:
    """Month metrics with ``country`` and ``locations`` lists merged by name and
    by city, as stored in the nested book table."""
    totals = irus_oapen_month(oapen)
    countries = irus_oapen_country_month(oapen).groupBy("isbn13", "release_date").agg(
        F.sort_array(F.collect_list(F.struct("name", "code", *OAPEN_COUNT_NAMES))).alias("country")
    )
    locs = (
        oapen.where(F.col("ISBN").isNotNull())
        .select(F.col("ISBN").alias("isbn13"), "release_date", F.explode("locations").alias("l"))
        .select("isbn13", "release_date", "l.*")
    )
    locations = nested_breakdown(
        locs, ["isbn13", "release_date"], "city", "city",
        {c: F.sum(c) for c in OAPEN_COUNT_NAMES}, "locations",
        extra_element_fields={
            "latitude": F.max("latitude"), "longitude": F.max("longitude"),
            "country_name": F.max("country_name"), "country_code": F.max("country_code"),
        },
    )
    keys = ["isbn13", "release_date"]
    return totals.join(countries, keys, "left").join(locations, keys, "left")


# ---------------------------------------------------------------- IRUS Fulcrum


def irus_fulcrum_month(fulcrum: DataFrame) -> DataFrame:
    """Per (ISBN, month): four summed counts and a per-country list merged by
    country name with the largest code."""
    rows = fulcrum.where(F.col("ISBN").isNotNull()).withColumnRenamed("ISBN", "isbn13")
    totals = rows.groupBy("isbn13", "release_date").agg(
        *[F.sum(c).alias(c) for c in FULCRUM_COUNT_NAMES]
    )
    elements = rows.select("isbn13", "release_date", F.explode("country").alias("c")).select(
        "isbn13", "release_date", "c.*"
    )
    countries = nested_breakdown(
        elements, ["isbn13", "release_date"], "name", "name",
        {c: F.sum(c) for c in FULCRUM_COUNT_NAMES}, "country",
        extra_element_fields={"code": F.max("code")},
    )
    return totals.join(countries, ["isbn13", "release_date"], "left")


# --------------------------------------------------------------- UCL Discovery


def ucl_discovery_month(discovery: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Per (ISBN, month): the largest total downloads and per-country downloads
    with the country's name, if ``countries`` is given. Rows without any country record carry no
    breakdown and are left out, as the platform's own month view does."""
    elements = discovery.select(
        F.col("ISBN").alias("isbn13"), "release_date", "total_downloads",
        F.explode("country").alias("c"),
    ).select("isbn13", "release_date", "total_downloads", "c.value", "c.count")
    if countries is None:
        elements = elements.withColumn("name", F.lit(None).cast("string"))
    else:
        elements = elements.join(countries.select(F.col("alpha2").alias("value"), F.col("wikipedia_name").alias("name")), "value", "left")
    per_country = elements.groupBy("isbn13", "release_date", "value", "name").agg(
        F.sum("count").alias("count"), F.max("total_downloads").alias("total_downloads")
    )
    return per_country.groupBy("isbn13", "release_date").agg(
        F.max("total_downloads").alias("total_downloads"),
        F.array_sort(F.collect_list(F.struct(
            F.col("value").alias("country_code"), F.col("name").alias("country_name"), "count"
        ))).alias("countries"),
    )


# ------------------------------------------------------------ Google Analytics

GA_FORMATS = ("PDF", "HTML", "EPUB", "MOBI")
GA_PARTS = ("whole", "part")


def google_analytics_month(ga: DataFrame, views_column: str = "page_views") -> DataFrame:
    """Per (ISBN, month): downloads by format and whole/part, views, and
    per-country lists of downloads for each format and part.

    Only ``publication_type = 'book'`` rows count. Downloads are views of a whole
    or partial PDF, HTML, EPUB or MOBI; views are the rows whose whole/part is
    '(citation)'; other kinds of page count as neither. ``views_column`` chooses page or unique views.
    """
    base = ga.where((F.col("publication_type") == "book") & F.col("publication_id").isNotNull()).select(
        F.col("publication_id").alias("isbn13"), "release_date",
        F.col("publication_whole_or_part").alias("part"),
        F.col("publication_format").alias("format"),
        F.explode(F.col(f"{views_column}.country")).alias("c"),
    ).select("isbn13", "release_date", "part", "format",
             F.col("c.name").alias("country"), F.col("c.value").alias("value"))
    per_country = base.groupBy("isbn13", "release_date", "part", "format", "country").agg(
        F.sum("value").alias("value")
    )
    aggs = [
        F.sum(F.when(F.col("part") == "(citation)", F.col("value"))).alias("views_total"),
        F.sum(F.when(F.col("format").isin(*GA_FORMATS) & F.col("part").isin(*GA_PARTS), F.col("value"))).alias("downloads_total"),
    ]
    for fmt in GA_FORMATS:
        for part in GA_PARTS:
            match = (F.col("format") == fmt) & (F.col("part") == part)
            name = f"downloads_{fmt.lower()}_{'book' if part == 'whole' else 'chapter'}"
            aggs.append(F.sum(F.when(match, F.col("value"))).alias(name))
            aggs.append(
                F.sort_array(F.collect_list(
                    F.when(match, F.struct(F.col("country").alias("name"), "value"))
                )).alias(f"{name}_country")
            )
    aggs.append(
        F.sort_array(F.collect_list(F.when(
            F.col("part") == "(citation)", F.struct(F.col("country").alias("name"), "value")
        ))).alias("views_country")
    )
    return per_country.groupBy("isbn13", "release_date").agg(*aggs)


# ------------------------------------------------------------ simple partners


def simple_partner_month(df: DataFrame, isbn_col: str = "ISBN13", value_col: str = "value") -> DataFrame:
    """Per (ISBN, month): the summed value of a one-figure partner (archive
    loans, reader platforms, pilot feeds)."""
    return (
        df.where(F.col(isbn_col).isNotNull())
        .groupBy(F.col(isbn_col).alias("isbn13"), "release_date")
        .agg(F.sum(value_col).alias("value"))
    )


def breakdown_month(df: DataFrame, isbn_col: str, value_col: str, element_col: str) -> DataFrame:
    """Per (ISBN, month): a partner's summed figure in total and per element of
    its breakdown (NULL is an element too, and comes first)."""
    rows = df.where(F.col(isbn_col).isNotNull() & F.col("release_date").isNotNull())
    per_element = rows.groupBy(
        F.col(isbn_col).alias("isbn13"), "release_date", F.col(element_col).cast("string").alias("name")
    ).agg(F.sum(F.col(value_col).cast("bigint")).alias("value"))
    return per_element.groupBy("isbn13", "release_date").agg(
        F.sum("value").alias("total"), F.sort_array(F.collect_list(F.struct("name", "value"))).alias("breakdown")
    )


def worldreader_month(df: DataFrame) -> DataFrame:
    """Per (ISBN, month): summed reads and a per-country list of summed reads."""
    rows = df.where(F.col("ISBN13").isNotNull()).withColumnRenamed("ISBN13", "isbn13")
    per_country = rows.groupBy("isbn13", "release_date", "country_code").agg(
        F.max("country_name").alias("country_name"), F.sum("value").alias("value")
    )
    return per_country.groupBy("isbn13", "release_date").agg(
        F.sum("value").alias("value"),
        F.array_sort(F.collect_list(F.struct("country_code", "country_name", "value"))).alias("countries"),
    )


def other_partners_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Per partner, ISBN and month: the summed value of each one-figure
    partner in ``tables`` (partner name -> rows with ISBN13, value and
    release_date), in one frame with the partner's name."""
    frames = [
        simple_partner_month(df).select(F.lit(name).alias("partner"), "isbn13", "release_date", "value")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
