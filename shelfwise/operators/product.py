"""Book-level tables: the catalogue's books with their ids, the per-book month
metrics of every partner, the book list and the nested book table.

Month metrics of all partners are built with one shuffle: every partner's raw
rows are projected to (ISBN, month, its headline values), unioned, and summed
per (ISBN, month) with map-side partial aggregation. A partner absent for a
key leaves its columns NULL. The 12-way chain of left joins a warehouse plan
would use becomes that single aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfwise.operators import onix as onix_ops
from shelfwise.operators.partners import PartnerSpec, metric_columns


def book_ids(works: DataFrame, families: DataFrame) -> DataFrame:
    """ISBN13 -> work_id, work_family_id for every catalogue node."""
    return works.select(F.col("isbn13").alias("ISBN13"), "work_id").join(
        families.select(F.col("isbn13").alias("ISBN13"), "work_family_id"), "ISBN13", "left"
    )


def book_records(onix: DataFrame) -> DataFrame:
    """One conformed record per catalogue ISBN13 (the largest RecordReference
    wins; ties resolved by the largest record for determinism): display title,
    year, publisher, contributors with names filled, subject codes."""
    te = onix_ops.first_title_element(F.col("TitleDetails"))
    title = F.coalesce(te["TitleText"], te["TitleWithoutPrefix"])
    display = F.coalesce(F.concat(title, F.lit(": "), te["Subtitle"]), title)
    date_text = onix_ops.publication_date_entry(F.col("PublishingDates"))["Date"]
    publisher = F.get(
        F.filter(F.coalesce(F.col("Publishers"), F.array()), lambda p: p["PublishingRole"] == "Publisher"), 0
    )["PublisherName"]
    filled = onix_ops.fill_person_names_in_place(onix)
    rows = filled.where(F.col("ISBN13").isNotNull()).select(
        "ISBN13",
        F.struct(
            F.col("RecordReference"),
            display.alias("title"),
            F.substring(date_text, 1, 4).try_cast("bigint").alias("published_year"),
            publisher.alias("publisher"),
            F.col("ProductForm").alias("product_form"),
            F.col("Doi").alias("doi"),
            F.coalesce(F.col("Contributors"), F.array()).alias("contributors"),
            F.coalesce(F.col("Subjects"), F.array()).alias("subjects"),
        ).alias("r"),
    )
    return rows.groupBy("ISBN13").agg(F.max("r").alias("r")).select("ISBN13", "r.*")


def partner_value_rows(specs: list[PartnerSpec], tables: Mapping[str, DataFrame], *kept: str) -> DataFrame:
    """Union of every partner's (isbn13, release_date, ``kept`` columns, headline
    values) rows, each partner's headline columns NULL on the others' rows."""
    cols = metric_columns(specs)
    parts = []
    for spec in specs:
        vr = spec.value_rows(tables[spec.name], *kept)
        present = set(vr.columns)
        parts.append(vr.select(
            "isbn13", "release_date", *kept,
            *[(F.col(c) if c in present else F.lit(None)).cast("bigint").alias(c) for c in cols],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partner_month_values(specs: list[PartnerSpec], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (isbn13, release_date) with any partner row: each headline summed."""
    cols = metric_columns(specs)
    return partner_value_rows(specs, tables).groupBy("isbn13", "release_date").agg(
        *[F.sum(c).alias(c) for c in cols]
    )


def book_metrics(
    specs: list[PartnerSpec], tables: Mapping[str, DataFrame], ids: DataFrame
) -> DataFrame:
    """Per catalogue book and month with any partner data: work ids and each
    partner's headline metric (NULL where the partner has no row).

    ``ids`` is :func:`book_ids` (one row per catalogue ISBN13). Partner ISBNs
    outside the catalogue drop at the inner join. The join side is chosen at
    run time by adaptive execution from the measured size of each side.
    """
    cols = metric_columns([s for s in specs if s.in_book_metrics])
    values = partner_month_values(specs, tables).withColumnRenamed("isbn13", "ISBN13")
    return values.join(ids, "ISBN13").select(
        "ISBN13", "release_date", "work_id", "work_family_id", *cols
    )


def matched_book_metrics(specs: list[PartnerSpec], matched: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`book_metrics` from rows of catalogue books that carry their
    ``work_id`` and ``work_family_id``, so that the sums need no join."""
    ids = ("work_id", "work_family_id")
    cols = metric_columns([s for s in specs if s.in_book_metrics])
    return partner_value_rows(specs, matched, *ids).groupBy(
        F.col("isbn13").alias("ISBN13"), "release_date", *ids
    ).agg(*[F.sum(c).alias(c) for c in cols])


def usage_keys(specs: list[PartnerSpec], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (isbn13, release_date) having any partner month metric."""
    parts = [s.rows(tables[s.name]).select("isbn13", "release_date") for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def book_list(records: DataFrame, ids: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per catalogue book with ids, display title, year, publisher and
    whether any partner reports usage for its exact ISBN."""
    used = keys.select(F.col("isbn13").alias("ISBN13")).distinct().withColumn("_used", F.lit(True))
    return (
        records.join(ids, "ISBN13", "left").join(used, "ISBN13", "left")
        .select("ISBN13", "work_id", "work_family_id", "title", "published_year", "publisher",
                F.coalesce(F.col("_used"), F.lit(False)).alias("usage_flag"))
    )


def unique_releases(keys: DataFrame) -> DataFrame:
    """Distinct release months over all partner month metrics."""
    return keys.select("release_date").distinct()


def work_usage_totals(metrics_df: DataFrame) -> DataFrame:
    """Per family and month: ISBNs contributing and usage summed across
    partners and editions (NULL where no book has the partner)."""
    def total(b: str, c: str) -> Column:
        sb, sc = F.sum(b), F.sum(c)
        return F.when(sb.isNull() & sc.isNull(), F.lit(None)).otherwise(
            F.coalesce(sb, F.lit(0)) + F.coalesce(sc, F.lit(0))
        )

    return metrics_df.groupBy("work_family_id", "release_date").agg(
        F.count_distinct("ISBN13").alias("n_isbns"),
        F.sum("gb_qty").alias("gb_qty"),
        F.sum("jstor_requests").alias("jstor_requests"),
        F.sum("oapen_requests").alias("oapen_requests"),
        total("muse_book_usage", "muse_chapter_usage").cast("bigint").alias("muse_usage"),
    )


def nested_months(specs: list[PartnerSpec], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per ISBN: the newest-first list of months, each holding every partner's
    month-metrics struct (NULL where the partner has no row)."""
    parts = []
    names = [s.name for s in specs]
    for spec in specs:
        mm = spec.month_metrics(spec.prepare(tables[spec.name]) if spec.prepare is not None else tables[spec.name])
        payload = F.struct(*[F.col(c) for c in mm.columns if c not in ("isbn13", "release_date")])
        parts.append(mm.select(
            "isbn13", "release_date",
            *[(payload if n == spec.name else F.lit(None)).alias(n) for n in names],
        ))
    # Partner payload types differ, so NULL placeholders are cast per column.
    typed = []
    types = {n: parts[i].schema[n].dataType for i, n in enumerate(names)}
    for p in parts:
        typed.append(p.select("isbn13", "release_date", *[F.col(n).cast(types[n]).alias(n) for n in names]))
    wide = typed[0]
    for p in typed[1:]:
        wide = wide.unionByName(p)
    # A book's months meet in one task anyway, so they travel there once, before they are merged.
    per_month = wide.repartition("isbn13").groupBy("isbn13", "release_date").agg(
        *[F.first(n, ignorenulls=True).alias(n) for n in names]
    )
    month = F.struct(F.col("release_date").alias("month"), *[F.col(n) for n in names])
    return per_month.groupBy("isbn13").agg(
        F.sort_array(F.collect_list(month), asc=False).alias("months")
    )


def book_product(
    records: DataFrame, ids: DataFrame, subjects: DataFrame, doi_links: DataFrame, months: DataFrame,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Nested per-book table: catalogue fields, work and family ids, subject
    codes and names, DOIs and newest-first monthly partner metrics. With ``metadata`` (see
    :mod:`shelfwise.operators.book_metadata`), also the DOI objects, the chapters and a struct per partner that
    describes the book. Lists are never NULL (empty when absent)."""
    empty_months = F.array().cast(months.schema["months"].dataType)
    subj = subjects.groupBy("ISBN13").agg(
        F.array_sort(F.collect_list(F.struct("scheme", "code", "name"))).alias("subject_names")
    )
    described = [c for c in metadata.columns if c not in ("ISBN13", "crossref_objects", "chapters")] if metadata is not None else []
    extra = ["crossref_objects", "chapters", F.struct(*described).alias("metadata")] if described else []
    books = records.join(ids, "ISBN13", "left")
    return (
        (books.join(metadata, "ISBN13", "left") if described else books)
        .join(subj, "ISBN13", "left")
        .join(doi_links.withColumnRenamed("isbn13", "ISBN13"), "ISBN13", "left")
        .join(months.withColumnRenamed("isbn13", "ISBN13"), "ISBN13", "left")
        .select(
            "ISBN13", "work_id", "work_family_id", "RecordReference", "title", "published_year",
            "publisher", "product_form", "doi", "contributors",
            F.coalesce("subject_names", F.array().cast(subj.schema["subject_names"].dataType)).alias("subjects"),
            F.coalesce("book_dois", F.array().cast("array<string>")).alias("book_dois"),
            F.coalesce("chapter_dois", F.array().cast("array<string>")).alias("chapter_dois"),
            *extra,
            F.coalesce("months", empty_months).alias("months"),
        )
    )


def extend_schema(base: StructType, field: StructField, parent: str | None = None) -> StructType:
    """``base`` with ``field`` added at the top level (``parent`` None) or
    inside the struct, or list of structs, at dotted path ``parent`` (for
    example ``"months"`` for a partner's month metrics). A field of the same
    name is replaced. Raises ``KeyError`` when the parent is missing and
    ``TypeError`` when it holds no struct. Used to state the book table's
    schema for a chosen set of partners before any data is read."""
    if parent is None:
        kept = [f for f in base.fields if f.name != field.name]
        return StructType(kept + [field])
    head, _, rest = parent.partition(".")
    names = [f.name for f in base.fields]
    if head not in names:
        raise KeyError(f"No field {head!r} to extend in {names}")
    out = []
    for f in base.fields:
        if f.name != head:
            out.append(f)
            continue
        dtype = f.dataType
        inner = dtype.elementType if isinstance(dtype, ArrayType) else dtype
        if not isinstance(inner, StructType):
            raise TypeError(f"Field {head!r} holds {inner.simpleString()}, not a struct")
        grown = extend_schema(inner, field, rest or None)
        new_type = ArrayType(grown, dtype.containsNull) if isinstance(dtype, ArrayType) else grown
        out.append(StructField(f.name, new_type, f.nullable, f.metadata))
    return StructType(out)
