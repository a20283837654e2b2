"""Catalogue (flattened ONIX) conditioning and conforming.

Contributor names and keywords are edited in place with higher-order functions
(no shuffle, no per-row Python). Related products are exploded and grouped by
identifier value, so that the work grows in line with their number. Raising
related editions to products of their own needs one anti-join against the
catalogue's ISBNs and one aggregation per raised ISBN. Conforming derives the
flat fields the book table needs (title, year, subjects, keywords).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.functions.text import custom_split, keyword_text, subject_codes, top_level

SCHEMES = {
    "bic": "BIC_subject_category",
    "bisac": "BISAC_Subject_Heading",
    "thema": "Thema_subject_category",
}
KEYWORDS_SCHEME = "Keywords"

# Related-product codes that are raised to products of their own, with the
# code the raised product uses to point back at its parent.
ELEVATE_BACK_LINKS = [
    ("Alternative format", "Alternative format"),
    ("Epublication based on (print product)", "Electronic version available as"),
]

def _arr(c: str) -> Column:
    return F.coalesce(F.col(c), F.array())


# ---------------------------------------------------------- related products


RELATED_ID_TYPES = ("ISBN13", "GTIN_13", "DOI", "PID_Proprietary")


def related_values(rows: DataFrame, *keys: str) -> DataFrame:
    """Per record (``keys``) and distinct identifier value of its RelatedProducts:
    ``value``, its first ``position`` (entry, then identifier), in ``types`` whether it has
    each id type, and ``codes``: the relation codes of each entry naming it, in order."""
    entries = rows.select(*keys, F.posexplode("RelatedProducts").alias("entry", "rp"))
    ids = F.array(*[F.struct(F.lit(k).alias("place"), F.lit(t).alias("id_type"), F.col(f"rp.{t}").alias("value")) for k, t in enumerate(RELATED_ID_TYPES)])
    named = entries.select(*keys, "entry", F.col("rp.ProductRelationCodes").alias("codes"), F.explode(ids).alias("id")).where("id.value IS NOT NULL")
    return named.groupBy(*keys, F.col("id.value").alias("value")).agg(
        F.min(F.struct("entry", "id.place")).alias("position"),
        F.struct(*[F.bool_or(F.col("id.id_type") == t).alias(t) for t in RELATED_ID_TYPES]).alias("types"),
        F.transform(F.array_sort(F.collect_set(F.struct("entry", "codes"))), lambda e: e["codes"]).alias("codes"),
    )


def _all_codes(codes: Column) -> Column:
    return F.array_distinct(F.flatten(F.filter(codes, lambda c: c.isNotNull())))


def normalise_related(onix: DataFrame) -> DataFrame:
    """One related-product entry per distinct identifier value of each record;
    id types sharing the value are kept together, with all relation codes of the
    entries that name it and the list position of the first."""
    rows = onix.select(F.monotonically_increasing_id().alias("row"), "RecordReference", "ISBN13", "RelatedProducts")
    keys = ["row", "RecordReference", "ISBN13"]
    id_types = F.filter(F.array(*[F.when(F.col(f"types.{t}"), F.lit(t)) for t in RELATED_ID_TYPES]), lambda t: t.isNotNull())
    entry = F.struct(
        F.col("position.entry").alias("position"), F.col("position.place").alias("place"), F.col("value").alias("IDValue"),
        id_types.alias("id_types"), _all_codes(F.col("codes")).alias("ProductRelationCodes"),
    )
    found = related_values(rows, *keys).groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("related"))
    none = rows.where(F.size(F.coalesce("RelatedProducts", F.array())) == 0).select(*keys, F.array().cast(found.schema["related"].dataType).alias("related"))
    names = ("IDValue", "id_types", "ProductRelationCodes", "position")
    related = F.transform("related", lambda e: F.struct(*[e[n].alias(n) for n in names]))
    return found.unionByName(none).select("RecordReference", "ISBN13", related.alias("related"))


def normalise_related_in_place(onix: DataFrame, last_codes: bool = True) -> DataFrame:
    """The catalogue with one related product per distinct identifier value, in
    the order in which values first occur, and without a record's own ISBN13.

    A value that several entries name keeps all id types it has among them and the
    codes of the last entry or, with ``last_codes`` off, those of all. Repeated records stay."""
    rows = materialize(onix.withColumn("_row", F.monotonically_increasing_id()), "catalogue")
    own = F.transform("RelatedProducts", lambda rp: rp.withField("ISBN13", F.when(F.col("ISBN13").isNull() | (rp["ISBN13"] != F.col("ISBN13")), rp["ISBN13"])))
    values = related_values(rows.withColumn("RelatedProducts", own), "_row")
    kind = onix.schema["RelatedProducts"].dataType
    fields = {"ProductRelationCodes": F.element_at("codes", -1) if last_codes else _all_codes(F.col("codes"))}
    fields |= {t: F.when(F.col(f"types.{t}"), F.col("value")) for t in RELATED_ID_TYPES}
    entry = F.struct(*[fields.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in kind.elementType.fields])
    lists = values.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("position", entry.alias("entry")))).alias("_related"))
    related = F.coalesce(F.transform("_related", lambda e: e["entry"]), F.array().cast(kind))
    return rows.join(lists, "_row", "left").withColumn("RelatedProducts", F.when(F.col("RelatedProducts").isNotNull(), related)).select(*onix.columns)


def _deduped_related_entries(own_isbn: Column, related: Column) -> Column:
    entries = F.filter(
        F.transform(
            F.coalesce(related, F.array()),
            lambda rp, i: F.struct(i.alias("pos"), rp["ISBN13"].alias("isbn"),
                                   rp["ProductRelationCodes"].alias("codes"), rp.alias("rp")),
        ),
        lambda e: e["isbn"].isNotNull() & (own_isbn.isNull() | (e["isbn"] != own_isbn)),
    )
    return F.filter(
        entries,
        lambda e: ~F.exists(entries, lambda f: (f["isbn"] == e["isbn"]) & (f["pos"] > e["pos"])),
    )


def dedupe_related(onix: DataFrame) -> DataFrame:
    """Per record, related products by ISBN13 without self-references or
    repeats; for a repeated ISBN13 the codes of its last entry win."""
    kept = _deduped_related_entries(F.col("ISBN13"), F.col("RelatedProducts"))
    return onix.select("RecordReference", "ISBN13", F.explode(kept).alias("e")).select(
        "RecordReference", "ISBN13", F.col("e.isbn").alias("related_isbn13"),
        F.col("e.codes").alias("relation_codes"),
    )


def _back_link(codes: Column) -> Column:
    out = F.lit(None).cast("string")
    for code, back in reversed(ELEVATE_BACK_LINKS):
        out = F.when(F.array_contains(codes, code), F.lit(back)).otherwise(out)
    return out


def elevate_related(onix: DataFrame) -> DataFrame:
    """Related editions known only by ISBN, raised to products of their own.

    One row per raised ISBN13 not already in the catalogue; when several
    parents name it, the smallest parent RecordReference wins, then the
    earliest list position.
    """
    cand = onix.select(
        F.col("RecordReference").alias("parent_ref"), F.col("ISBN13").alias("parent_isbn13"),
        F.posexplode("RelatedProducts").alias("pos", "rp"),
    ).select(
        "parent_ref", "parent_isbn13", "pos", F.col("rp.ISBN13").alias("ISBN13"),
        _back_link(F.coalesce(F.col("rp.ProductRelationCodes"), F.array())).alias("back_link"),
    ).where(F.col("ISBN13").isNotNull() & F.col("back_link").isNotNull())
    known = onix.select("ISBN13").where(F.col("ISBN13").isNotNull())
    cand = cand.join(known, "ISBN13", "left_anti")
    win = cand.groupBy("ISBN13").agg(
        F.min(F.struct("parent_ref", "pos", "parent_isbn13", "back_link")).alias("w")
    )
    return win.select(
        F.concat(F.col("w.parent_ref"), F.lit("_"), F.col("ISBN13")).alias("RecordReference"),
        "ISBN13", F.col("w.parent_isbn13").alias("parent_isbn13"), F.col("w.back_link").alias("back_link"),
    )


def raised_products(onix: DataFrame, raised: DataFrame) -> DataFrame:
    """Raised products (see :func:`elevate_related`) as catalogue records: a copy of the
    parent with the raised ISBN13 as only identifier, and one related product pointing back at the parent."""
    raised = raised.select(
        F.col("RecordReference").alias("_reference"), F.col("ISBN13").alias("_isbn"), F.col("parent_isbn13").alias("_parent"), F.col("back_link").alias("_link"),
        F.expr("substring(RecordReference, 1, length(RecordReference) - length(ISBN13) - 1)").alias("_parent_reference"),
    )
    same = (F.col("RecordReference") == F.col("_parent_reference")) & F.col("ISBN13").eqNullSafe(F.col("_parent"))
    copies = onix.join(raised, same).dropDuplicates(["_isbn"])
    link = F.struct(*[
        {"ProductRelationCodes": F.array("_link"), "ISBN13": F.col("_parent")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in onix.schema["RelatedProducts"].dataType.elementType.fields
    ])
    own = {"RecordReference": F.col("_reference"), "ISBN13": F.col("_isbn"), "RelatedProducts": F.array(link)}
    own |= {c: F.lit(None).cast("string") for c in ("GTIN_13", "PID_Proprietary", "Doi")}
    return copies.select(*[own.get(c, F.col(c)).alias(c) for c in onix.columns])


# -------------------------------------------------------------- contributors


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _filled_names(c: Column) -> tuple[Column, Column]:
    before, key = c["NamesBeforeKey"], c["KeyNames"]
    both = _nonempty(before) & _nonempty(key)
    name = F.when(_nonempty(c["PersonName"]), c["PersonName"]).when(
        both, F.concat(before, F.lit(" "), key)
    )
    inverted = F.when(_nonempty(c["PersonNameInverted"]), c["PersonNameInverted"]).when(
        both, F.concat(key, F.lit(", "), before)
    )
    return name, inverted


def fill_person_names(onix: DataFrame) -> DataFrame:
    """One row per record and contributor (position from 0) with display names
    filled from the name parts where missing."""
    exploded = onix.select("RecordReference", F.posexplode("Contributors").alias("position", "c"))
    name, inverted = _filled_names(F.col("c"))
    return exploded.select(
        "RecordReference", F.col("position").cast("int").alias("position"),
        name.alias("PersonName"), inverted.alias("PersonNameInverted"),
    )


def fill_person_names_in_place(onix: DataFrame) -> DataFrame:
    """The catalogue with each Contributors entry's names filled."""
    def fill(c):
        name, inverted = _filled_names(c)
        return c.withField("PersonName", name).withField("PersonNameInverted", inverted)

    return onix.withColumn("Contributors", F.transform(F.col("Contributors"), fill))


# ------------------------------------------------------------------- keywords


def collapse_keywords(onix: DataFrame) -> DataFrame:
    """One row per record having keyword subjects: all keyword headings joined
    with ';' (',' and ':' read as ';'), untrimmed."""
    return onix.select("RecordReference", "ISBN13", keyword_text("Subjects").alias("keywords")).where(
        F.col("keywords").isNotNull()
    )


def collapse_keywords_in_place(onix: DataFrame, sep: str = ";") -> DataFrame:
    """The catalogue with all Keywords subjects merged into the first
    Keywords slot as one heading, their texts joined with ``sep``."""
    def is_keywords(s):
        return F.coalesce(s["SubjectSchemeIdentifier"] == KEYWORDS_SCHEME, F.lit(False))

    first = F.array_position(F.transform("Subjects", is_keywords), True) - 1
    kept = F.filter("Subjects", lambda s, i: ~is_keywords(s) | (i == first))
    text = F.array(keyword_text("Subjects", sep))
    return onix.withColumn("Subjects", F.transform(kept, lambda s: F.when(is_keywords(s), s.withField("SubjectHeadingText", text)).otherwise(s)))


# ------------------------------------------------------------------ validity


def product_valid(onix: DataFrame) -> Column:
    """A record is valid when it has a record reference and at least one
    product identifier."""
    return F.col("RecordReference").isNotNull() & F.coalesce(
        F.col("ISBN13"), F.col("GTIN_13"), F.col("Doi"), F.col("PID_Proprietary")
    ).isNotNull()


def split_invalid(onix: DataFrame, valid: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid products and rejects. Every product sharing a RecordReference with
    an invalid product is rejected too (a record reference names one product)."""
    ok = F.coalesce(valid if valid is not None else product_valid(onix), F.lit(False))
    bad_refs = onix.where(~ok).select("RecordReference").where(F.col("RecordReference").isNotNull()).distinct()
    good = onix.where(ok).join(bad_refs, "RecordReference", "left_anti")
    rejects = onix.where(~ok).unionByName(onix.where(ok).join(bad_refs, "RecordReference", "left_semi"))
    return good, rejects


# ------------------------------------------------------------------ pipeline


@dataclass(frozen=True)
class ConditionOptions:
    """Which conditioning steps run; the order is fixed."""

    validate: bool = True
    normalise_related: bool = True
    dedupe_related: bool = True
    elevate_related: bool = True
    fill_names: bool = True
    collapse_keywords: bool = True
    keyword_separator: str = ";"


def condition_onix(onix: DataFrame, options: ConditionOptions = ConditionOptions()) -> tuple[DataFrame, DataFrame]:
    """Run the enabled steps in their fixed order: validate, normalise and de-duplicate
    related products, raise related editions, fill names, collapse keywords.
    Returns (conditioned catalogue, rejects). Normalised lists hold each value once, with the codes of its last
    entry if de-duplicating is on too, else with all."""
    rejects = onix.limit(0)
    df = onix
    if options.validate:
        df, rejects = split_invalid(df)
    if options.normalise_related or options.dedupe_related:
        df = materialize(normalise_related_in_place(df, last_codes=options.dedupe_related), "related")
    if options.elevate_related:
        df = df.unionByName(raised_products(df, elevate_related(df.where("ISBN13 IS NOT NULL"))))
    if options.fill_names:
        df = fill_person_names_in_place(df)
    if options.collapse_keywords:
        df = collapse_keywords_in_place(df, options.keyword_separator)
    return df, rejects


# ---------------------------------------------------------------- conforming


def first_title_element(onix_title_details: Column) -> Column:
    return F.get(F.get(onix_title_details, 0)["TitleElements"], 0)


def publication_date_entry(dates: Column) -> Column:
    return F.get(F.filter(F.coalesce(dates, F.array()),
                          lambda d: d["PublishingDateRole"] == "Publication date"), 0)


def conform_titles(onix: DataFrame) -> DataFrame:
    """Per record with an ISBN13: title (TitleText else TitleWithoutPrefix),
    subtitle, publication year text and strict yyyyMMdd publication date."""
    te = first_title_element(F.col("TitleDetails"))
    date_text = publication_date_entry(F.col("PublishingDates"))["Date"]
    return onix.where(F.col("ISBN13").isNotNull()).select(
        "ISBN13",
        F.coalesce(te["TitleText"], te["TitleWithoutPrefix"]).alias("title"),
        te["Subtitle"].alias("subtitle"),
        F.substring(date_text, 1, 4).alias("published_year"),
        F.when(F.length(date_text) == 8, F.try_to_date(date_text, "yyyyMMdd")).alias("published_date"),
    )


def conform_subjects(onix: DataFrame) -> DataFrame:
    """Per record with an ISBN13: subject codes per scheme and cleaned keywords."""
    return onix.where(F.col("ISBN13").isNotNull()).select(
        "ISBN13",
        *[subject_codes("Subjects", scheme).alias(name) for name, scheme in SCHEMES.items()],
        custom_split(keyword_text(_arr("Subjects")), ";").alias("keywords"),
    )


def top_level_subjects(onix: DataFrame) -> DataFrame:
    """Per record with an ISBN13: distinct top-level BIC (1 character), BISAC
    (3 characters) and Thema (1 character) codes in first-seen order."""
    return onix.where(F.col("ISBN13").isNotNull()).select(
        "ISBN13",
        top_level(subject_codes("Subjects", SCHEMES["bic"]), 1).alias("bic_top"),
        top_level(subject_codes("Subjects", SCHEMES["bisac"]), 3).alias("bisac_top"),
        top_level(subject_codes("Subjects", SCHEMES["thema"]), 1).alias("thema_top"),
    )


def subject_names(onix: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Distinct (ISBN13, scheme, code) with the code's name; codes absent from
    the scheme's code list give no row. Code lists are small fixed tables and
    are broadcast."""
    parts = []
    for name, scheme in SCHEMES.items():
        codes = onix.where(F.col("ISBN13").isNotNull()).select(
            "ISBN13", F.explode(subject_codes("Subjects", scheme)).alias("code")
        ).distinct()
        named = codes.join(lookups[name].select("code", "name"), "code")
        parts.append(named.select("ISBN13", F.lit(name).alias("scheme"), "code", "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_books(onix: DataFrame) -> DataFrame:
    """One record per ISBN13 (largest RecordReference wins), with the first
    title element's text and the product form."""
    te = first_title_element(F.col("TitleDetails"))
    rows = onix.where(F.col("ISBN13").isNotNull()).select(
        "ISBN13", "RecordReference",
        F.coalesce(te["TitleText"], te["TitleWithoutPrefix"]).alias("title"),
        F.col("ProductForm").alias("product_form"),
    )
    win = rows.groupBy("ISBN13").agg(F.max(F.struct("RecordReference", "title", "product_form")).alias("w"))
    return win.select("ISBN13", "w.RecordReference", "w.title", "w.product_form")
