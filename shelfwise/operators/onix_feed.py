"""Flatten a publisher's ONIX feed into the catalogue's columns.

A feed record nests its identifiers and names most things by numeric code. The
code list, a table of (field, code, name), gives the names. It is brought down
to one row of maps, which every task gets; no record is shuffled or exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ProductIDType of each identifier column of the catalogue.
PRODUCT_ID_TYPES = {"ISBN13": "15", "GTIN_13": "03", "DOI": "06", "PID_Proprietary": "01"}
ORCID_TYPE = "21"


def code_names(codes: DataFrame) -> DataFrame:
    """One row with one column: for each field, its names by code."""
    named = codes.groupBy("field", "code").agg(F.min("name").alias("name"))
    fields = named.groupBy("field").agg(F.map_from_entries(F.collect_list(F.struct("code", "name"))).alias("names"))
    return fields.agg(F.map_from_entries(F.collect_list(F.struct("field", "names"))).alias("names"))


def _named(field: str, code: Column) -> Column:
    """The name of a code, NULL when unknown; fields that the list lacks keep their codes."""
    names = F.try_element_at(F.col("_names"), F.lit(field))
    return F.when(names.isNull(), code).otherwise(F.try_element_at(names, code))


def _each(items: Column, element) -> Column:
    """``element`` of every item, in order; an empty list for a missing one."""
    return F.transform(F.coalesce(items, F.array()), element)


def _first_id(identifiers: Column, type_field: str, code: str) -> Column:
    return F.get(F.filter(identifiers, lambda i: i[type_field] == code), 0)["IDValue"]


def _related_products(entry: Column) -> Column:
    """One element per distinct identifier value of a related product."""
    known = F.filter(
        F.coalesce(entry["ProductIdentifier"], F.array()),
        lambda i: i["ProductIDType"].isin(*PRODUCT_ID_TYPES.values()) & i["IDValue"].isNotNull(),
    )

    def given(value: Column, code: str) -> Column:
        return F.when(F.exists(known, lambda i: (i["ProductIDType"] == code) & (i["IDValue"] == value)), value)

    relation = F.array(_named("ProductRelationCode", entry["ProductRelationCode"]))
    return F.transform(
        F.array_distinct(F.transform(known, lambda i: i["IDValue"])),
        lambda value: F.struct(
            relation.alias("ProductRelationCodes"),
            *[given(value, code).alias(name) for name, code in PRODUCT_ID_TYPES.items()],
        ),
    )


def flatten_feed(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """One catalogue row per feed record, repeats included.

    Lists keep the feed's entries and their order; missing groups and lists become
    empty lists. A related product gives one element per identifier value.
    """
    detail, publishing, related = F.col("DescriptiveDetail"), F.col("PublishingDetail"), F.col("RelatedMaterial")
    ids = F.col("ProductIdentifier")
    strings = F.array().cast("array<string>")
    return feed.withColumn("_names", F.coalesce(code_names(codes).scalar(), F.create_map().cast("map<string,map<string,string>>"))).select(
        "RecordReference",
        _first_id(ids, "ProductIDType", PRODUCT_ID_TYPES["ISBN13"]).alias("ISBN13"),
        _first_id(ids, "ProductIDType", PRODUCT_ID_TYPES["GTIN_13"]).alias("GTIN_13"),
        _first_id(ids, "ProductIDType", PRODUCT_ID_TYPES["PID_Proprietary"]).alias("PID_Proprietary"),
        _first_id(ids, "ProductIDType", PRODUCT_ID_TYPES["DOI"]).alias("Doi"),
        detail["ProductForm"].alias("ProductForm"),
        detail["EditionNumber"].cast("bigint").alias("EditionNumber"),
        _each(detail["TitleDetail"], lambda t: F.struct(
            _each(t["TitleElement"], lambda e: F.struct(
                *[e[name].alias(name) for name in ("TitleText", "TitleWithoutPrefix", "Subtitle")])).alias("TitleElements"),
        )).alias("TitleDetails"),
        _each(publishing["PublishingDate"], lambda d: F.struct(
            _named("PublishingDateRole", d["PublishingDateRole"]).alias("PublishingDateRole"), d["Date"].alias("Date"),
        )).alias("PublishingDates"),
        _each(detail["Subject"], lambda s: F.struct(
            _named("SubjectSchemeIdentifier", s["SubjectSchemeIdentifier"]).alias("SubjectSchemeIdentifier"),
            s["SubjectCode"].alias("SubjectCode"),
            F.coalesce(s["SubjectHeadingText"], strings).alias("SubjectHeadingText"),
        )).alias("Subjects"),
        _each(detail["Contributor"], lambda c: F.struct(
            *[c[name].alias(name) for name in ("PersonName", "PersonNameInverted", "NamesBeforeKey", "KeyNames")],
            _first_id(c["NameIdentifier"], "NameIDType", ORCID_TYPE).alias("ORCID"),
        )).alias("Contributors"),
        _each(publishing["Publisher"], lambda p: F.struct(
            p["PublisherName"].alias("PublisherName"), _named("PublishingRole", p["PublishingRole"]).alias("PublishingRole"),
        )).alias("Publishers"),
        _each(related["RelatedWork"], lambda w: F.struct(
            _named("WorkRelationCode", w["WorkRelationCode"]).alias("WorkRelationCode"),
            _each(w["WorkIdentifier"], lambda i: F.struct(
                _named("WorkIDType", i["WorkIDType"]).alias("WorkIDType"), i["IDValue"].alias("IDValue"))).alias("WorkIdentifiers"),
        )).alias("RelatedWorks"),
        F.flatten(_each(related["RelatedProduct"], _related_products)).alias("RelatedProducts"),
    )
