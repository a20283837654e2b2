"""Group catalogue ISBNs into works and works into families.

A *work* is a set of ISBNs that are manifestations of the same text (print,
PDF, EPUB...); a *family* joins works that are editions of each other. Both
are connected components over relation edges taken from the catalogue
records, labelled by the largest member so labels are deterministic and
independent of record order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.operators.components import connected_components

# ONIX product relation codes (as text) that put two products in the same work.
SAME_WORK_CODES = [
    "Alternative format",
    "Is remaindered as",
    "Is remainder of",
    "Epublication based on (print product)",
    "POD replacement for",
    "Replaced by POD",
    "Electronic version available as",
    "Is signed version of",
    "Has signed version",
]

# ONIX product relation codes (as text) that put two works in the same family.
SAME_FAMILY_CODES = [
    "Replaces",
    "Replaced by",
    "Is special edition of",
    "Has special edition",
    "Is prebound edition of",
    "Is original of prebound edition",
    "Is facsimile of",
    "Is original of facsimile",
    "Is later edition of first edition",
]

# Work relation code linking a product to the work it manifests.
MANIFESTATION_OF = "Manifestation of"

# Preference of work identifier types, best first; other types rank last.
WORK_ID_TYPE_RANK = {"ISBN-13": 0, "GTIN_13": 1, "GTIN-13": 1, "DOI": 2, "Proprietary": 3}


def catalogue_nodes(onix: DataFrame) -> DataFrame:
    """Distinct non-NULL ISBN13 values: the nodes of the work graph."""
    return onix.select(F.col("ISBN13").alias("node")).where(F.col("node").isNotNull()).distinct()


def product_id_lookup(onix: DataFrame) -> DataFrame:
    """Map GTIN-13 and proprietary ids to the smallest ISBN13 carrying them."""
    with_isbn = onix.where(F.col("ISBN13").isNotNull())
    gtin = with_isbn.select(
        F.lit("GTIN_13").alias("id_type"), F.col("GTIN_13").alias("id_value"), "ISBN13"
    )
    pid = with_isbn.select(
        F.lit("PID_Proprietary").alias("id_type"), F.col("PID_Proprietary").alias("id_value"), "ISBN13"
    )
    return (
        gtin.unionByName(pid).where(F.col("id_value").isNotNull())
        .groupBy("id_type", "id_value").agg(F.min("ISBN13").alias("isbn13"))
    )


def preferred_product_id(onix: DataFrame) -> DataFrame:
    """Each record's preferred identifier: ISBN13, GTIN_13, DOI, then
    PID_Proprietary; records with none carry an error text."""
    order = [("ISBN13", "ISBN13"), ("GTIN_13", "GTIN_13"), ("Doi", "DOI"), ("PID_Proprietary", "PID_Proprietary")]
    pid = F.coalesce(*[F.col(c) for c, _ in order])
    kind = F.lit(None).cast("string")
    for c, name in reversed(order):
        kind = F.when(F.col(c).isNotNull(), F.lit(name)).otherwise(kind)
    return onix.select(
        "RecordReference", pid.alias("product_id"), kind.alias("id_type"),
        F.when(pid.isNull(), F.lit("no product identifier")).alias("error"),
    )


def dedupe_products(onix: DataFrame) -> DataFrame:
    """One row per ISBN13 with the number of records carrying it; surplus
    records are reported in ``error``. The kept RecordReference is the largest
    (a stated order, so reruns agree)."""
    return (
        onix.where(F.col("ISBN13").isNotNull())
        .groupBy("ISBN13")
        .agg(F.max("RecordReference").alias("RecordReference"), F.count(F.lit(1)).alias("n_records"))
        .select(
            "ISBN13", "RecordReference", "n_records",
            F.when(
                F.col("n_records") > 1,
                F.concat(F.lit("ISBN13 "), F.col("ISBN13"), F.lit(" appears "),
                         F.col("n_records").cast("string"), F.lit(" times")),
            ).alias("error"),
        )
    )


def _best_work_identifier(entry: Column) -> Column:
    """The first identifier of the best-ranked type in a RelatedWorks entry."""
    ids = F.coalesce(entry["WorkIdentifiers"], F.array())
    rank_map = F.create_map(*[x for k, v in WORK_ID_TYPE_RANK.items() for x in (F.lit(k), F.lit(v))])
    ranked = F.transform(
        ids,
        lambda w, i: F.struct(
            F.coalesce(F.element_at(rank_map, w["WorkIDType"]), F.lit(len(WORK_ID_TYPE_RANK))).alias("rank"),
            i.alias("pos"), w["WorkIDType"].alias("id_type"), w["IDValue"].alias("id_value"),
        ),
    )
    return F.array_min(ranked)


def _lookup_type_for_work(id_type: Column) -> Column:
    return (
        F.when(id_type.isin("GTIN_13", "GTIN-13"), F.lit("GTIN_13"))
        .when(id_type == "Proprietary", F.lit("PID_Proprietary"))
    )


def _work_entries(related_works: Column) -> Column:
    """Relation entries of a record's 'Manifestation of' work relations: the
    best identifier of each, resolved through the lookup when its type needs
    it, else used as it is."""
    manif = F.filter(F.coalesce(related_works, F.array()), lambda rw: rw["WorkRelationCode"] == MANIFESTATION_OF)
    best = F.filter(F.transform(manif, _best_work_identifier), lambda b: b.isNotNull())
    return F.transform(best, lambda b: F.struct(
        F.lit("work").alias("relation"), b["id_value"].alias("target"),
        _lookup_type_for_work(b["id_type"]).alias("lookup_type"), b["id_value"].alias("direct"),
    ))


def _product_entries(related_products: Column, codes: list[str], relation: str) -> Column:
    """Relation entries of a record's related products carrying one of
    ``codes``. The target is the first of ISBN13, GTIN_13, DOI and
    PID_Proprietary; a GTIN or proprietary target is resolved through the
    lookup, an ISBN13 is used as it is and a DOI resolves to nothing."""
    wanted = F.array(*[F.lit(c) for c in codes])
    picked = F.filter(
        F.coalesce(related_products, F.array()), lambda rp: F.arrays_overlap(rp["ProductRelationCodes"], wanted)
    )

    def entry(rp: Column) -> Column:
        no_isbn = rp["ISBN13"].isNull()
        lookup_type = (
            F.when(no_isbn & rp["GTIN_13"].isNotNull(), F.lit("GTIN_13"))
            .when(no_isbn & rp["GTIN_13"].isNull() & rp["DOI"].isNull() & rp["PID_Proprietary"].isNotNull(),
                  F.lit("PID_Proprietary"))
        )
        return F.struct(
            F.lit(relation).alias("relation"),
            F.coalesce(rp["ISBN13"], rp["GTIN_13"], rp["DOI"], rp["PID_Proprietary"]).alias("target"),
            lookup_type.alias("lookup_type"),
            rp["ISBN13"].alias("direct"),
        )

    return F.filter(F.transform(picked, entry), lambda e: e["target"].isNotNull())


def relation_targets(onix: DataFrame) -> DataFrame:
    """Every relation entry of every record with an ISBN13, read in one pass
    over the catalogue: (ISBN13, relation, target, lookup_type, direct).

    ``relation`` is 'work' for a 'Manifestation of' work relation,
    'work_product' for a related product with a same-work code and
    'family_product' for one with an edition code (an entry with codes of
    both kinds appears under both). Repeated entries stay repeated."""
    entries = F.concat(
        _work_entries(F.col("RelatedWorks")),
        _product_entries(F.col("RelatedProducts"), SAME_WORK_CODES, "work_product"),
        _product_entries(F.col("RelatedProducts"), SAME_FAMILY_CODES, "family_product"),
    )
    return onix.where(F.col("ISBN13").isNotNull()).select("ISBN13", F.explode(entries).alias("e")).select(
        "ISBN13", "e.*"
    )


def _resolve(targets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``resolved``: the lookup result for targets needing one, else
    ``direct``. Only rows needing a lookup take part in the join, so the many
    rows without one never pile up under a NULL join key in one task."""
    cols = list(targets.columns)
    looked = targets.where(F.col("lookup_type").isNotNull()).join(
        lookup.select(F.col("id_type").alias("lookup_type"), F.col("id_value").alias("target"),
                      F.col("isbn13").alias("resolved")),
        ["lookup_type", "target"], "left",
    ).select(*cols, "resolved")
    plain = targets.where(F.col("lookup_type").isNull()).select(*cols, F.col("direct").alias("resolved"))
    return looked.unionByName(plain)


def resolved_relations(onix: DataFrame, lookup: DataFrame) -> DataFrame:
    """:func:`relation_targets` with each target resolved to an ISBN13 (or
    NULL when it names none)."""
    return _resolve(relation_targets(onix), lookup)


@dataclass(frozen=True)
class Grouping:
    """Results of one grouping run."""

    works: DataFrame      # isbn13, work_id
    families: DataFrame   # isbn13, work_family_id
    errors: DataFrame     # ISBN13, kind, target
    ids: DataFrame        # ISBN13, work_id, work_family_id (one row per ISBN)


def work_edges(relations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Same-work edges (src, dst) between catalogue nodes."""
    edges = relations.where(F.col("relation").isin("work", "work_product")).select(
        F.col("ISBN13").alias("src"), F.col("resolved").alias("dst")
    )
    return edges.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")


def family_edges(relations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edition edges (src, dst) between catalogue nodes."""
    edges = relations.where(F.col("relation") == "family_product").select(
        F.col("ISBN13").alias("src"), F.col("resolved").alias("dst")
    )
    return edges.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")


_WORK, _FAMILY = "w|", "f|"


def group_ids(onix: DataFrame) -> DataFrame:
    """ISBN13 -> work_id and work_family_id from one connected-components run.

    Works are components of the same-work edges; a family joins the works
    linked by edition edges, so families are the components of same-work plus
    edition edges over the same ISBNs, and the largest work id of a family is
    its largest ISBN. Both layers are labelled in one run over their disjoint
    union (node texts prefixed by layer, so labels never cross layers and
    text order within a layer is unchanged).
    """
    nodes = catalogue_nodes(onix)
    # Written once: both layers read it, and their plans stay small.
    relations = materialize(resolved_relations(onix, product_id_lookup(onix)), "relations")
    same_work = work_edges(relations, nodes)
    edition = family_edges(relations, nodes)

    def tag(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.concat(F.lit(prefix), F.col(c)).alias(c) for c in df.columns])

    all_nodes = tag(nodes, _WORK).unionByName(tag(nodes, _FAMILY))
    all_edges = tag(same_work, _WORK).unionByName(tag(same_work.unionByName(edition), _FAMILY))
    comp = connected_components(all_nodes, all_edges)
    layer = F.substring(F.col("node"), 1, 2)
    isbn = F.expr("substring(node, 3)")
    label = F.expr("substring(label, 3)")
    return comp.groupBy(isbn.alias("isbn13")).agg(
        F.max(F.when(layer == _WORK, label)).alias("work_id"),
        F.max(F.when(layer == _FAMILY, label)).alias("work_family_id"),
    )


def work_ids(onix: DataFrame) -> DataFrame:
    """ISBN13 -> work_id, the largest ISBN13 of its same-work component."""
    return group_ids(onix).select("isbn13", "work_id")


def family_ids(onix: DataFrame) -> DataFrame:
    """ISBN13 -> work_family_id, the largest work id among works joined by
    edition relations."""
    return group_ids(onix).select("isbn13", "work_family_id")


def grouping_errors(onix: DataFrame) -> DataFrame:
    """Relation problems met while grouping works, one row per distinct
    (ISBN13, kind, target)."""
    nodes = catalogue_nodes(onix)
    relations = resolved_relations(onix, product_id_lookup(onix))
    node_set = nodes.select(F.col("node").alias("resolved"))
    missing_work = relations.where(F.col("relation") == "work").join(node_set, "resolved", "left_anti").select(
        "ISBN13", F.lit("missing_work").alias("kind"), "target"
    )
    missing_product = relations.where(F.col("relation") == "work_product").join(
        node_set, "resolved", "left_anti"
    ).select("ISBN13", F.lit("missing_product").alias("kind"), "target")
    manif = F.filter(
        F.coalesce(F.col("RelatedWorks"), F.array()),
        lambda rw: rw["WorkRelationCode"] == MANIFESTATION_OF,
    )
    chosen = F.filter(
        F.transform(manif, lambda rw: _best_work_identifier(rw)["id_value"]), lambda v: v.isNotNull()
    )
    many = onix.where(F.col("ISBN13").isNotNull() & (F.size(F.array_distinct(chosen)) > 1)).select(
        "ISBN13", F.lit("many_works").alias("kind"), F.lit(None).cast("string").alias("target")
    )
    return missing_work.unionByName(missing_product).unionByName(many).distinct()


def group_works(onix: DataFrame) -> Grouping:
    """Works, families and grouping errors of a catalogue (errors are lazy)."""
    ids = materialize(group_ids(onix), "grouping")
    return Grouping(
        ids.select("isbn13", "work_id"), ids.select("isbn13", "work_family_id"), grouping_errors(onix),
        ids.select(F.col("isbn13").alias("ISBN13"), "work_id", "work_family_id"),
    )


def work_size_distribution(works: DataFrame, families: DataFrame) -> DataFrame:
    """Number of works and of families by how many ISBNs they hold."""
    def sizes(df: DataFrame, label: str, level: str) -> DataFrame:
        per_group = df.groupBy(label).agg(F.count(F.lit(1)).alias("size"))
        return per_group.groupBy("size").agg(F.count(F.lit(1)).alias("n_groups")).select(
            F.lit(level).alias("level"), "size", "n_groups"
        )

    return sizes(works, "work_id", "work").unionByName(sizes(families, "work_family_id", "family"))
