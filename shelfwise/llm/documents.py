"""What stages that keep or drop documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.context import materialize


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def one_of_repeated(docs: DataFrame, *keys: str) -> DataFrame:
    """One row of those that share their ``doc_id`` and all ``keys``. Rows whose
    id no other row has, mostly all, are not shuffled for it; so are rows without an id, which all stay."""
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", *keys])
    )
