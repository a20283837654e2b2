"""Reading ONIX product feeds from XML.

Each ``<Product>`` element becomes one row. The reader is given the schema of
the fields to keep (the template): Spark's XML source loads only those, so
unknown fields never reach memory, and a product with a single repeated child
still reads as a one-element list. Products that fail to parse keep their raw
XML in a corrupt-record column; every product sharing a failed product's
``RecordReference`` is rejected with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.sources.loaders import Split

CORRUPT = "_corrupt_record"


def read_onix(spark: SparkSession, path: str, template: StructType, row_tag: str = "Product", xsd: str | None = None) -> DataFrame:
    """Product rows of the XML files under ``path`` restricted to ``template``
    plus the corrupt-record column (NULL for well-formed products). With ``xsd``, a schema file on
    storage that executors share, a product that breaks the schema counts as corrupt too."""
    schema = StructType(list(template.fields) + [StructField(CORRUPT, StringType(), True)])
    reader = spark.read.format("xml")
    if xsd:
        reader = reader.option("rowValidationXSDPath", xsd)
    return (
        reader
        .option("rowTag", row_tag)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .load(path)
    )


def split_invalid_products(products: DataFrame) -> Split:
    """Separate products that failed to parse (or lack a RecordReference)
    from the rest. A rejected product's reference is read from its raw XML,
    and every product sharing a rejected reference is rejected too."""
    raw_ref = F.regexp_extract(F.col(CORRUPT), r"<RecordReference>\s*([^<]*?)\s*</RecordReference>", 1)
    bad = F.col(CORRUPT).isNotNull() | F.col("RecordReference").isNull()
    # A failed product usually still parses its RecordReference; the raw
    # text (which may span more than the product) is only a fallback.
    flagged = products.withColumn(
        "_ref", F.coalesce(F.col("RecordReference"), F.when(F.col(CORRUPT).isNotNull(), raw_ref))
    )
    bad_refs = flagged.where(bad & (F.col("_ref") != "")).select("_ref").distinct()
    rejected_by_ref = flagged.join(bad_refs.withColumn("_hit", F.lit(True)), "_ref", "left")
    reject = bad | F.col("_hit").isNotNull()
    out = rejected_by_ref.drop("_ref", "_hit")
    return Split(out.where(~reject).drop(CORRUPT), out.where(reject))
