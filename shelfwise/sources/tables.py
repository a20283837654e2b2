"""Reading the input tables and the month-partitioned tables the loaders write.

Input tables are one Parquet dataset each, named after the table, inside a
folder. Usage tables are written partitioned by ``release_date`` (a month's
last day) with dynamic partition overwrite, so loading a month twice replaces
that month instead of doubling it, and readers filtering on the month get
partition pruning for free.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

USAGE_TABLES = ("google_books_sales", "jstor_country", "irus_oapen", "muse_report")

# Column carrying the month each usage table is partitioned by.
RELEASE_COLUMN = {
    "google_books_sales": "release_date",
    "jstor_country": "release_date",
    "irus_oapen": "release_date",
    "muse_report": "file_month",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema``: unknown columns drop, missing ones
    become NULL, types are cast. Nested types cast field by field."""
    cols = []
    present = {f.name.lower(): f.name for f in df.schema.fields}
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def required_ok(columns: list[str]):
    """Column that is true when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def write_month_partitions(
    df: DataFrame, path: str, partition_col: str | Sequence[str] = "release_date", fmt: str = "parquet"
) -> None:
    """Write ``df`` partitioned by month, replacing only the months present in
    ``df`` (dynamic partition overwrite). Re-running a load is idempotent.

    Rows are rebalanced by month first: adaptive execution packs small months
    into few tasks and splits a month holding terabytes across many (the
    rebalance hint never funnels a whole month into one task), so each month
    gets a few well-sized files. Several partition columns nest in their order.
    """
    by = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def replace_table(df: DataFrame, path: str, partition_col: str = "release_date") -> None:
    """Write ``df`` partitioned by month in place of the whole table, so that
    months no longer in ``df`` go."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_months(
    df: DataFrame, months: DataFrame, path: str, partition_col: str | Sequence[str] = "release_date", owner: str | None = None
) -> None:
    """Write ``df`` in place of all that a table has of ``months``, whether ``df`` has
    rows of them or not. No file of another month is touched.

    Where several columns partition the table, ``owner`` is the one (the first,
    unless given) whose values in ``months`` are replaced with all partitions they have."""
    by = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    own, whole = F.to_json(F.struct(owner or by[0])), F.to_json(F.struct(*by))
    write_month_partitions(df, path, by)
    covered = months.select(own.alias("owner"), F.lit(None).cast("string").alias("partition"))
    written = df.select(own.alias("owner"), whole.alias("partition"))
    seen = covered.unionByName(written).distinct().collect()  # a row or two for each month
    kept = {r["partition"] for r in seen if r["partition"]}
    empty_partitions(df.sparkSession, path, df.schema, by, own.isin({r["owner"] for r in seen}) & ~whole.isin(kept))


def empty_partitions(spark: SparkSession, path: str, schema: StructType, by: Sequence[str], stale: Column) -> None:
    """Overwrite the partitions of a table that meet ``stale``, a condition on
    its partition columns, with no rows."""
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]+$", "")
    found = spark.read.schema(schema).parquet(path).where(stale).select(folder.alias("folder")).distinct().collect()
    columns = StructType([f for f in schema.fields if f.name not in by])
    for row in found:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(unquote(row["folder"]))


def read_month_partitions(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a month-partitioned table written by :func:`write_month_partitions`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
