"""Writing tables as record files for downstream systems.

Formats: ``jsonl`` (one JSON object per line), ``jsonl.gz`` (the same,
gzip-compressed), ``xml`` (one element per row inside a root element).
Spark writes one file per task, so a large table is written in parallel and
never passes through one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("jsonl", "jsonl.gz", "xml")


def write_records(df: DataFrame, path: str, fmt: str, row_tag: str = "row", root_tag: str = "rows") -> None:
    """Write ``df`` to the folder ``path`` in format ``fmt`` (see FORMATS),
    replacing what is there."""
    writer = df.write.mode("overwrite")
    if fmt == "jsonl":
        writer.json(path)
    elif fmt == "jsonl.gz":
        writer.option("compression", "gzip").json(path)
    elif fmt == "xml":
        writer.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)
    else:
        raise ValueError(f"Unknown record format {fmt!r}; expected one of {FORMATS}")


def read_records(spark: SparkSession, path: str, fmt: str, schema, row_tag: str = "row") -> DataFrame:
    """Read back a folder written by :func:`write_records` under ``schema``."""
    if fmt in ("jsonl", "jsonl.gz"):
        return spark.read.schema(schema).json(path)
    if fmt == "xml":
        return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)
    raise ValueError(f"Unknown record format {fmt!r}; expected one of {FORMATS}")
