"""Running usage totals over arriving report rows (Structured Streaming).

Usage rows arrive as files of a month-partitioned Parquet table. Each micro-batch
says which releases have new rows; these are summed anew from the table, per release, book
and usage month, and the sums put in place of what the release had before. So a release may arrive in
several deliveries, one that is loaded again counts once, a batch replayed after a failure changes nothing, and the stored sums grow with
the catalogue and the calendar, not with the number of batches. Late rows (an old
usage month arriving in a newer release) add to their month when totals are read.

The checkpoint lies beside the sums, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.context import table_path
from shelfwise.sources.tables import read_month_partitions, read_table, write_month_partitions

KEYS = ["eISBN", "Usage_Month"]
SUMS = "eISBN string, Usage_Month string, requests bigint, n_rows bigint, release_date date"


def run_usage_stream(spark: SparkSession, source: str, checkpoint: str, sink: str) -> None:
    """Process every new file in ``source`` (a month-partitioned JSTOR usage
    table), resuming from ``checkpoint``; sums per release land in ``sink``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        releases = [r["release_date"] for r in batch.select("release_date").distinct().collect()]  # months, few
        table = read_month_partitions(spark, source, schemas.JSTOR_COUNTRY)
        touched = table.where(F.col("eISBN").isNotNull() & (F.col("release_date").isin(releases) | (F.lit(None in releases) & F.col("release_date").isNull())))
        sums = touched.groupBy("release_date", *KEYS).agg(
            F.sum("Total_Item_Requests").alias("requests"), F.count(F.lit(1)).alias("n_rows")
        )
        write_month_partitions(sums.select(*KEYS, "requests", "n_rows", "release_date"), sink)

    rows = spark.readStream.schema(schemas.JSTOR_COUNTRY).parquet(source).where(F.col("eISBN").isNotNull())
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Per book and usage month: requests and rows over all releases, and the newest release."""
    return read_month_partitions(spark, sink, SUMS).groupBy(*KEYS).agg(
        F.sum("requests").alias("requests"),
        F.sum("n_rows").alias("n_rows"),
        F.max("release_date").alias("last_release"),
    )


def stage_usage_rows(jstor: DataFrame, source: str) -> None:
    """Lay the JSTOR usage rows out as the month-partitioned files the stream
    reads (one folder per release month)."""
    write_month_partitions(jstor.select(*[F.col(f.name) for f in schemas.JSTOR_COUNTRY.fields]), source)


def usage_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSTOR usage table release by release and return the final
    running totals per (eISBN, Usage_Month). A later call resumes from the checkpoint."""
    run = table_path(spark, folder, "usage_stream")
    source, checkpoint, sink = f"{run}/source", f"{run}/checkpoint", f"{run}/totals"
    stage_usage_rows(read_table(spark, folder, "jstor_country"), source)
    run_usage_stream(spark, source, checkpoint, sink)
    return current_totals(spark, sink)
