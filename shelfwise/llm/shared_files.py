"""Files that tasks write to and read from storage all executors share."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it (``file:/x``, ``s3a://``)."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    return fs.FileSystem.from_uri(uri)


def spread(places: DataFrame, *columns: str) -> DataFrame:
    """Deal out rows that say what to read, in order of ``columns``. They are
    small, so Spark would put them in few tasks if it went by their size."""
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)


@contextmanager
def new_file(uri: str):
    """Write a file that appears under its name only when it is whole, so that
    a repeated or speculative task does no harm."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, path)


def read_range(uri: str, start: int, length: int) -> bytes:
    store, path = locate(uri)
    with store.open_input_file(path) as file:
        return file.read_at(length, start)
