"""Where jobs keep what they write.

Tables a job writes, streaming checkpoints and lineage cuts all live under one
shared folder that every executor can reach. The folder is the session's
``spark.shelfwise.output.dir`` when set, else a ``shelfwise`` folder inside the
cluster's checkpoint directory (``spark.checkpoint.dir`` or the directory set
with ``SparkContext.setCheckpointDir``). Nothing falls back to a machine-local
temporary folder: with neither set, jobs that write refuse to run.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.shelfwise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables (see module docstring)."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shelfwise"


def namespace_for(source: str) -> str:
    """Stable short name for an input folder, so two input sets never share
    output tables."""
    base = os.path.basename(source.rstrip("/")) or "root"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def table_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Path of an output table derived from the input folder ``source``."""
    return "/".join([output_root(spark), namespace_for(source), *parts])


def run_folder(spark: SparkSession, label: str) -> str:
    """A folder name below the checkpoint directory that no other call gets."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfwise-stages/{label}-{uuid.uuid4().hex}"


#: Per open ``temporary_stages`` of this thread, outermost first, the stage folders made within.
_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())


def stage_folder(spark: SparkSession, label: str, outlives: bool = False) -> str:
    """A new folder for a stage. Within ``temporary_stages`` it goes when that ends
    or, if it ``outlives`` that, when the one around it ends."""
    path, scopes = run_folder(spark, label), _open_scopes.get()
    if outlives:
        scopes = scopes[:-1]
    if scopes:
        scopes[-1].append(path)
    return path


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the stages written within it when it ends, also when it fails.

    For work that leaves its result in a table, or in a stage that outlives it:
    frames that read the other stages can't be used afterwards."""
    made: list[str] = []
    token = _open_scopes.set((*_open_scopes.get(), made))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(hadoop).delete(place, True)


def keeps_no_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs whose returned frame reads only tables they wrote or were given."""
    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_stages(spark):
            return job(spark, *args, **options)

    return run


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent jobs side by side, a few at a time, so that one uses the cores
    that the last tasks of another leave idle. Ends when all have ended; raises the
    first error."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in running:
        job.result()


def materialize(df: DataFrame, label: str = "stage", outlives: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint directory and read
    it back: cuts the lineage with a single job, and a lost executor later
    re-reads the stage instead of recomputing it. Stage folders are unique per
    call and belong to this run (see :func:`stage_folder` for when they go)."""
    path = stage_folder(df.sparkSession, label, outlives)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
