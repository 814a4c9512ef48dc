"""Session helpers: where jobs keep their intermediate and scratch output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``
    (or the context's checkpoint directory).

    A session that runs everything inside one process (master ``local``) may
    leave it unset and gets a new temporary folder.  Any other session gets an
    error, because its executors would not see each other's files.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="docweave-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


class _Recordings(threading.local):
    """Open recordings of the current thread, so that none lists (and removes)
    what another thread works on."""

    def __init__(self):
        self.open: list[list[str]] = []


_recordings = _Recordings()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_dir` for one run's output."""
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    for recording in _recordings.open:
        recording.append(path)
    return path


@contextmanager
def recorded_paths() -> Iterator[list[str]]:
    """Collect the paths that :func:`fresh_path` hands out to this thread inside
    the block, so that staged tables can be removed once nothing reads them any
    more."""
    made: list[str] = []
    _recordings.open.append(made)
    try:
        yield made
    finally:
        _recordings.open = [recording for recording in _recordings.open if recording is not made]


def remove_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove folders that this run made, as :func:`recorded_paths` lists them."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in paths:
        folder = hadoop.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder, in a new folder
    that begins with ``name``, and read it back.

    Used where one input feeds several writes, or where a later overwrite
    would otherwise read the files it replaces.  The table survives the loss
    of executors, unlike a cache, and readers take only the columns they use.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(*tasks):
    """Run independent Spark actions (such as writes of separate tables) at
    the same time and return their results in order.

    Each action is its own Spark job; submitting them together lets small
    jobs share the cluster instead of leaving it idle between them, while
    large jobs simply queue for executors.  The first failure is raised.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
