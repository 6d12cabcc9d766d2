"""Intermediate results, written to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from swipesieve.errors import UnsafeLocationError
from swipesieve.storage.folders import Folder, parquet_writer

_init_lock = threading.Lock()
_temp_folder: ContextVar[Folder | None] = ContextVar("temporary_results", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names.

    A single-machine session without one gets a temporary folder that lasts as long as the process.
    On a cluster no local folder would be visible to all executors, so there the setting is required.
    """
    sc = spark.sparkContext
    with _init_lock:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise UnsafeLocationError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            path = tempfile.mkdtemp(prefix="swipesieve-")
            atexit.register(shutil.rmtree, path, ignore_errors=True)
            path = f"file://{path}"
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    return Folder(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new checkpoint subfolder and delete it on exit, so long-running streams don't accumulate files."""
    folder = get_checkpoint_folder(spark).make_own("scratch")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[Folder]:
    """Redirect this thread's default ``materialize`` output to a scratch folder that is deleted on exit.

    Yields the previous default folder, for results that must outlive the block.
    """
    previous_folder = _temp_folder.get() or get_checkpoint_folder(spark)
    with scratch_folder(spark) as scratch:
        reset_token = _temp_folder.set(scratch)
        try:
            yield previous_folder
        finally:
            _temp_folder.reset(reset_token)


def materialize(rows: DataFrame, within: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet, by default under the checkpoint folder, and read them back.

    Use this for expensive results shared by several branches of a plan. Unlike a cache, the copy survives
    executor loss and uses no memory, and each branch reads only the columns it needs.
    """
    spark = rows.sparkSession
    path = (
        (within or _temp_folder.get() or get_checkpoint_folder(spark))
        .make_own("rows")
        .path
    )
    parquet_writer(rows).mode("append").save(path)
    return spark.read.schema(rows.schema).parquet(path)
