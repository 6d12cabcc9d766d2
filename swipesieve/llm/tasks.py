"""Helpers for running this package's Python code inside Spark tasks with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipesieve.storage.scratch import get_checkpoint_folder

Rows = Iterator[tuple]

_PACKAGE = "swipesieve"
_DECODE_BATCH_ROWS = 256
_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 256

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow batches for input and output."""
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(func(_batches_to_tuples(batches)), _BATCH_BYTES):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, output_schema)


def chunk_by_bytes(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Group consecutive rows into lists, yielding each once its estimated size reaches ``max_bytes``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += _ROW_OVERHEAD_BYTES + sum(map(_size_in_bytes, row))
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors without installing it there.

    Also caps the Arrow batch size in bytes, unless the session already sets a limit: with Spark's default,
    text batches use hundreds of megabytes of off-heap memory per executor.
    """
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _sources(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        folder = get_checkpoint_folder(spark).make_own("code")
        folder.publish_bytes(f"{_PACKAGE}.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_PACKAGE}.zip")
        _shipped_app_ids.add(sc.applicationId)


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            batch_slice = batch.slice(start, _DECODE_BATCH_ROWS)
            yield from zip(
                *(column.to_pylist() for column in batch_slice.columns), strict=True
            )


def _size_in_bytes(value: object) -> int:
    if isinstance(value, str | bytes):
        return len(value)
    return value.nbytes if isinstance(value, np.ndarray) else 0
