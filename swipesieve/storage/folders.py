"""Directory operations for any file system that Spark can write to.

Nothing is ever overwritten. Output is written to a hidden staging path and committed by renaming it, so
readers never see partial output, and a repeated write is a no-op because the target already exists. This
requires the same atomic rename as Structured Streaming checkpoints.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from swipesieve.errors import UnsafeLocationError

_PLAIN_NAME = re.compile(r"\w[\w.=-]*", re.ASCII)

# Spark's file sources skip names that start with an underscore.
_STAGING = "_staging"

# Paths created by this process, which are the only ones it may delete.
_made_in_this_run: set[str] = set()


class Folder:
    """A Hadoop path wrapper with the file operations that DataFrame readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._fs.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def __truediv__(self, name: str) -> Folder:
        if not _PLAIN_NAME.fullmatch(name):
            raise UnsafeLocationError(
                f"{name!r} is not a plain name inside {self.path}"
            )
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is a strict descendant of this directory."""
        return other.path.startswith(self.path + "/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        paths = _jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._handle)
        )
        # Fetch a single "{path,path}" string: a stream leaves thousands of entries, too many for one Py4J call each.
        listing = _jvm_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.path.rstrip('/')}/")[1:])

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._handle).getLength()

    def make(self) -> Folder:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._handle)
        return self

    def make_own(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that this process owns and may delete."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex[:12]}").make()
        if not self.is_own():
            _made_in_this_run.add(folder.path)
        return folder

    def is_own(self) -> bool:
        """Return whether this process created this path or an ancestor, by ``make_own`` or by publishing."""
        ancestors = itertools.accumulate(
            self.path.split("/"), lambda parent, name: f"{parent}/{name}"
        )
        return not _made_in_this_run.isdisjoint(ancestors)

    def remove(self) -> None:
        """Recursively delete the directory. Raises ``UnsafeLocationError`` unless this process owns it."""
        if not self.is_own():
            raise UnsafeLocationError(
                f"{self.path} was not made by this run and is not removed"
            )
        self._fs.delete(self._handle, True)
        _made_in_this_run.discard(self.path)

    def publish(self, name: str, write_fn: Callable[[Folder], object]) -> bool:
        """Call ``write_fn`` with a staging path, then atomically commit its output as ``name``.

        Returns False, without calling ``write_fn``, if ``name`` was already published.
        """
        if (self / name).exists():
            return False
        staging_path = self.staging_place()
        write_fn(staging_path)
        self.reveal(staging_path, name)
        return True

    def stage_batches(self, df: DataFrame, batch_column: str) -> dict[int, Folder]:
        """Stage ``df`` as Parquet partitioned by ``batch_column``, in a single pass.

        Returns the partition directories keyed by ascending batch number, ready to commit with ``reveal``.
        """
        staging_dir = self.staging_place()
        parquet_writer(df).partitionBy(batch_column).save(staging_dir.path)
        partition_dirs = {
            int(name.partition("=")[2]): staging_dir / name
            for name in staging_dir.names()
            if "=" in name
        }
        return dict(sorted(partition_dirs.items()))

    def reveal(self, staging_path: Folder, name: str) -> None:
        """Commit staged output by atomically renaming it to ``name``."""
        target = self / name
        if target.exists() or not self._fs.rename(staging_path._handle, target._handle):
            raise UnsafeLocationError(
                f"could not publish {target.path}; is another writer active?"
            )
        if not target.is_own():
            _made_in_this_run.add(target.path)

    def hide(self, name: str) -> None:
        """Prefix an entry's name with an underscore. It stays on disk, but Spark's readers skip it."""
        if not self._fs.rename((self / name)._handle, (self / f"_{name}")._handle):
            raise UnsafeLocationError(f"could not hide {(self / name).path}")

    def publish_text(self, name: str, content: str) -> bool:
        """Atomically write a small text file, unless it already exists."""
        return self.publish_bytes(name, content.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Atomically write a small binary file, unless it already exists."""
        return self.publish(name, lambda staging_path: staging_path._fill(content))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Add a small file to staged output."""
        (self / name)._fill(content)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def staging_place(self) -> Folder:
        """Return a new hidden staging path to write to and then commit with ``reveal``."""
        return Folder(self.spark, f"{self.path}/{_STAGING}/{uuid.uuid4().hex}")

    def _fill(self, content: bytes) -> None:
        stream = self._fs.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Measurements rarely repeat, and attempting to dictionary-encode them triples the write time.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.format("parquet").options(**encoding_options)


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
