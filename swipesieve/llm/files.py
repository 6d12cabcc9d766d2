"""Files that tasks write and read themselves, on any shared file system that PyArrow reaches."""

import hashlib
import uuid
from types import TracebackType
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class ContentAddressedFile:
    """A file that appears, under the hash of its content, only once it is complete.

    A task that is run again writes the same name with the same bytes, and one that dies leaves only a
    hidden file. ``name`` is set on leaving the ``with`` block.
    """

    def __init__(self, folder_uri: str, suffix: str) -> None:
        self._files, self._folder = _resolve(folder_uri)
        self._suffix = suffix
        self._hidden = f"{self._folder}/.{uuid.uuid4().hex}.partial"
        self._digest = hashlib.sha256()
        self.size = 0
        self.name: str | None = None

    def __enter__(self) -> Self:
        self._stream = self._files.open_output_stream(
            self._hidden, compression=None, buffer_size=1 << 20
        )
        return self

    def append(self, content: bytes) -> tuple[int, int]:
        """Write bytes and return their offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        trace: TracebackType | None,
    ) -> None:
        self._stream.close()
        if error:
            self._files.delete_file(self._hidden)
        else:
            self.name = self._digest.hexdigest()[:32] + self._suffix
            self._files.move(self._hidden, f"{self._folder}/{self.name}")


def open_for_random_access(uri: str) -> pa.NativeFile:
    """A file from which ``read_at(length, offset)`` fetches just those bytes."""
    files, path = _resolve(uri)
    return files.open_input_file(path)


def open_for_streaming(uri: str) -> pa.NativeFile:
    """A file's bytes as they are stored, from start to end."""
    files, path = _resolve(uri)
    return files.open_input_stream(path, compression=None, buffer_size=8 << 20)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    # Hadoop spells its paths without escapes.
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
