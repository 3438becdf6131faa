"""Executor-side access to file bytes, from a row's inline ``content`` or streamed from its ``uri``."""

import io
import re
import sys
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20
# Matches a quoted CSV field and captures its closing quote, if present.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+("?)')


class StorageError(Exception):
    """A file system error. Unlike a corrupt file, this fails the task so that Spark retries it."""


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(str(error)) from error


class _StoredFile(io.RawIOBase):
    """A seekable raw stream that reads a file up to byte offset ``end``."""

    def __init__(self, uri: str, end: int | None):
        with _wrap_storage_errors():
            filesystem, path = fs.FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
            )
            self._file = filesystem.open_input_file(path)
            self._position = 0
            self._end = self._file.size() if end is None else end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(offset + (0, self._position, self._end)[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._end - self._position)
        with _wrap_storage_errors():
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def iter_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows individually so that only one file's content is copied at a time."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def open_file(file: dict) -> IO[bytes]:
    """Open a file as a seekable stream, bounded by the ``end`` offset of its split if set."""
    if "uri" in file:
        return io.BufferedReader(
            _StoredFile(file["uri"], file.get("end")), _BUFFER_BYTES
        )
    return io.BytesIO(file["content"])


def _ends_in_quotes(text: bytes) -> bool:
    return any(not match[1] for match in deque(_QUOTED_FIELD.finditer(text), maxlen=1))


def quote_states(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align CSV blocks to line boundaries and report whether each ends inside a quoted field.

    The result is computed for both initial states: outside quotes and inside quotes.
    """

    def find_line_start(stream: IO[bytes], position: int) -> int:
        return position and stream.seek(position - 1) + len(stream.readline())

    for block in iter_file_rows(batches):
        with open_file(block) as stream:
            end, start = find_line_start(
                stream, block["start"] + block_bytes
            ), find_line_start(stream, block["start"])
            stream.seek(start)
            text = stream.read(max(end - start, 0))
        if text:
            text = text if start else text.removeprefix(b"\xef\xbb\xbf")
            states = {
                "from_outside": _ends_in_quotes(text),
                "from_inside": _ends_in_quotes(b'"' + text),
            }
            yield pa.RecordBatch.from_pylist(
                [{"uri": block["uri"], "start": start, **states}]
            )
