"""Parse archives, workbooks, CSV and Parquet files with arbitrary schemas on executors.

Spark's built-in readers cannot do this. Header matching and field selection are left to downstream Spark expressions.
"""

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import islice
from typing import IO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from milepost.sources.byte_tasks import iter_file_rows, open_file
from milepost.sources.workbook_tasks import WORKBOOK_PART, read_feed_sheets

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP = "zip"
CSV = "csv"
WORKBOOK = "xlsx"
PARQUET = "parquet"

RECORDS_PER_CHUNK = 2_000
_RECORDS_PER_BATCH = 20_000
_BLOCK_BYTES = 1 << 20

_FIELDS_TYPE = pa.list_(pa.string())
_MEMBER_TYPE = pa.struct(
    {
        "member": pa.string(),
        "size_bytes": pa.int64(),
        "header": _FIELDS_TYPE,
        "records": pa.int64(),
    }
)
_OUTCOME_TYPE = pa.struct(
    {
        "size_bytes": pa.int64(),
        "packing": pa.string(),
        "members": pa.list_(_MEMBER_TYPE),
        "spoilt": pa.bool_(),
    }
)
CHUNKS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member": pa.string(),
        "header": _FIELDS_TYPE,
        "records": pa.list_(_FIELDS_TYPE),
        "outcome": _OUTCOME_TYPE,
    }
)

# Exceptions raised for truncated, corrupt or encrypted files, or for unsupported compression methods.
_READ_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(
        ArithmeticError,
        EOFError,
        LookupError,
        OSError,
        RuntimeError,
        SyntaxError,
        ValueError,
    ),
)
_FORMAT_BY_EXTENSION = {
    "zip": ZIP,
    "csv": CSV,
    "parquet": PARQUET,
    **dict.fromkeys(("xlsx", "xlsm", "xltx", "xltm"), WORKBOOK),
}

Records = Iterator[list[str]]
# A fixed file format, or a function that detects it from path and content. If it returns None, the file is not parsed.
FormatSpec = str | Callable[[str, IO[bytes]], str | None]


def _is_workbook(data: IO[bytes]) -> bool:
    try:
        return WORKBOOK_PART in zipfile.ZipFile(data).namelist()
    except _READ_ERRORS:
        return False


def _detect_format(kinds: Collection[str], path: str, data: IO[bytes]) -> str | None:
    extension_format = (
        _FORMAT_BY_EXTENSION.get(path.lower().rpartition(".")[2])
        if "." in path
        else None
    )
    if data.read(2) != b"PK":
        candidates = [extension_format]
    elif WORKBOOK in kinds and _is_workbook(data):
        candidates = [WORKBOOK]
    else:
        candidates = [ZIP, WORKBOOK] if extension_format == WORKBOOK else [ZIP]
    return next(
        (file_format for file_format in candidates if file_format in kinds), None
    )


def make_format_detector(*kinds: str) -> FormatSpec:
    """Return a detector for the given formats that checks magic bytes first, then the file extension."""
    return partial(_detect_format, kinds)


def _read_csv_records(data: IO[bytes], encoding: str = "utf-8-sig") -> Records:
    csv.field_size_limit(2**31 - 1)
    return filter(
        None,
        csv.reader(
            io.TextIOWrapper(data, encoding=encoding, errors="replace", newline="")
        ),
    )


def _read_csv_split(file: dict) -> Records:
    records = _read_csv_records(open_file(file))
    if file.get("start"):
        # Read the header from before this split. If only empty lines precede it, the split contains the header.
        yield from islice(
            _read_csv_records(open_file({**file, "end": file["start"]})), 1
        )
        data = open_file(file)
        data.seek(file["start"])
        records = _read_csv_records(data, "utf-8")
    yield from records


def _read_parquet_split(file: dict, columns: Collection[str]) -> Records:
    """Yield the header and records of a split. Row groups are assigned to splits as if they were equal in size."""
    parquet_file = pq.ParquetFile(open_file({**file, "end": None}))
    names = list(
        dict.fromkeys(
            name for name in parquet_file.schema_arrow.names if name.lower() in columns
        )
    )
    yield names
    size = file["size_bytes"]
    n_groups = parquet_file.num_row_groups
    row_groups = [
        n
        for n in range(n_groups)
        if file.get("start", 0) <= n * size // n_groups < file.get("end", size)
    ]
    if names and row_groups:
        for batch in parquet_file.iter_batches(
            _RECORDS_PER_BATCH, row_groups, names, use_threads=False
        ):
            values = (
                batch[batch.column_names.index(name)].cast(pa.string()).to_pylist()
                for name in names
            )
            yield from map(list, zip(*values))


def _iter_members(
    file: dict, packing: str, wanted: Collection[str]
) -> Iterator[tuple[str, int, Records]]:
    """Yield the name, size and records of each selected member. Other ZIP entries are read to verify checksums."""
    if packing in (CSV, PARQUET):
        records = (
            _read_csv_split(file)
            if packing == CSV
            else _read_parquet_split(file, wanted)
        )
        yield file["path"].rpartition("/")[2], file["size_bytes"], records
        return
    archive = zipfile.ZipFile(open_file(file))
    if packing == WORKBOOK:
        yield from read_feed_sheets(archive)
        return
    last_entry_by_name = {
        entry.filename.rpartition("/")[2]: entry for entry in archive.infolist()
    }
    name_by_entry = {
        entry: name for name, entry in last_entry_by_name.items() if name in wanted
    }
    for entry in archive.infolist():
        with archive.open(entry) as data:
            if entry in name_by_entry:
                yield name_by_entry[entry], entry.file_size, _read_csv_records(data)
            else:
                while data.read(_BLOCK_BYTES):
                    pass


def _iter_file_chunks(
    file: dict, packing: FormatSpec, wanted: Collection[str], emitted: Collection[str]
) -> Iterator[dict]:
    file_format = (
        packing if isinstance(packing, str) else packing(file["path"], open_file(file))
    )
    members, may_have_emitted = [], "start" in file
    try:
        for name, size, records in (
            _iter_members(file, file_format, wanted) if file_format else ()
        ):
            header, n_records = next(records, []), 0
            while (file_format in emitted or file_format in (ZIP, WORKBOOK)) and (
                chunk := list(islice(records, RECORDS_PER_CHUNK))
            ):
                n_records += len(chunk)
                if file_format in emitted:
                    may_have_emitted = True
                    yield {"member": name, "header": header, "records": chunk}
            members.append((name, size, header, n_records))
    except _READ_ERRORS:
        members = None
    yield {
        "outcome": (
            file["size_bytes"],
            file_format,
            members,
            members is None and may_have_emitted,
        )
    }


def chunks(
    packing: FormatSpec,
    wanted: Collection[str],
    emitted: Collection[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read each file once, streaming records of the ``emitted`` formats in chunks to limit memory use.

    A final row holds the file's ``outcome``. For an unreadable file, ``members`` is null, and ``spoilt`` is true if
    some of its records may already have been emitted. ``wanted`` selects archive members and Parquet columns.
    """
    buffer, n_buffered_records = [], 0
    for file in iter_file_rows(batches):
        for chunk in _iter_file_chunks(file, packing, wanted, emitted):
            buffer.append({"file_id": file["file_id"], **chunk})
            n_buffered_records += len(chunk.get("records", [None]))
            if n_buffered_records >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, CHUNKS_SCHEMA)
                buffer, n_buffered_records = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, CHUNKS_SCHEMA)
