"""Simple reference readers for a data directory's delivered files, used to verify the distributed readers."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from milepost.sources.gtfs import GTFS_COLUMNS
from tests.support import write_tables

_RECORD = re.compile(r'(?:"[^"]*"|[^"\r\n])+')
_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,]*)),')


def parse_csv(data: bytes | None) -> list[list[str]]:
    records = _RECORD.findall((data or b"").decode("utf-8-sig", "replace"))
    return [
        [
            quoted.replace('""', '"') or unquoted
            for quoted, unquoted in _FIELD.findall(f"{record},")
        ]
        for record in records
    ]


def select_by_header(rows: list[list[str]], columns: tuple[str, ...]) -> list[tuple]:
    header, *records = rows or [[]]
    record_dicts = (dict(reversed(list(zip(header, record)))) for record in records)
    return [
        tuple(record.get(name) or None for name in columns) for record in record_dicts
    ]


@dataclass
class Delivery:
    file_id: int
    kind: str
    path: str
    modified_at: datetime
    content: bytes | None

    def members(self) -> dict[str, bytes] | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            entries = {
                entry.filename.split("/")[-1]: archive.read(entry)
                for entry in archive.infolist()
            }
        except (zipfile.BadZipFile, zlib.error):
            return None
        return {
            name: data
            for name, data in entries.items()
            if name in {f"{table_name}.txt" for table_name in GTFS_COLUMNS}
        }

    def table(self, table_name: str) -> list[tuple]:
        rows = parse_csv((self.members() or {}).get(f"{table_name}.txt"))
        return [
            (self.file_id, *record)
            for record in select_by_header(rows, GTFS_COLUMNS[table_name])
        ]


def deliveries(data_dir: str) -> list[Delivery]:
    """Return the input files, oldest first."""
    files = [
        Delivery(**row)
        for row in pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    ]
    return sorted(
        (file for file in files if file.kind == "input"),
        key=lambda file: (file.modified_at, file.file_id),
    )


def get_current_deliveries(data_dir: str) -> dict[str, Delivery]:
    """Return the latest delivery for each path in the shared directory tree."""
    table = pq.read_table(f"{data_dir}/delivered_files.parquet")
    sorted_table = table.sort_by(
        [("modified_at", "ascending"), ("file_id", "ascending")]
    )
    return {
        row["path"]: Delivery(kind="input", **row) for row in sorted_table.to_pylist()
    }


def latest_per_path(files: list[Delivery]) -> list[Delivery]:
    return list({file.path: file for file in files}.values())


def write_as_tables(
    data_dir: Path, files: list[Delivery], country: str | None = None
) -> str:
    """Write the archives to a data directory as feed tables that the SQL statements can query."""
    tables = {
        f"gtfs_{table_name}": [
            record for file in files for record in file.table(table_name)
        ]
        for table_name in GTFS_COLUMNS
    }
    feeds = [
        (
            file.file_id,
            file.path,
            file.path.split("/")[-1][:-4],
            country,
            "zip",
            file.modified_at,
        )
        for file in files
    ]
    return write_tables(data_dir, tables, {"feeds": feeds})
