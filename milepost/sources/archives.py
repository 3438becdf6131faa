"""Readers for feed archives: ZIP files with one member per GTFS table, and workbooks with one sheet per table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.urls import file_stem
from milepost.operators.lineage import scratch_table
from milepost.sources.files import ReadSpec, describe_files, declared_country
from milepost.sources.gtfs import GTFS_COLUMNS, Timetable, member_name
from milepost.sources.unpack_tasks import CSV, WORKBOOK, ZIP, FormatSpec

FEED_MEMBERS = tuple(map(member_name, GTFS_COLUMNS))

# Shared positional schema for all members: slot n holds the n-th column of the record's source table.
_SHARED_LAYOUT = {
    f"slot_{slot}": [
        f"{member_name(table)}/{columns[slot]}"
        for table, columns in GTFS_COLUMNS.items()
        if slot < len(columns)
    ]
    for slot in range(max(map(len, GTFS_COLUMNS.values())))
}


@dataclass(frozen=True)
class UnpackedArchives:
    """The six timetable ``tables``, each with ``file_id`` and string columns, plus file metadata in ``files``."""

    tables: dict[str, DataFrame]
    files: DataFrame

    def unreadable(self) -> DataFrame:
        """Return the ID and path of each file that was opened but could not be fully read."""
        return self.files.filter(F.col("members").isNull()).select("file_id", "path")

    def as_timetable(self, feeds: DataFrame | None = None) -> Timetable:
        """Build a ``Timetable`` from ``feeds`` and the unpacked tables.

        By default each archive is one feed, with its file ID as ``feed_id`` and its file stem as the operator.
        """
        if feeds is None:
            feeds = self.files.filter(F.col("packing").isin(ZIP, WORKBOOK)).select(
                F.col("file_id").alias("feed_id"),
                F.col("path").alias("url"),
                file_stem("path").alias("operator"),
                declared_country(self.files),
                F.col("packing").alias("file_type"),
                F.col("modified_at").alias("fetched_at"),
            )
        tables = {
            name: df.withColumnRenamed("file_id", "feed_id")
            for name, df in self.tables.items()
        }
        return Timetable(scratch_table(feeds), **tables)


def list_members(files: DataFrame) -> DataFrame:
    """List the timetable members of each readable archive, with uncompressed size, header and record count."""
    members = describe_files(files, ZIP, FEED_MEMBERS).select(
        "file_id", F.inline("members")
    )
    return members.withColumn("header", F.array_join("header", ","))


def _qualify_header(header: Column) -> Column:
    return F.transform(header, lambda name: F.concat_ws("/", "member", name))


def unpack(
    files: DataFrame,
    tables: Sequence[str] = tuple(GTFS_COLUMNS),
    packing: FormatSpec = ZIP,
) -> UnpackedArchives:
    """Read ``tables`` from all readable files in a single pass. Tables not requested are returned empty.

    When ``packing`` is ``csv``, each file is treated as a single member, identified by its file name.
    """
    formats = (CSV,) if packing == CSV else (ZIP, WORKBOOK)
    records, file_metadata = ReadSpec(
        packing,
        formats,
        _SHARED_LAYOUT,
        _qualify_header,
        tuple(map(member_name, tables)),
    ).read(files)
    records_by_table = {
        table: records.filter(F.col("member") == member_name(table)).selectExpr(
            "file_id",
            *(f"{slot} AS {name}" for slot, name in zip(_SHARED_LAYOUT, columns)),
        )
        for table, columns in GTFS_COLUMNS.items()
    }
    return UnpackedArchives(records_by_table, file_metadata)
