"""Read feeds extracted into folders, using the same parsing rules as for archive members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.urls import last_path_segment
from milepost.operators.lineage import scratch_table
from milepost.sources.archives import FEED_MEMBERS, unpack
from milepost.sources.files import declared_country
from milepost.sources.gtfs import GTFS_COLUMNS, REQUIRED_TABLES, Timetable, member_name
from milepost.sources.unpack_tasks import CSV


def parent_folder() -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return F.regexp_replace("path", r"/?[^/]*\z", "")


def is_feed_member() -> Column:
    """Check whether the file name is one of ``FEED_MEMBERS``."""
    return last_path_segment("path").isin(*FEED_MEMBERS)


def find_feed_folders(files: DataFrame) -> DataFrame:
    """Return a ``feeds`` row for each folder, at any depth, that directly contains a required GTFS file.

    The folder path becomes ``url`` and its name ``operator``. ``missing`` lists any required files not found.
    """
    required_members = [member_name(table) for table in REQUIRED_TABLES]
    missing_members = F.array_except(
        F.lit(required_members), F.collect_set(last_path_segment("path"))
    )
    folders = (
        files.filter(last_path_segment("path").isin(required_members))
        .groupBy(parent_folder().alias("url"))
        .agg(
            F.max(declared_country(files)).alias("country"),
            F.lit("folder").alias("file_type"),
            F.max("modified_at").alias("fetched_at"),
            F.nullif(F.array_join(missing_members, ","), F.lit("")).alias("missing"),
        )
    )
    id_columns = (
        F.xxhash64("url").alias("feed_id"),
        "url",
        last_path_segment("url").alias("operator"),
    )
    return scratch_table(
        folders.select(*id_columns, "country", "file_type", "fetched_at", "missing")
    )


def read_feed_folders(
    files: DataFrame, folders: DataFrame, tables: Sequence[str] = tuple(GTFS_COLUMNS)
) -> Timetable:
    """Read all ``folders`` in a single query plan.

    Only complete folders are listed in ``feeds``, so extraction skips rows from incomplete ones.
    """
    members = files.filter(last_path_segment("path").isin(*map(member_name, tables)))
    unpacked = unpack(
        members.withColumn("file_id", F.xxhash64(parent_folder())), tables, CSV
    )
    return unpacked.as_timetable(folders.filter("missing IS NULL").drop("missing"))
