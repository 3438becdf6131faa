"""Classify downloads as feed archives, flight files or unusable files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.sources.archives import FEED_MEMBERS
from milepost.sources.files import describe_files
from milepost.sources.flight_files import has_airports, has_coordinates
from milepost.sources.gtfs import REQUIRED_TABLES, member_name
from milepost.sources.unpack_tasks import CSV, PARQUET, ZIP, make_format_detector

FEED = "feed"
FLIGHTS = "flights"


def classify_files(file_metadata: DataFrame) -> DataFrame:
    """Add a ``verdict`` to the output of ``describe_files``, and list the ``missing`` members of incomplete feeds.

    Usable files are ``feed`` or ``flights``; the others are ``empty``, ``unsupported``, ``corrupt``,
    ``no_coordinates``, ``no_airports`` or ``incomplete``.
    """
    missing_members = F.array_except(
        F.lit([member_name(table) for table in REQUIRED_TABLES]), "members.member"
    )
    header = F.get("members", 0)["header"]
    verdict = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.isnull("packing"), "unsupported")
        .when(F.isnull("members"), "corrupt")
        .when(
            F.col("packing") == CSV,
            F.when(has_coordinates(header), FLIGHTS).otherwise("no_coordinates"),
        )
        .when(
            F.col("packing") == PARQUET,
            F.when(has_airports(header), FLIGHTS).otherwise("no_airports"),
        )
        .when(F.size(missing_members) > 0, "incomplete")
        .otherwise(FEED)
    )
    classified = file_metadata.withColumn("verdict", verdict)
    return classified.withColumn(
        "missing",
        F.when(F.col("verdict") == "incomplete", F.array_join(missing_members, ",")),
    )


def get_unusable_files(file_metadata: DataFrame) -> DataFrame:
    """Return the ID, path, ``verdict`` and ``missing`` members of each file that must be skipped."""
    unusable_files = classify_files(file_metadata).filter(
        ~F.col("verdict").isin(FEED, FLIGHTS)
    )
    return unusable_files.select("file_id", "path", "verdict", "missing")


def triage(files: DataFrame) -> DataFrame:
    """Inspect and classify downloads as ZIP archives or flight CSVs without retaining their records.

    Malformed content never raises an error.
    """
    return classify_files(
        describe_files(files, make_format_detector(ZIP, CSV), FEED_MEMBERS)
    )
