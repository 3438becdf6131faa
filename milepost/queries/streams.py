"""Streaming queries that process all available input and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.lineage import create_scratch_folder
from milepost.sources.tables import Tables
from milepost.streaming import aggregates
from milepost.streaming.archives import ArchiveIntake
from milepost.streaming.feeds import FeedStream
from milepost.streaming.upserts import StoredAggregate


def _catch_up_and_read(
    stream: StoredAggregate | FeedStream | ArchiveIntake,
) -> DataFrame:
    stream.start().awaitTermination()
    return stream.read()


def stream_feed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage downloads incrementally and return the segments from each source's latest download."""
    downloads = Tables(spark, data_dir).stream("feeds")
    return _catch_up_and_read(
        FeedStream(downloads, data_dir, create_scratch_folder(spark, "feed-staging"))
    )


def stream_archive_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming archives and return the archive registry."""
    return _catch_up_and_read(
        ArchiveIntake(
            Tables(spark, data_dir).stream("source_files"),
            create_scratch_folder(spark, "archive-intake"),
        )
    )


def stream_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's first and last stop from stop times that may arrive out of order."""
    stop_times = Tables(spark, data_dir).stream("gtfs_stop_times")
    return _catch_up_and_read(
        aggregates.trip_endpoints(
            stop_times, create_scratch_folder(spark, "trip-endpoints")
        )
    )


def stream_flight_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts, kilometres and CO2 by day and country, handling late and duplicate records."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "flight-emissions")
    return _catch_up_and_read(
        aggregates.flight_emissions(tables.stream("flights"), tables.airports, folder)
    )


def stream_air_links_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each airline's air links, merging both directions into one link."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "air-links")
    return _catch_up_and_read(
        aggregates.air_links(tables.stream("flights"), tables.airports, folder)
    )
