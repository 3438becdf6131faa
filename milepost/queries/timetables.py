"""Queries that clean, validate and profile timetable feeds."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.countries import plausible_country
from milepost.plans import (
    calendars,
    calls,
    countries,
    matching,
    profiles,
    quality,
    stations,
    stops,
)
from milepost.sources.tables import Tables


def feed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed's country code under each mart's rules."""
    tables = Tables(spark, data_dir)
    return countries.resolve_feed_countries(
        tables.feeds, countries.clean_countries(tables.country_list)
    )


def stops_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stop with its parent station's name, coordinates and country."""
    tables = Tables(spark, data_dir)
    return stops.resolve_stops(tables.gtfs("stops"), tables.feeds)


def stop_country_box_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's country and ``checked_country``, which is null outside the country's bounding box."""
    checked_country = plausible_country("country", "lat", "lon").alias(
        "checked_country"
    )
    return stops_resolved(spark, data_dir).select(
        "feed_id", "stop_id", "country", checked_country
    )


def stop_root_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stop's root station at any hierarchy depth and report cycles."""
    return stops.find_root_stations(Tables(spark, data_dir).gtfs("stops"))


def station_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops from all feeds into physical stations by proximity."""
    return stations.cluster_stops_by_proximity(Tables(spark, data_dir).gtfs("stops"))


def station_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match stops to stations across feeds, tolerating spelling variants and invalid coordinates."""
    return matching.match_stations(stops_resolved(spark, data_dir))


def stop_times_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop times with parsed sequence numbers and a normalized time format."""
    return calls.clean_stop_times(Tables(spark, data_dir).gtfs("stop_times"))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's first and last stop, with their times and the stop count."""
    return calls.counted_endpoints(Tables(spark, data_dir).gtfs("stop_times"))


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one date for each service in ``calendar`` or ``calendar_dates``."""
    tables = Tables(spark, data_dir)
    return calendars.get_service_dates(
        tables.gtfs("calendar"), tables.gtfs("calendar_dates")
    )


def feed_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, duplicate IDs and dangling references for each feed."""
    return quality.check_feed_integrity(Tables(spark, data_dir).timetable)


def feed_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that differ between consecutive downloads of a feed."""
    tables = Tables(spark, data_dir)
    return quality.diff_feed_versions(tables.feeds, tables.gtfs("stop_times"))


def feed_cardinalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's stop time count and approximate distinct counts of trips and served stops."""
    return profiles.estimate_feed_cardinalities(
        Tables(spark, data_dir).gtfs("stop_times")
    )


def mirror_feeds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of duplicate or near-duplicate feeds."""
    return profiles.find_mirror_feeds(Tables(spark, data_dir).gtfs("stop_times"))
