"""Queries that build and search the rail mart."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import rail as job
from milepost.jobs.staging import ArchiveStaging
from milepost.operators.lineage import create_scratch_folder
from milepost.operators.partitioning import partition_count_for_table
from milepost.plans import quality, rail_mart
from milepost.plans import rail_links as links
from milepost.plans import rail_search as search
from milepost.plans import rail_segments as segments
from milepost.plans.countries import clean_countries
from milepost.queries.inputs import night_operators
from milepost.queries.pages import run_search_requests
from milepost.settings import EXTENDED_RAIL, RailSettings
from milepost.sinks.database import embedded_database
from milepost.sources.tables import Tables

ARCHIVE_COUNTRY = "FR"
TRIP_REQUESTS = {
    "night_fr": {"is_night": True, "country": "FR"},
    "central": {"departure_station": "central"},
    "second_page": {"offset": 100},
}
STATION_REQUESTS = {"de": {"country": "DE"}, "central": {"name": "central"}}


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_countries(Tables(spark, data_dir).country_list)


def _trip_tasks(spark: SparkSession, data_dir: str) -> int:
    return partition_count_for_table(Tables(spark, data_dir).gtfs("trips"))


def _mart(spark: SparkSession, data_dir: str) -> rail_mart.RailMart:
    reference_lists = job.RailLists.of(Tables(spark, data_dir))
    return rail_mart.build_mart(
        rail_links(spark, data_dir),
        reference_lists.country_list,
        reference_lists.night_operators,
    )


def rail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one origin-to-destination segment per trip across all feeds."""
    return segments.extract_segments(
        Tables(spark, data_dir).timetable, _countries(spark, data_dir)
    )


def rail_segments_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate segments and drop those missing required fields."""
    return segments.filter_valid_segments(
        rail_segments(spark, data_dir), tasks=_trip_tasks(spark, data_dir)
    )


def rail_segments_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that pass the ``EXTENDED_RAIL`` route type filter."""
    routes = Tables(spark, data_dir).gtfs("routes")
    return segments.filter_by_route_type(
        rail_segments(spark, data_dir), routes, EXTENDED_RAIL
    )


def rail_segments_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid segments, allowing missing times and dropping rows without coordinates before deduplication."""
    settings = RailSettings(require_times=False, drop_unlocated_first=True)
    return segments.filter_valid_segments(
        rail_segments(spark, data_dir), settings, _trip_tasks(spark, data_dir)
    )


def degenerate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with the same origin and destination."""
    return segments.find_circular_segments(rail_segments_valid(spark, data_dir))


def segment_drop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped segments by reason for each country and operator."""
    return quality.count_drop_reasons(
        rail_segments(spark, data_dir), tasks=_trip_tasks(spark, data_dir)
    )


def canonical_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent station name for each location, by trip count."""
    return links.get_canonical_names(rail_segments_valid(spark, data_dir))


def canonical_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent location for each station name, by trip count."""
    return links.get_canonical_points(rail_segments_valid(spark, data_dir))


def rail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one long-distance link per operator and station pair."""
    return links.build_links(rail_segments_valid(spark, data_dir))


def rail_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension."""
    return rail_mart.dim_country(Tables(spark, data_dir).country_list)


def rail_dim_country_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the country dimension from links, for runs without a country list."""
    raw_segments = segments.extract_segments(Tables(spark, data_dir).timetable)
    valid_segments = segments.filter_valid_segments(
        raw_segments, tasks=_trip_tasks(spark, data_dir)
    )
    return rail_mart.dim_country_from_links(links.build_links(valid_segments))


def rail_dim_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operator dimension."""
    night_operators_df = night_operators(spark, data_dir)
    return rail_mart.dim_operator(
        rail_links(spark, data_dir), night_operators_df, _countries(spark, data_dir)
    )


def rail_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension."""
    return rail_mart.dim_station(rail_links(spark, data_dir))


def rail_dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension."""
    return rail_mart.dim_route(rail_links(spark, data_dir))


def rail_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-of-day dimension."""
    return rail_mart.dim_time(rail_links(spark, data_dir))


def rail_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return rail_mart.dim_date(rail_links(spark, data_dir))


def rail_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and return the written fact table."""
    tables = Tables(spark, data_dir)
    run = job.RailRun(create_scratch_folder(spark, "rail-mart"))
    job.load_mart(tables.timetable, job.RailLists.of(tables), run)
    return job.read_mart(spark, run.mart_folder).fact_trip_segment


def rail_mart_load_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job with the ``EXTENDED_RAIL`` settings and return the written fact table."""
    tables = Tables(spark, data_dir)
    run = job.RailRun(create_scratch_folder(spark, "rail-mart"), report_drops=True)
    job.load_mart(tables.timetable, job.RailLists.of(tables), run, EXTENDED_RAIL)
    return job.read_mart(spark, run.mart_folder).fact_trip_segment


def rail_mart_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job against an embedded database and return the loaded fact rows with their times and date."""
    tables = Tables(spark, data_dir)
    with embedded_database(spark) as database:
        job.load_database(tables.timetable, job.RailLists.of(tables), database)
        return job.read_database(database).timed_facts


def rail_trip_stops_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip stops table and read it back."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "rail-mart")
    job.load_trip_stops(tables.timetable, tables.country_list, folder)
    return job.read_trip_stops(spark, folder)


def rail_stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage segments from all downloaded archives and return the staged rows."""
    staging = ArchiveStaging(spark, create_scratch_folder(spark, "archive-staging"))
    staging.stage(Tables(spark, data_dir).files("input"), ARCHIVE_COUNTRY)
    return staging.segments().withColumnRenamed("feed_id", "file_id")


def rail_mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key violations, text exceeding length limits and fact rows without a matching dimension row."""
    return _mart(spark, data_dir).violations()


def rail_trip_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of fact rows for each request in ``TRIP_REQUESTS``."""
    return run_search_requests(
        search.search_trips, _mart(spark, data_dir).stored(), TRIP_REQUESTS
    )


def rail_trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered stops for each trip in the fact table."""
    mart = _mart(spark, data_dir).stored()
    trip_ids = mart.fact_trip_segment.select("trip_business_id")
    trip_stops = rail_mart.build_trip_calls(
        Tables(spark, data_dir).timetable, _countries(spark, data_dir), trip_ids
    )
    return search.itineraries(mart, trip_stops)


def rail_station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of stations for each request in ``STATION_REQUESTS``."""
    return run_search_requests(
        search.search_stations, rail_dim_station(spark, data_dir), STATION_REQUESTS
    )


def rail_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all operators, sorted by name."""
    return search.list_operators(rail_dim_operator(spark, data_dir))


def rail_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that have at least one trip."""
    return search.list_countries(
        _countries(spark, data_dir), rail_links(spark, data_dir)
    )


def rail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each EU, EFTA and candidate country, including countries with no trips."""
    return search.coverage(_countries(spark, data_dir), rail_links(spark, data_dir))


def rail_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of night and cross-border trips."""
    return search.coverage_stats(rail_links(spark, data_dir))
