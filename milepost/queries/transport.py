"""Queries that build and search the transport (rail and air) mart."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import transport as job
from milepost.operators.joins import ENDPOINTS
from milepost.operators.lineage import checkpoint, create_scratch_folder
from milepost.plans import flights, quality, transport_mart
from milepost.plans import transport_search as search
from milepost.plans import transport_trips as trips
from milepost.queries.pages import run_search_requests
from milepost.settings import TransportSettings
from milepost.sinks.database import embedded_database
from milepost.sources.tables import Tables

TRIP_REQUESTS = {
    "night_fr": {"is_night": True, "country": "FR"},
    "tgv": {"train_kind": "tgv"},
    "ter": {"operator": "TER"},
    "air": {
        "type_transport": "avion",
        "departure_station": "airport",
        "arrival_station": "international",
        "offset": 100,
    },
}
TRAJET_REQUESTS = {
    "intercity": {
        "specificite": "interc",
        "min_distance_km": 200,
        "max_distance_km": 800,
    },
    "sleeper": {"train_type": 105, "is_night": True},
    "short_air": {"type_transport": "avion", "country": "DE", "max_distance_km": 500},
}
STATION_REQUESTS = {
    "train_fr": {"country": "FR", "type_transport": "train"},
    "central": {"name": "central"},
}
VEHICLE_REQUESTS = {
    "named": {"type_transport": "train", "specificite": "er"},
    "high_speed": {"train_type": 101},
}


def routes_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rail and air routes with their service class, night flag and feed-reported metrics."""
    return trips.classify_routes(Tables(spark, data_dir).gtfs("routes"))


def timetable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rail and air trips from all feeds, with their origin and destination stations."""
    return trips.build_timetable_trips(Tables(spark, data_dir).timetable).drop(
        "service_id"
    )


def timetable_trips_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timetable trips with their departure and arrival times."""
    settings = TransportSettings(include_times=True)
    return trips.build_timetable_trips(
        Tables(spark, data_dir).timetable, settings
    ).drop("service_id")


def airports_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid airport per four-character code."""
    return flights.clean_airports(Tables(spark, data_dir).airports)


def flight_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commercial European flights with their origin and destination airports."""
    tables = Tables(spark, data_dir)
    return flights.build_flight_trips(tables.flights, tables.airports)


def transport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all long-distance rail and air trips, with distance and CO2 emissions."""
    tables = Tables(spark, data_dir)
    return trips.filter_long_trips(
        trips.extract_trips(tables.timetable, tables.flights, tables.airports)
    )


def transport_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips of at least 100 km by great-circle (not reported) distance, clearing implausible stop countries."""
    tables = Tables(spark, data_dir)
    settings = TransportSettings(min_on_great_circle=True, country_box_margin=0.5)
    return trips.filter_long_trips(
        trips.extract_trips(
            tables.timetable, tables.flights, tables.airports, settings
        ),
        settings,
    )


def feed_yield_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per source before and after filtering."""
    tables = Tables(spark, data_dir)
    extracted_trips = checkpoint(
        trips.extract_trips(tables.timetable, tables.flights, tables.airports)
    )
    return quality.count_trips_by_source(
        quality.build_trip_sources(tables.feeds),
        extracted_trips,
        trips.filter_long_trips(extracted_trips),
    )


def transport_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension."""
    return transport_mart.build_stations(transport_trips(spark, data_dir))


def transport_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension."""
    return transport_mart.build_vehicles(transport_trips(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str) -> transport_mart.TransportMart:
    return transport_mart.build_mart(transport_trips(spark, data_dir))


def transport_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the input tables and return the written ``trajet`` table."""
    run = job.TransportRun(create_scratch_folder(spark, "transport-mart"))
    job.load_from_tables(Tables(spark, data_dir), run)
    return job.read_mart(spark, run.mart_folder).trajet


def transport_mart_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on raw downloads and return the written ``trajet`` rows enriched with names."""
    run = job.TransportRun(create_scratch_folder(spark, "transport-mart"))
    job.load_from_files(Tables(spark, data_dir).files("input"), run)
    return job.read_mart(spark, run.mart_folder).named()


def transport_mart_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the delivery folders and return the written ``trajet`` rows enriched with names."""
    tables = Tables(spark, data_dir)
    run = job.TransportRun(create_scratch_folder(spark, "transport-mart"))
    job.load_from_folder_tree(tables.deliveries, run, airports=tables.airports)
    return job.read_mart(spark, run.mart_folder).named()


def transport_mart_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on input list and catalog sources and return ``trajet`` rows with names and countries."""
    run = job.TransportRun(create_scratch_folder(spark, "transport-mart"))
    job.load_from_lists(Tables(spark, data_dir), run)
    return job.read_mart(spark, run.mart_folder).named(
        *(f"{endpoint}_pays AS {endpoint}_country" for endpoint in ENDPOINTS)
    )


def transport_mart_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart into an embedded database and return the loaded ``trajet`` rows enriched with names."""
    with embedded_database(spark) as database:
        job.load_database(_mart(spark, data_dir), database)
        return job.read_database(database).named()


def trip_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of trips for each request in ``TRIP_REQUESTS``."""
    return run_search_requests(
        search.search_trips, _mart(spark, data_dir).stored(), TRIP_REQUESTS
    )


def trajet_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of ``trajet`` rows for each request in ``TRAJET_REQUESTS``."""
    return run_search_requests(
        search.search_trajets, _mart(spark, data_dir).stored(), TRAJET_REQUESTS
    )


def station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of stations for each request in ``STATION_REQUESTS``."""
    return run_search_requests(
        search.search_stations, _mart(spark, data_dir), STATION_REQUESTS
    )


def vehicle_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of vehicles for each request in ``VEHICLE_REQUESTS``."""
    return run_search_requests(
        search.search_vehicles, transport_vehicles(spark, data_dir), VEHICLE_REQUESTS
    )


def transport_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that have at least one station."""
    return search.list_countries(transport_stations(spark, data_dir))


def transport_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operators, flagging those that run sleeper trains."""
    return search.list_operators(transport_vehicles(spark, data_dir))


def transport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``trajet`` rows that start or end in each country, overall and per mode."""
    return search.coverage(_mart(spark, data_dir))


def transport_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of night and cross-border trips, overall and per mode."""
    return search.coverage_stats(_mart(spark, data_dir))


def transport_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the mart."""
    return search.totals(_mart(spark, data_dir))
