"""Clean observed flights and enrich them with airport attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.services import DEFAULT_PLANE_NAME
from milepost.functions.text import blank_to_null, is_blank, number
from milepost.operators.joins import endpoint_columns, join_endpoints
from milepost.operators.selection import first_per_group
from milepost.settings import TransportSettings
from milepost.sources.columns import conform_to_layout, identity_layout
from milepost.sources.flight_files import OBSERVED_HEADERS

# Accepted source headers for each airport and flight column, in priority order.
_AIRPORT_LAYOUT = {
    "code": ("ident", "icao", "icao_code"),
    "name": ("name", "airport_name"),
    "latitude": ("latitude_deg", "lat", "latitude"),
    "longitude": ("longitude_deg", "lon", "longitude"),
    "country": ("iso_country", "country", "country_code"),
}
_FLIGHT_LAYOUT = {**identity_layout(("flight_id", "first_seen")), **OBSERVED_HEADERS}
# ICAO type description of a landplane with jet or turboprop engines.
_AIRLINER_CLASS_PATTERN = r"^[Ll][0-9][JT]\z"

ENDPOINT_FIELDS = ("stop_id", "station", "lat", "lon", "country")


def clean_airports(airports: DataFrame) -> DataFrame:
    """Keep airports with a four-character code and parseable coordinates, deduplicated by code.

    Raises ``MissingColumnsError`` if the code, latitude or longitude column is missing.
    """
    conformed = conform_to_layout(
        airports, _AIRPORT_LAYOUT, required=("code", "latitude", "longitude")
    )
    valid_airports = conformed.withColumns(
        {
            "icao_code": F.upper(F.trim("code")),
            "lat": number("latitude"),
            "lon": number("longitude"),
        }
    ).filter("length(icao_code) = 4 AND lat IS NOT NULL AND lon IS NOT NULL")
    return first_per_group(
        valid_airports, ["icao_code"], ["name", "latitude", "longitude", "country"]
    ).select(
        "icao_code",
        F.coalesce(blank_to_null("name"), "icao_code").alias("airport_name"),
        "lat",
        "lon",
        "country",
    )


def filter_flights(
    flights: DataFrame, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Normalize airport codes and, by default, keep only commercial flights (airliners operated by an airline).

    Only ``adep`` and ``ades`` are required. Filters on missing columns are skipped.
    """
    flights = conform_to_layout(
        flights, _FLIGHT_LAYOUT, required=("adep", "ades"), pad=False
    )
    flights = flights.withColumnRenamed("icao_operator", "specificite")
    defaults = {
        "flight_id": F.monotonically_increasing_id(),
        "first_seen": F.lit(None).cast("timestamp"),
        "specificite": F.lit(DEFAULT_PLANE_NAME),
    }
    flights = flights.withColumns(
        {name: value for name, value in defaults.items() if name not in flights.columns}
    )
    if settings.commercial_flights_only:
        flights = flights.filter(~is_blank("specificite"))
        if "icao_aircraft_class" in flights.columns:
            flights = flights.filter(
                F.col("icao_aircraft_class").rlike(_AIRLINER_CLASS_PATTERN)
            )
    return flights.selectExpr(
        "flight_id",
        "first_seen",
        "specificite",
        "upper(trim(adep)) AS departure_stop_id",
        "upper(trim(ades)) AS arrival_stop_id",
    )


def join_airports(
    filtered_flights: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Add the name, coordinates and country of the departure and arrival airports.

    Only flights between known airports in the configured countries are kept. ``filtered_flights`` may be a
    streaming DataFrame.
    """
    airport_lookup = clean_airports(airports).toDF(*ENDPOINT_FIELDS)
    if settings.default_flight_country:
        airport_lookup = airport_lookup.withColumn(
            "country",
            F.coalesce(
                blank_to_null("country"), F.lit(settings.default_flight_country)
            ),
        )
    if settings.flight_countries:
        airport_lookup = airport_lookup.filter(
            F.col("country").isin(*settings.flight_countries)
        )
    enriched_flights = join_endpoints(
        filtered_flights, airport_lookup, ["stop_id"], how="inner"
    )
    return enriched_flights.select(
        "flight_id", "first_seen", "specificite", *endpoint_columns(*ENDPOINT_FIELDS)
    )


def build_flight_trips(
    flights: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Build one trip per flight that passes the filters, deduplicating before the airport join widens the rows."""
    return join_airports(
        filter_flights(flights, settings).distinct(), airports, settings
    )


def build_flight_trips_from_records(
    records: DataFrame,
    airports: DataFrame,
    settings: TransportSettings = TransportSettings(),
) -> DataFrame:
    """Build one trip per ``read_flight_tables`` record that passes the filters.

    Records have no ids, so duplicates are kept.
    """
    filtered_flights = filter_flights(
        records.withColumnRenamed("file_id", "flight_id"), settings
    )
    return (
        join_airports(filtered_flights, airports, settings)
        .withColumnRenamed("flight_id", "file_id")
        .drop("first_seen")
    )
